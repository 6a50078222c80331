"""Vectorised utilities for batches of text that avoid creating a Python object per byte or word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays use tens of bytes per input byte, so tasks process texts in slices of this size.
SLICE_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def lookup_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return ``table[data]`` for a table of 256 one-byte entries, without upcasting ``data`` to an index dtype."""
    return np.frombuffer(bytearray(data.data).translate(table.tobytes()), table.dtype)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and the n + 1 offsets that delimit them."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_texts``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build one list of ``(start, end)`` structs per row."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        num_rows,
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes each. A text over the limit gets its own slice."""
    offsets, start = flatten_texts(texts)[1], 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    stride = int(ends.max(initial=0)) + 1
    start_keys = np.sort(row_indices * stride + starts)
    end_keys = np.sort(row_indices * stride + ends)
    is_first = np.ones(len(start_keys), bool)
    is_first[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_first]
    end_keys = end_keys[np.roll(is_first, -1)]
    return start_keys // stride, start_keys % stride, end_keys % stride


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with good avalanche behaviour."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across batches. Each distinct string is hashed once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of the ``width`` hashes starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return combined


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, in reading order.

    Attributes:
        values: The bytes of each word.
        starts: The byte offset of each word in the flattened batch.
        bounds: Word offsets per text. Text i contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedBatch:
        """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
        data, offsets = flatten_texts(texts)
        in_word = lookup_bytes(~build_byte_mask(separators), data)
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        text_starts = offsets[offsets < len(data)]
        is_start[text_starts] = in_word[text_starts]
        starts = np.flatnonzero(is_start)
        word_bytes = data[in_word]
        values = to_binary_array(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        return cls(values, starts, np.searchsorted(starts, offsets))

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.values)
        )
