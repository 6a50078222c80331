"""Token ids and character spans of whole texts, from a file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    build_byte_mask,
    flatten_texts,
    lookup_bytes,
    offsets_to_segment_ids,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Enough for about half a million words and their ids.
_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256
# The last byte but one of every non-ASCII white-space character in UTF-8.
_MULTIBYTE_SPACE_MARKERS = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])
# The first byte of the characters from U+00C0 to U+00FF, which are letters but for the two signs × and ÷.
_LATIN_LEAD_BYTE = 0xC3
_WORD_DELIMITERS = b" \n,.;:!?"


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks places that no token crosses: before white space, between a letter and a stop, and after a lone line end.

    Only cases that a few bytes make certain are marked; leaving others out merely makes a word longer.
    """
    places = (
        np.flatnonzero(lookup_bytes(build_byte_mask(_WORD_DELIMITERS), data[2:])) + 2
    )
    before = data[places - 2]
    last = data[places - 1]
    this = data[places]
    follows_text = (last > 0x20) & (
        (last < 0x80) | ~build_byte_mask(_MULTIBYTE_SPACE_MARKERS)[before]
    )
    follows_letter = build_byte_mask(string.ascii_letters.encode())[last] | (
        before == _LATIN_LEAD_BYTE
    ) & (last | 0x20 != 0xB7)
    places = places[np.where(this <= 0x20, follows_text, follows_letter)]
    lines = places[(data[places] == ord("\n")) & (places + 1 < len(data))] + 1
    marks = np.zeros(len(data) + 1, bool)
    marks[places] = marks[
        lines[
            build_byte_mask(bytes([*range(0x21, 0x7F), _LATIN_LEAD_BYTE]))[data[lines]]
        ]
    ] = True
    return marks


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether tokens are plain runs of bytes that leave none out and keep to the places which ``_word_ends`` marks."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and set(_WORD_DELIMITERS).isdisjoint(token["content"].encode())
            for token in added
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added)
    )


class Encoder:
    """Encodes texts without adding special tokens. The file is read once, and travels to the tasks with the job.

    A byte-level tokenizer treats each word by itself, so for those a task encodes every distinct word only once.
    That gives the same ids several times faster.
    """

    def __init__(self, path: str | None = None):
        definition = json.loads(Path(path or default_tokenizer()).read_bytes())
        self._definition = json.dumps(
            {**definition, "truncation": None, "padding": None, "post_processor": None}
        )
        self._by_word = _respects_word_boundaries(definition)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end as little-endian unsigned 32-bit numbers, and the bounds of each text's."""
        if not self._by_word:
            return self._encode(texts)
        data, bounds = flatten_texts(texts)
        is_cut = _find_word_boundaries(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        encoded, word_bounds = flatten_texts(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return encoded.view("<u4"), word_bounds[np.searchsorted(cuts, bounds)] // 4

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's start and end in code points of its text, and the bounds of each text's tokens.

        A span includes the token's leading space, and all of a character of which the token has only some bytes.
        """
        if not self._by_word:
            offsets = [
                row.offsets
                for row in self._tokenizer.encode_batch(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            starts, ends = (
                np.array(list(chain.from_iterable(offsets)), np.int64).reshape(-1, 2).T
            )
            return starts, ends, sizes_to_offsets(list(map(len, offsets)))
        ids, bounds = self.ids(texts)
        data, text_bounds = flatten_texts(texts)
        characters_begun = sizes_to_offsets(data & 0xC0 != 0x80)
        edges = sizes_to_offsets(self._token_bytes[ids])
        origins = characters_begun[text_bounds][offsets_to_segment_ids(bounds)]
        return (
            characters_begun[edges[:-1] + 1] - 1 - origins,
            characters_begun[edges[1:]] - origins,
            bounds,
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            list(map(len, ids))
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The packed ids of distinct words. New words are encoded a few hundred to a call and then remembered."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        # The few new arrivals make the hash table, and the many known words are looked up in it.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if (is_new := places < 0).any():
            new_words = words.filter(is_new)
            data, bounds = flatten_texts(new_words)
            starts_call = ~_find_word_boundaries(data)[bounds]
            starts_call[::_WORDS_PER_CALL] = True
            ids, _ = self._encode(to_binary_array(data, bounds[starts_call]))
            learnt = to_binary_array(
                ids.view(np.uint8),
                4 * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds),
            )
            places[is_new] = len(self._known_words) + np.arange(len(learnt))
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, learnt])
        return self._known_ids.take(places)
