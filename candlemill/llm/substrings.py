"""Deduplicate exact substrings across a corpus with a distributed suffix array, keeping the first occurrence.

Shuffling every suffix would move 100x the corpus size, so the array is sparse. It still finds every match:

1. Each window of ``length`` bytes selects an *anchor* (minimizer): the start of its substring with the smallest hash.
   Identical windows select the same offset, and about thirty adjacent windows share an anchor. An anchor whose
   substring is unique cannot belong to a duplicate and is dropped. A run with a short period would have an anchor in
   every period, so its windows are compared locally with those one period earlier and emitted as a single interval.
2. The suffixes at the remaining anchors are range-partitioned by prefix, using sampled boundaries. Each bucket is
   sorted with multikey quicksort, as are the bytes preceding the anchors. Two windows are equal if and only if the
   bytes around their anchors match far enough in both directions, according to the longest common prefix (LCP) arrays.
3. A run of equal suffixes can cross a bucket boundary, which spreads a very frequent passage over many tasks. The
   first occurrences in these runs are compared across buckets by repartitioning on the preceding bytes. The few
   that land on a boundary again are grouped by their full window.

Long texts are split into overlapping chunks (``part``), so row and group sizes in the search do not grow with
document length. Hashes only select candidates; every match is verified against the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import prepare_lookup, materialize
from candlemill.llm.frames import (
    SPANS,
    annotate,
    utf8_bytes,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
)
from candlemill.llm.multikey import ranks_and_lcp
from candlemill.llm.repeats import find_repeated_marks
from candlemill.llm.texts import (
    GOLDEN_RATIO,
    to_binary_array,
    to_span_array,
    sizes_to_offsets,
    flatten_texts,
    merge_spans,
    mix64,
    iter_batch_slices,
)

MATCH_BYTES = 100
SUFFIXES_PER_BUCKET = 100_000
# Chunk stride in bytes. Each chunk contains the windows that start within its stride.
PART_BYTES = 2**18

# Hash windows in batches that fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15
_SUFFIXES_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)

# A mark is a bit-packed integer whose high bits hold an offset within the chunk. For an anchor, the low bits hold the
# distances to its nearest and farthest window (six bits each). For an interval, they hold a flag and its length.
_POSITION_SHIFT = 20
_INTERVAL_FLAG = 2**19

# Bit d of the ``windows`` bitmask is the window starting d bytes before the anchor. ``behind`` is stored reversed.
_SUFFIXES_SCHEMA = "doc_id long, anchor long, windows long, ahead binary, behind binary"


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects anchors for windows of ``length`` bytes, in texts chunked every ``part_bytes`` bytes."""

    length: int
    part_bytes: int = PART_BYTES

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return min(self.length * 3 // 5 + 1, 61)

    @property
    def core(self) -> int:
        """Number of bytes hashed, starting at the anchor. Every window that shares the anchor contains them."""
        return self.length - self.choices + 1

    def _choose(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hash, position, first window and last window of each anchor in a byte buffer."""
        block_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
        hashes = np.zeros(len(data) - self.core + 1, np.uint64)
        for step in [*range(0, self.core - 8, 8), self.core - 8]:
            hashes *= GOLDEN_RATIO
            hashes += block_hashes[step : step + len(hashes)]
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        first_windows = np.append(
            0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        )
        positions = (minimizers[first_windows] & _POSITION_MASK).astype(np.int64)
        return (
            hashes[positions],
            positions,
            first_windows,
            np.append(first_windows[1:], len(minimizers)) - 1,
        )

    def _is_periodic(
        self,
        data: np.ndarray,
        periods: np.ndarray,
        first_windows: np.ndarray,
        last_windows: np.ndarray,
    ) -> np.ndarray:
        """Return whether all of each anchor's windows match those one period earlier. Period 0 means not periodic."""
        is_periodic = np.zeros(len(periods), bool)
        for period in np.unique(periods[periods > 0]):
            indices = np.flatnonzero(periods == period)
            starts = first_windows[indices] - period
            ends = last_windows[indices] + self.length - period
            matches = np.flatnonzero(
                data[starts[0] : ends[-1]]
                == data[starts[0] + period : ends[-1] + period]
            )
            match_counts = np.searchsorted(matches, ends - starts[0]) - np.searchsorted(
                matches, starts - starts[0]
            )
            is_periodic[indices] = match_counts == ends - starts
        return is_periodic

    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, row index and mark of each anchor and each periodic interval.

        Periodic intervals are known duplicates, so they are emitted twice to be detected as repeats downstream.
        """
        data, offsets = flatten_texts(texts)
        batch_results = [(np.empty(0, np.uint64), *[offsets[:0]] * 3)]
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            hashes, *batch_positions = self._choose(
                data[start : start + _WINDOWS_PER_BATCH + self.length - 1]
            )
            batch_results.append(
                (hashes, *(values + start for values in batch_positions))
            )
        hashes, positions, first_windows, last_windows = map(
            np.concatenate, zip(*batch_results)
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        first_windows, last_windows = np.maximum(
            first_windows, offsets[rows]
        ), np.minimum(last_windows, offsets[rows + 1] - self.length)
        within_text = first_windows <= last_windows
        hashes, positions, rows, first_windows, last_windows = (
            values[within_text]
            for values in (hashes, positions, rows, first_windows, last_windows)
        )

        text_starts = offsets[rows]
        periods = positions - np.roll(positions, 1)
        maybe_periodic = (
            (hashes == np.roll(hashes, 1))
            & (periods <= self.choices)
            & (first_windows - periods >= text_starts)
        )
        is_periodic = self._is_periodic(
            data, periods * maybe_periodic, first_windows, last_windows
        )
        covered_spans = (
            rows,
            first_windows - text_starts,
            last_windows - text_starts + self.length,
        )
        interval_rows, starts, ends = merge_spans(
            *(values[is_periodic] for values in covered_spans)
        )
        intervals = (
            np.zeros(len(interval_rows), np.uint64),
            interval_rows,
            starts << _POSITION_SHIFT | _INTERVAL_FLAG | ends - starts,
        )
        anchors = (
            hashes,
            rows,
            (positions - text_starts) << _POSITION_SHIFT
            | (positions - last_windows) << 6
            | (positions - first_windows),
        )
        return tuple(
            np.concatenate([anchor_col[~is_periodic], interval_col, interval_col])
            for anchor_col, interval_col in zip(anchors, intervals)
        )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the context bytes around each marked anchor, zeroing any that lie outside all of its windows."""
        max_lookback = self.choices - 1
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_batch_slices(full_batch["text"])
        ):
            data, offsets = flatten_texts(batch["text"])
            context_view = sliding_window_view(
                np.pad(data, (max_lookback, self.length)), max_lookback + self.length
            )
            all_rows = pc.list_parent_indices(batch["marks"]).to_numpy()
            all_marks = batch["marks"].flatten().to_numpy()
            for start in range(0, len(all_rows), _SUFFIXES_PER_BATCH):
                rows = all_rows[start : start + _SUFFIXES_PER_BATCH]
                marks = all_marks[start : start + _SUFFIXES_PER_BATCH]
                positions = marks >> _POSITION_SHIFT
                nearest = marks >> 6 & 63
                farthest = marks & 63
                relative_offsets = np.arange(-max_lookback, self.length)
                is_covered = (relative_offsets >= -farthest[:, None]) & (
                    relative_offsets < self.length - nearest[:, None]
                )
                context = context_view[offsets[rows] + positions] * is_covered
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "anchor": batch["part"].to_numpy()[rows] * self.part_bytes
                        + positions,
                        "windows": (2 << farthest) - (1 << nearest),
                        "ahead": _as_strings(context[:, max_lookback:]),
                        "behind": _as_strings(context[:, max_lookback - 1 :: -1]),
                    }
                )

    def compare(
        self, batches: Iterator[pa.RecordBatch], direction: int
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in a bucket partitioned by suffix (direction 0) or preceding bytes (direction 1).

        An anchor's duplicate windows overlap, so they form a single span from ``start`` to ``end``. The ``windows``
        bitmask retains the first occurrences in this bucket that may also have a match in another bucket.
        """
        batches = list(batches)
        if not batches:
            return
        bucket = pa.Table.from_batches(batches).sort_by(
            [("doc_id", "ascending"), ("anchor", "ascending")]
        )
        num_rows = len(bucket)
        window_masks = bucket["windows"].to_numpy()
        positions = bucket["anchor"].to_numpy()
        ahead, behind = (
            flatten_texts(bucket[name].combine_chunks())[0].reshape(num_rows, -1)
            for name in ("ahead", "behind")
        )
        sort_results = [
            ranks_and_lcp(ahead),
            ranks_and_lcp(np.hstack([ahead[:, : self.core], behind])),
        ]

        unresolved, starts, ends = np.zeros((3, num_rows), np.int64)
        for lookback in range(self.choices):
            rows = np.flatnonzero(window_masks >> lookback & 1)
            min_lcps = (self.length - lookback, self.core + lookback)
            runs = [
                np.cumsum(lcp < min_lcp)
                for (_, lcp), min_lcp in zip(sort_results, min_lcps)
            ]
            run_ids = [run[ranks[rows]] for run, (ranks, _) in zip(runs, sort_results)]
            is_duplicate = pd.Index(run_ids[0] * num_rows + run_ids[1]).duplicated()
            at_boundary = (run_ids[direction] == 0) | (
                run_ids[direction] == runs[direction][-1]
            )
            unresolved[rows[at_boundary & ~is_duplicate]] |= 1 << lookback
            duplicates = rows[is_duplicate]
            starts[duplicates] = positions[duplicates] - lookback
            ends[duplicates] = np.maximum(
                ends[duplicates], starts[duplicates] + self.length
            )

        columns = {
            "doc_id": bucket["doc_id"],
            "anchor": positions,
            "windows": unresolved,
        }
        columns |= {
            name: pc.if_else(unresolved > 0, bucket[name], None)
            for name in ("ahead", "behind")
        }
        columns |= {"start": starts, "end": ends}
        yield from pa.table(columns).filter((unresolved > 0) | (ends > 0)).to_batches()


def _as_strings(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _find_repeated_spans(
    texts: DataFrame, total_bytes: int, selector: _AnchorSelector, per_bucket: int
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) covering exactly the windows that have an earlier occurrence."""
    min_buckets = texts.sparkSession.sparkContext.defaultParallelism

    def partition_and_compare(
        suffixes: DataFrame, count: int, direction: int
    ) -> DataFrame:
        partition_keys = [
            ["ahead"],
            [F.substring("ahead", 1, selector.core), "behind"],
        ][direction]
        buckets = suffixes.repartitionByRange(
            max(math.ceil(count / per_bucket), min_buckets),
            *partition_keys,
            "doc_id",
            "anchor",
        )
        compare = partial(_AnchorSelector.compare, selector, direction=direction)
        return materialize_and_clean_shuffle(
            buckets.mapInArrow(compare, f"{_SUFFIXES_SCHEMA}, start long, end long")
        )

    with_chunk_ids = texts.selectExpr(
        "*",
        f"explode(sequence(0, greatest(length(text) - 1, 0) div {PART_BYTES})) AS part",
    )
    chunk_expr = f"substring(text, int(part * {PART_BYTES} + 1), {PART_BYTES + selector.length - 1}) AS text"
    chunks = with_chunk_ids.selectExpr("doc_id", "part", chunk_expr)
    repeated_marks = materialize_and_clean_shuffle(
        find_repeated_marks(
            chunks, selector.anchors, 2 * total_bytes / selector.choices
        )
    )
    periodic_spans = (
        repeated_marks.selectExpr(
            "*", f"explode(filter(marks, mark -> mark & {_INTERVAL_FLAG} != 0)) AS mark"
        )
        .selectExpr(
            "*", f"part * {PART_BYTES} + shiftright(mark, {_POSITION_SHIFT}) AS start"
        )
        .selectExpr("doc_id", "start", f"start + mark % {_INTERVAL_FLAG} AS end")
    )
    anchor_marks = repeated_marks.withColumn(
        "marks", F.expr(f"filter(marks, mark -> mark & {_INTERVAL_FLAG} = 0)")
    )
    suffixes = chunks.join(anchor_marks, ["doc_id", "part"]).mapInArrow(
        partial(_AnchorSelector.suffixes, selector), _SUFFIXES_SCHEMA
    )
    first_pass = partition_and_compare(
        suffixes, anchor_marks.agg(F.sum(F.size("marks"))).first()[0] or 0, 0
    )
    boundary_suffixes = first_pass.where("windows > 0").drop("start", "end")
    second_pass = partition_and_compare(boundary_suffixes, boundary_suffixes.count(), 1)

    window_key = f"back, substring(behind, 1, back), substring(ahead, 1, {selector.length} - back)"
    boundary_spans = (
        second_pass.where("windows > 0")
        .selectExpr(
            "*",
            f"explode(filter(sequence(0, {selector.choices - 1}), d -> bit_get(windows, d) = 1)) AS back",
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {window_key} ORDER BY doc_id, anchor) AS occurrence",
        )
        .where("occurrence > 1")
        .selectExpr(
            "doc_id",
            "anchor - back AS start",
            f"anchor - back + {selector.length} AS end",
        )
    )
    bucket_spans = (
        first_pass.unionByName(second_pass)
        .where("end > 0")
        .select(*boundary_spans.columns)
    )
    return bucket_spans.unionByName(boundary_spans).unionByName(periodic_spans)


def _merge_spans_within_parts(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans that start in the same chunk, to limit the number collected per document."""
    window_spec = "PARTITION BY doc_id, part ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.selectExpr("*", f"start div {PART_BYTES} AS part")
        .selectExpr(
            "*", f"start > max(end) OVER ({window_spec} 1 PRECEDING) AS is_apart"
        )
        .selectExpr("*", f"count_if(is_apart) OVER ({window_spec} CURRENT ROW) AS run")
        .groupBy("doc_id", "part", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*spans.columns)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    data, offsets = flatten_texts(texts)
    endpoints = (field.to_numpy() for field in spans.flatten().flatten())
    rows, starts, ends = merge_spans(
        pc.list_parent_indices(spans).to_numpy(), *endpoints
    )
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    split_points = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + offsets[rows, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": removed_counts,
        "removed": to_span_array(starts, ends, rows, len(texts)),
        "kept": to_binary_array(
            data[keep_mask], offsets - sizes_to_offsets(removed_counts)
        ),
    }


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = MATCH_BYTES,
    per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the input.

    An earlier occurrence has a smaller document ID, or a smaller offset in the same document; the two may overlap.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the ``kept`` bytes. Removal can
    split a multi-byte character, so use ``make_valid_utf8`` to read ``kept`` as text.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Ordering requires IDs: rows with
    a null ID are dropped, and duplicate IDs are resolved by keeping the greatest text. Other columns are ignored,
    and empty input produces empty output. Very long texts, periodic or not, are searched in chunks; only span
    removal operates on the full text. ``per_bucket`` only affects task size.
    """
    if not 20 <= length <= 2**16:
        raise ValueError("Matches must have from 20 to 65,536 bytes.")
    documents = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    texts = documents.select("doc_id", utf8_bytes("text").alias("text"))

    # Exact duplicates of an earlier text are removed in full and hold no first occurrences, so the search skips them.
    digests = materialize(
        texts.selectExpr(
            "doc_id", "bigint(length(text)) AS size", "unhex(sha2(text, 256)) AS digest"
        ).where(f"size >= {length}")
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicate_docs = digests.join(
        prepare_lookup(digest_groups.where("rows > 1")), "digest"
    ).where("doc_id > first")
    duplicate_docs = prepare_lookup(
        duplicate_docs.selectExpr("doc_id", "0L AS start", "size AS end")
    )

    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    selector = _AnchorSelector(length, PART_BYTES)
    spans = _find_repeated_spans(
        texts.join(duplicate_docs, "doc_id", "left_anti"),
        total_bytes,
        selector,
        per_bucket,
    )
    spans = _merge_spans_within_parts(spans).unionByName(duplicate_docs)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = f"n_bytes long, n_removed long, removed {SPANS}, kept binary"
    deduplicated = annotate(
        texts.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        schema,
        F.col("text"),
        F.coalesce("spans", F.array()),
    )
    return deduplicated.drop("text", "spans")
