"""Detect duplicates among large numbers of hash keys extracted from a text corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from candlemill.llm.texts import mix64, iter_batch_slices

# Maps a batch of texts to three arrays: 64-bit keys, their row indices, and caller-defined marks below 2 ** 40.
Extractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

KEYS_PER_TASK = 1_000_000

# During the shuffle, the low bits hold the mark and the bits above them hold the text's part number.
_MARK_BITS = 40


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_start = np.ones(len(columns[0]) + 1, bool)
    is_start[1:-1] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(is_start).astype(np.int32)


def _text_hashes(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return ids ^ marks >> _MARK_BITS << _MARK_BITS


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that occur more than once and a boolean mask of their occurrences."""
    sorted_keys = np.sort(keys)
    offsets = _run_starts(sorted_keys)
    duplicates = sorted_keys[offsets[:-1][np.diff(offsets) > 1]]
    return duplicates, pc.is_in(keys, pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )


def _pack_buckets(
    buckets: int, *payloads: tuple[np.ndarray, dict[str, np.ndarray]]
) -> pa.Table:
    """Hash-partition ``(hashes, columns)`` payloads into one row of arrays per non-empty ``bucket``."""
    assignments = [
        mix64(hashes.view(np.uint64)).view(np.int64) % buckets for hashes, _ in payloads
    ]
    used_buckets = np.unique(np.concatenate(assignments))
    packed = {"bucket": used_buckets.astype(np.int32)}
    for bucket_ids, (_, columns) in zip(assignments, payloads):
        order = np.argsort(bucket_ids, kind="stable")
        offsets = np.searchsorted(
            bucket_ids[order], np.append(used_buckets, buckets)
        ).astype(np.int32)
        packed |= {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
    return pa.table(packed)


def _unpack_buckets(parcels: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(column).to_numpy() for column in parcels.columns[1:]]


def _partition_by_key(
    keys: np.ndarray, ids: np.ndarray, marks: np.ndarray, buckets: int
) -> list[pa.RecordBatch]:
    """Partition entries by key, salting local duplicates to avoid skew.

    An entry whose key repeats within this task is a known duplicate. It is flagged with a negative mark and salted
    with its document id and part. The key's own bucket gets one placeholder, so even a key that appears in every
    text does not create an oversized bucket.
    """
    dup_keys, is_dup = _find_duplicate_keys(keys)
    entries = {"keys": keys, "ids": ids, "marks": np.where(is_dup, ~marks, marks)}
    payloads = (np.where(is_dup, keys ^ _text_hashes(ids, marks), keys), entries), (
        dup_keys,
        {"stand_ins": dup_keys},
    )
    return _pack_buckets(buckets, *payloads).to_batches()


def _extract_and_partition(
    batches: Iterator[pa.RecordBatch], extract: Extractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer, key_count = [], 0
    for batch in batches:
        for chunk in (
            batch[batch_slice] for batch_slice in iter_batch_slices(batch["text"])
        ):
            keys, rows, marks = extract(chunk["text"])
            ids, parts = (chunk[name].to_numpy()[rows] for name in ("doc_id", "part"))
            buffer.append((keys.view(np.int64), ids, parts << _MARK_BITS | marks))
            key_count += len(keys)
            if key_count >= KEYS_PER_TASK:
                yield from _partition_by_key(
                    *map(np.concatenate, zip(*buffer)), buckets
                )
                buffer, key_count = [], 0
    if key_count:
        yield from _partition_by_key(*map(np.concatenate, zip(*buffer)), buckets)


def _filter_duplicate_keys(parcels: pa.Table, buckets: int) -> pa.Table:
    """Keep a bucket's entries with duplicate keys and rebucket them by document id and part."""
    keys, ids, marks, placeholder_keys = _unpack_buckets(parcels)
    is_pending = marks >= 0
    is_dup = ~is_pending
    is_dup[is_pending] = _find_duplicate_keys(
        np.concatenate([keys[is_pending], placeholder_keys])
    )[1][: is_pending.sum()]
    ids = ids[is_dup]
    marks = np.maximum(marks, ~marks)[is_dup]
    return _pack_buckets(
        buckets, (_text_hashes(ids, marks), {"ids": ids, "marks": marks})
    )


def _group_marks_by_text(parcels: pa.Table) -> pa.Table:
    ids, marks = _unpack_buckets(parcels)
    order = np.lexsort((marks >> _MARK_BITS, ids))
    ids, (parts, marks) = ids[order], np.divmod(marks[order], 2**_MARK_BITS)
    offsets = _run_starts(ids, parts)
    starts = offsets[:-1]
    return pa.table(
        {
            "doc_id": ids[starts],
            "part": parts[starts],
            "marks": pa.ListArray.from_arrays(offsets, marks),
        }
    )


def find_repeated_marks(
    texts: DataFrame, extract: Extractor, expected_keys: float
) -> DataFrame:
    """Return the ``marks`` of keys that occur more than once in the corpus, grouped by ``doc_id`` and ``part``.

    Keys are extracted from ``text``, and texts without duplicate keys are omitted. A long document may be split into
    parts, which are never merged into one row. ``part`` defaults to 0 if the column is missing. Keys are shuffled as
    arrays, which is much cheaper than one row per key. ``expected_keys`` only controls the number of tasks.
    """
    buckets = max(
        math.ceil(expected_keys / KEYS_PER_TASK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    entry_fields = "ids array<long>, marks array<long>"
    # An entry's bucket depends on the entries buffered with it, so task retries must see the same row order.
    part_expr = "bigint(part)" if "part" in texts.columns else "0L"
    sorted_texts = texts.selectExpr(
        "doc_id", f"{part_expr} AS part", "text"
    ).sortWithinPartitions("doc_id", "part")
    bucketed = sorted_texts.mapInArrow(
        partial(_extract_and_partition, extract=extract, buckets=buckets),
        f"bucket int, keys array<long>, {entry_fields}, stand_ins array<long>",
    )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(buckets, "bucket").groupBy("bucket")

    def keep_duplicates(parcels: pa.Table) -> pa.Table:
        return _filter_duplicate_keys(parcels, buckets)

    duplicates = group_by_bucket(bucketed).applyInArrow(
        keep_duplicates, f"bucket int, {entry_fields}"
    )
    return group_by_bucket(duplicates).applyInArrow(
        _group_marks_by_text, "doc_id long, part long, marks array<long>"
    )
