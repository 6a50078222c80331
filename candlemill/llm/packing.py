"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. Pieces are hash-partitioned into pools of bounded size. In a
pool, each sequence starts with the longest remaining piece, and a subset-sum table, stored as an integer bitset,
selects the lengths that leave the least slack (Gupta and Ho 1999; Fleszar and Hindi 2002).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import prepare_lookup, materialize
from candlemill.llm.encoding import Encoder
from candlemill.llm.frames import text_or_empty, temp_column_name
from candlemill.llm.texts import to_binary_array, ranges, iter_batch_slices
from candlemill.operators.ordering import add_row_numbers

CAPACITY = 2048
END_ID = 1
# Large enough to fill nearly every sequence exactly, and small enough to fit in one task's memory.
POOL_PIECES = 16_384


def _find_best_fill(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter[int]:
    """Return piece counts by length for the fullest sequence containing a longest piece. ``lengths`` must be sorted."""
    selected = Counter({lengths[-1]: 1})
    slack = capacity - lengths[-1]
    reachable_sums = 1
    slack_mask = (2 << slack) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, slack)]):
        # Binary splitting: groups of 1, 2, 4, ... pieces can represent every count up to the number available.
        available = min(length_counts[length] - selected[length], slack // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((reachable_sums, length, group_size))
            reachable_sums |= (reachable_sums << length * group_size) & slack_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable_sums >> slack:
            break
    target_sum = reachable_sums.bit_length() - 1
    for previous_sums, length, group_size in reversed(steps):
        if not previous_sums >> target_sum & 1:
            selected[length] += group_size
            target_sum -= length * group_size
    return selected


def pack_minimum_slack(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[list[int]]:
    """Yield the piece lengths of each sequence until every piece in ``length_counts`` is packed."""
    length_counts = +Counter(length_counts)
    lengths = sorted(length_counts)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    while lengths:
        selected = _find_best_fill(length_counts, lengths, capacity)
        num_repeats = min(
            length_counts[length] // count for length, count in selected.items()
        )
        yield from [sorted(selected.elements(), reverse=True)] * num_repeats
        for length, count in selected.items():
            length_counts[length] -= count * num_repeats
            if not length_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into full-length pieces plus a remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32) and ``doc_tokens``. A null or empty
    text produces only the end id. Rows with null or duplicate ids are kept. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                ids, doc_offsets = encoder.ids(batch["text"][batch_slice])
                ids = np.insert(ids, doc_offsets[1:], end_id)
                doc_offsets = doc_offsets + np.arange(len(doc_offsets))
                doc_lengths = np.diff(doc_offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                starts = capacity * ranges(0, piece_counts)
                piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(ids.view(np.uint8), 4 * piece_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                    }
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def _with_row_hashes(pieces: DataFrame, hash_col: str) -> tuple[DataFrame, int]:
    """Return the pieces with a row hash salted by occurrence number among duplicates, and the total row count."""
    hashable_cols = [
        name
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = pieces.select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("serial")
    )
    df = materialize(
        df.withColumn(
            "digest", F.xxhash64(*(F.col("piece")[name] for name in hashable_cols))
        )
    )
    duplicate_digests = prepare_lookup(df.groupBy("digest").count().filter("count > 1"))
    numbered = df.selectExpr("*", "1L AS occurrence")
    if not duplicate_digests.isEmpty():
        duplicates = add_row_numbers(
            df.join(duplicate_digests, "digest", "left_semi"),
            ["digest"],
            ["serial"],
            "occurrence",
        )
        numbered = numbered.join(duplicate_digests, "digest", "left_anti").unionByName(
            duplicates
        )
    return (
        numbered.select("piece.*", F.xxhash64("digest", "occurrence").alias(hash_col)),
        df.count(),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Only ``doc_id``, ``start`` and ``length`` are required; other columns are passed through. Pools are assigned by a
    row hash salted by occurrence number, so duplicate rows also spread evenly and the result is independent of the
    input partitioning. Pieces of equal length are assigned in id order. Sequence ids are unique but may have gaps.
    Empty input gives empty output.
    """
    pool_col = temp_column_name("pool")
    hash_col = temp_column_name("lot")
    pieces, num_pieces = _with_row_hashes(
        pieces.drop("sequence_id", "offset"), hash_col
    )
    num_pools = max(math.ceil(num_pieces / pool_pieces), 1)
    sort_cols = ("length", "doc_id", "start", hash_col)

    def pack_pool(table: pa.Table) -> pa.Table:
        assignments = []
        for sequence_index, lengths in enumerate(
            pack_minimum_slack(Counter(table["length"].to_pylist()), capacity)
        ):
            offset = 0
            for length in lengths:
                assignments.append((length, sequence_index, offset))
                offset += length
        _, sequence_indices, offsets = np.array(sorted(assignments), np.int64).T
        sorted_table = table.sort_by(
            [(name, "ascending") for name in sort_cols]
        ).drop_columns([pool_col, hash_col])
        sequence_ids = pa.array(
            sequence_indices * num_pools + table[pool_col][0].as_py()
        )
        return sorted_table.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    schema = (
        pieces.drop(hash_col)
        .selectExpr("*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset")
        .schema
    )
    pooled = pieces.withColumn(pool_col, F.pmod(hash_col, F.lit(num_pools)).cast("int"))
    return (
        pooled.repartitionById(num_pools, pool_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``tokens`` count and the positions of its ``pieces``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.call_function(
                "rpad", ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "tokens",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
