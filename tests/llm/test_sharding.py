from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.sharding import assign_shards, minimax_boundaries, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)


def compute_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.append(0, np.cumsum(sizes))
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = np.array(
            [
                np.maximum(
                    min_capacity[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return min_capacity[-1]


def loads(manifest: list) -> Counter:
    shard_sizes = Counter()
    for row in manifest:
        shard_sizes[row.shard] += row.size
    return shard_sizes


def assert_contiguous_slots(manifest: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("spread, shards", [(3_000, 24), (2**62, 5), (700, 1)])
def test_boundaries_minimize_largest_shard_size(spark, spread, shards):
    rng = random.Random(spread)
    sizes = {
        rng.randint(-spread, spread): int(rng.paretovariate(1.5) * 10)
        for _ in range(600)
    }
    boundaries = minimax_boundaries(
        spark.createDataFrame(list(sizes.items()), "position long, size long"), shards
    )
    shard_sizes = Counter()
    for position, size in sizes.items():
        shard_sizes[bisect_right(boundaries, position)] += size
    assert len(shard_sizes) == shards
    assert max(shard_sizes.values()) == compute_min_capacity(
        [sizes[position] for position in sorted(sizes)], shards
    )


def test_shard_manifest_query_colocates_duplicates_in_contiguous_shards(
    spark, corpus_dir, corpus_rows
):
    manifest = queries.shard_manifest(spark, corpus_dir).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in manifest}
    shards_by_text = defaultdict(list)
    for doc_id, text in sorted(corpus_rows):
        shards_by_text[text].append(shard_by_doc_id[doc_id])
    shard_ids = [shard for shards in shards_by_text.values() for shard in shards]
    assert shard_ids == sorted(shard_ids) and set(shard_ids) == set(range(24))
    assert all(len(set(shards)) == 1 for shards in shards_by_text.values())
    sizes = [
        (len(text.encode()) + 8) * len(shards)
        for text, shards in shards_by_text.items()
    ]
    assert max(loads(manifest).values()) == compute_min_capacity(sizes, 24)
    assert_contiguous_slots(manifest)


def test_hot_key_gets_its_own_shard_and_remaining_shards_are_balanced(spark):
    rows = [
        (doc_id, "same" * 20 if doc_id % 3 == 0 else f"{doc_id:080}")
        for doc_id in range(300)
    ]
    assert sorted(
        loads(assign_shards(make_documents_df(spark, rows), 5).collect()).values()
    ) == [4_400] * 4 + [8_800]


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 200_000))]
    documents = with_extra_columns(
        make_documents_df(spark, rows),
        "size",
        "position",
        "shard",
        "slot",
        "place",
        "_slice",
    )
    manifest_df = assign_shards(documents, 24)
    manifest = manifest_df.collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(payload) + 8, zlib.crc32(payload)) for doc_id, payload in payloads
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )
    assert_contiguous_slots(manifest)

    write_shards(documents, manifest_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {
        (row.shard, row.slot, zlib.crc32((row.text or "").encode()), row.size)
        for row in written_rows
    } == {(row.shard, row.slot, row.text_crc32, "extra") for row in manifest}


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
