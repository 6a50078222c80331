"""Tests for hard negative mining, checked against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill.llm import hard_negatives
from candlemill.llm.hard_negatives import (
    TRIPLETS,
    IndexConfig,
    MiningConfig,
    mine_hard_negatives,
)
from candlemill.llm.multi_index import (
    GREATEST_SCORE,
    LEAST_SCORE,
    MultiIndex,
    MultiSequence,
    WindowedTopK,
    fit_codebooks,
)
from tests.llm.corpus import with_extra_columns


def brute_force_triplets(
    rows: list[tuple], anchor_interval: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_records = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            record = [math.floor(mining.scale * x) for x in vector], label
            valid_records[vec_id] = max(record, valid_records.get(vec_id, record))
    triplets = []
    for anchor in (vec_id for vec_id in valid_records if vec_id % anchor_interval == 0):
        anchor_vector, anchor_label = valid_records[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor_vector, vector))
            for vec_id, (vector, _) in valid_records.items()
        }
        ranked_ids = sorted(
            valid_records.keys() - {anchor},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        for positive in [
            vec_id for vec_id in ranked_ids if valid_records[vec_id][1] == anchor_label
        ][: mining.positives]:
            low, high = (
                percent * scores[positive]
                for percent in (mining.least_percent, mining.most_percent)
            )
            candidates = [
                vec_id
                for vec_id in ranked_ids
                if valid_records[vec_id][1] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(candidates[: mining.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_mined_triplets(
    spark, rows: list[tuple], anchor_interval: int, **options
) -> list[tuple]:
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    conflicting_columns_df = with_extra_columns(
        embeddings, "vector", "shard", "score", "is_anchor"
    )
    triplets = mine_hard_negatives(
        conflicting_columns_df, F.col("vec_id") % anchor_interval == 0, **options
    )
    assert triplets.schema.simpleString() == TRIPLETS.simpleString()
    return sorted(map(tuple, triplets.collect()))


def make_clustered_vectors(count: int, dim: int, num_clusters: int = 6) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(num_clusters, dim))
    return (
        centroids[rng.integers(num_clusters, size=count)]
        + rng.normal(size=(count, dim)) / 5
    )


def test_duplicate_vectors_across_multiple_shards_blocks_and_waves(spark):
    vectors = make_clustered_vectors(600, 7)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector.tolist(), vec_id % 11 % 4)
        for vec_id, vector in enumerate(vectors, -100)
    ]
    expected = brute_force_triplets(rows, 5)
    small_config = IndexConfig(
        sample_values=700, task_values=490, cell_rows=4, wave_growth=3
    )
    assert (
        len(expected) > 1_000
        and collect_mined_triplets(spark, rows, 5, indexing=small_config) == expected
    )


def test_skewed_labels_and_label_without_anchors(spark):
    labels = [
        -1 if vec_id % 3 == 0 else -2 if vec_id % 2 else vec_id // 12
        for vec_id in range(600)
    ]
    rows = list(zip(range(600), make_clustered_vectors(600, 6).tolist(), labels))
    small_config = IndexConfig(
        sample_values=600, task_values=540, cell_rows=4, wave_growth=2
    )
    assert (
        collect_mined_triplets(spark, rows, 2, indexing=small_config)
        == brute_force_triplets(rows, 2)
        != []
    )


def test_positive_search_partitions_by_label_and_splits_hot_labels(spark):
    select_exprs = (
        "id AS vec_id",
        "string(if(id % 3 = 0, -1, id div 15)) AS label",
        "array(id) AS vector",
    )
    df = spark.range(30_000).selectExpr(*select_exprs, "id % 5 = 0 AS is_anchor")
    windows = df.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "0 AS window_id", "0 AS low", "1 AS high"
    )
    sharding = hard_negatives._LabelSharding(df, 30_000, 1_000, 1_000)
    assigned_df, num_tasks = sharding.placed(range(sharding.shards))
    shard_rows, query_rows = (
        side.toPandas()
        for side in hard_negatives._assign_search_tasks(
            assigned_df, windows, range(sharding.shards)
        )
    )
    assert (sharding.shards, num_tasks, sorted(set(shard_rows.task))) == (
        10,
        20 + 10 * 2,
        list(range(40)),
    )
    assert (len(shard_rows), len(query_rows)) == (
        20_000 + 10_000 * 2,
        4_000 + 2_000 * 10,
    )
    assert (
        max(side.task.value_counts().max() for side in (shard_rows, query_rows)) < 1_500
    )


def test_edge_case_rows_and_ties_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, (rng.integers(-2, 4, size=3) / 256).tolist(), vec_id % 3)
        for vec_id in range(120)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.01],
        [0.01] * 5,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
        [-0.001] * 3,
    ]
    rows += [(200 + 2 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 3, 1),
        (300, [1.0] * 3, None),
        (302, [0.01] * 3, 9),
        rows[4],
        (6, [0.02] * 3, 2),
    ]
    rows += [(304, [0.01] * 3, 8), (306, [-0.01] * 3, 8)]
    mining = MiningConfig(positives=4, negatives=2, least_percent=30, most_percent=100)
    assert collect_mined_triplets(
        spark, rows, 2, mining=mining
    ) == brute_force_triplets(rows, 2, mining)


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = [
        (vec_id, [4e6 + vec_id / 256, 4e6 * (vec_id % 2 == 0)], vec_id % 2)
        for vec_id in range(30)
    ]
    expected = brute_force_triplets(rows, 10)
    assert (
        expected[0][-1] > 2**53 and collect_mined_triplets(spark, rows, 10) == expected
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="may not fit 64 bits"):
        collect_mined_triplets(spark, [(0, [1e30], 1)], 10)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 1)], [(0, [], 1)]],
    ids=["no rows", "no anchor", "only an anchor"],
)
def test_returns_no_triplets_without_anchors_or_candidates(spark, rows):
    assert collect_mined_triplets(spark, rows, 50) == []


def test_multi_sequence_yields_all_cells_in_descending_bound_order():
    rng = np.random.default_rng(3)
    queries = np.arange(20)
    first_bounds = rng.normal(size=(20, 7))
    second_bounds = rng.normal(size=(20, 4))
    sequence = MultiSequence(first_bounds, second_bounds)
    cell_bounds = (first_bounds[:, :, None] + second_bounds[:, None]).reshape(20, -1)
    assert (
        np.column_stack([sequence.pop(queries) for _ in range(28)])
        == np.argsort(-cell_bounds)
    ).all()
    assert np.isneginf(sequence.next_bounds(queries)).all()


def test_search_is_exact_and_prunes_most_pairs_on_clustered_vectors():
    vectors = np.floor(256 * make_clustered_vectors(6_000, 16, 12)).astype(np.int64)
    labels = np.arange(6_000) % 5
    top_k = WindowedTopK(
        np.full((50, 1), LEAST_SCORE), np.full((50, 1), GREATEST_SCORE), 3
    )
    index = MultiIndex(fit_codebooks(vectors[:1_000], 32), vectors, labels)
    assert index.search(vectors[:50], labels[:50], False, top_k) < 50 * 6_000 / 4
    scores = np.where(
        labels[:50, None] != labels, vectors[:50] @ vectors.T, LEAST_SCORE
    )
    assert (top_k.rows[:, 0] == np.argsort(-scores, kind="stable")[:, :3]).all()


@pytest.mark.parametrize("largest", [3, 1_400, 3_000, 30_000_000, 900_000_000])
def test_windowed_top_k_is_exact_across_precision_limits(largest):
    rng = np.random.default_rng(largest)
    vectors = largest - rng.integers(4, size=(900, 4))
    labels = np.arange(900) % 3
    scores = vectors[:40] @ vectors.T
    upper_bounds = np.sort(scores)[:, [-1, 600, 100]]
    top_k = WindowedTopK(upper_bounds // 2, upper_bounds, 3)
    MultiIndex(fit_codebooks(vectors, 5), vectors, labels).search(
        vectors[:40], labels[:40], False, top_k
    )
    is_candidate = (labels[:40, None] != labels)[:, None] & (
        scores[:, None] <= upper_bounds[:, :, None]
    )
    assert (
        top_k.rows
        == np.argsort(-np.where(is_candidate, scores[:, None], -1), kind="stable")[
            :, :, :3
        ]
    ).all()


def test_queries_are_batched_when_no_cell_can_be_pruned(monkeypatch):
    vectors = np.random.default_rng(4).integers(-50, 50, size=(4_000, 64))
    labels = np.arange(4_000) % 5
    index = MultiIndex(fit_codebooks(vectors, 16), vectors, labels)
    visited_cells = []
    original_rows_of = index._rows_of
    monkeypatch.setattr(
        index,
        "_rows_of",
        lambda cell: visited_cells.append(cell) or original_rows_of(cell),
    )
    top_k = WindowedTopK(
        np.full((200, 1), LEAST_SCORE), np.full((200, 1), GREATEST_SCORE), 3
    )
    assert index.search(vectors[:200], labels[:200], False, top_k) > 0.9 * 200 * 4_000
    assert np.bincount(visited_cells).max() <= 9
