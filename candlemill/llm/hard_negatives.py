"""Mine triplets for contrastive training: an anchor, a same-label positive, and negatives that score nearly as high.

Negatives scoring just below the positive are the most informative, while those that score as high are often
mislabeled. Each anchor-positive pair therefore selects its negatives from a score window.

Vectors are hash-partitioned by id into size-bounded shards, so neither a frequent label nor a frequent vector causes
skew. Each shard is an inverted multi-index queried by blocks of anchors, and a task emits only the top-k rows per
window. Shards are searched in waves of increasing size: each wave's results raise the windows' lower bounds for the
next, so later shards terminate earlier and return very few rows. The result is identical to scoring all pairs.

For positives, rows are sharded by label and an anchor queries only its own label's shards. With many small classes,
whose windows would never fill in a mixed shard, this keeps the positive search linear in the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small, empty_frame, materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import is_finite
from candlemill.llm.frames import (
    bounded_sample,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
)
from candlemill.llm.multi_index import (
    GREATEST_SCORE,
    LEAST_SCORE,
    Codebooks,
    MultiIndex,
    WindowedTopK,
    fit_codebooks,
)
from candlemill.operators.ordering import top_per_group
from candlemill.schemas import INT, LONG, schema

TRIPLETS = schema(
    anchor_id=LONG,
    positive_id=LONG,
    rank=INT,
    negative_id=LONG,
    positive_score=LONG,
    negative_score=LONG,
)

_WINDOW_KEY = ["anchor_id", "window_id"]
_HITS_SCHEMA = schema(anchor_id=LONG, window_id=LONG, vec_id=LONG, score=LONG)
_ANCHORS_PER_BATCH = 2_048
# Labels that fill at most this fraction of a shard go into shared shards.
_RARE_LABEL_FRACTION = 1 / 8


@dataclass(frozen=True)
class MiningConfig:
    """Settings that control triplet selection.

    Attributes:
        positives: Number of top-scoring same-label rows per anchor, excluding the anchor itself.
        negatives: Number of top-scoring rows with other labels per positive. Their scores must be between
            ``least_percent`` and ``most_percent`` of the positive's score, inclusive.
        scale: Each component x is quantized to floor(scale * x), so scores are integers and identical across machines.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


@dataclass(frozen=True)
class IndexConfig:
    """Indexing and partitioning settings. These affect performance only, not results.

    Attributes:
        sample_values: Maximum number of vector components sampled to fit the codebooks. All rows are still indexed.
        task_values: Target number of vector components per shard and per anchor block.
        cell_rows: Target number of rows per index cell within a shard.
        wave_growth: Number of shards in the first wave, and the factor by which each later wave grows the total.
    """

    sample_values: int = 2**18
    task_values: int = 2**22
    cell_rows: int = 128
    wave_growth: int = 32


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _search_shard(
    shard: pa.Table, queries: pa.Table, codebooks: Codebooks, k: int, same_label: bool
) -> Iterator[list]:
    """Yield one shard's top ``k`` rows for each query window, as batches of ``_HITS_SCHEMA`` columns."""
    if not len(shard) or not len(queries):
        return
    shard = shard.sort_by("vec_id")
    dim = sum(codebook.shape[1] for codebook in codebooks)
    shard_labels = pc.unique(shard["label"])
    index = MultiIndex(
        codebooks,
        _to_padded_matrix(shard["vector"], dim),
        pc.index_in(shard["label"], shard_labels).to_numpy(),
    )
    for start in range(0, len(queries), _ANCHORS_PER_BATCH):
        batch = queries.slice(start, _ANCHORS_PER_BATCH)
        max_windows = pc.max(pc.list_value_length(batch["window_ids"])).as_py()
        top_k = WindowedTopK(
            _to_padded_matrix(batch["lows"], max_windows, 1),
            _to_padded_matrix(batch["highs"], max_windows, 0),
            k,
        )
        query_labels = (
            pc.index_in(batch["label"], shard_labels).fill_null(-1).to_numpy()
        )
        index.search(
            _to_padded_matrix(batch["vector"], dim), query_labels, same_label, top_k
        )
        anchor_indices, window_indices, _ = hit_indices = np.nonzero(top_k.rows >= 0)
        window_ids = _to_padded_matrix(batch["window_ids"], max_windows)[
            anchor_indices, window_indices
        ]
        id_columns = (
            batch["anchor_id"].to_numpy()[anchor_indices],
            window_ids,
            shard["vec_id"].to_numpy()[top_k.rows[hit_indices]],
        )
        yield [*id_columns, top_k.scores[hit_indices]]


class _MixedSharding:
    """Shards rows regardless of label. Every anchor block queries every shard."""

    def __init__(self, df: DataFrame, num_shards: int, num_blocks: int):
        self._rows = df
        self.shards = num_shards
        self._blocks = num_blocks

    def placed(self, wave: range) -> tuple[DataFrame, int]:
        """Return the rows with layout columns ``shards``, ``blocks`` and ``first_task``, and the wave's task count."""
        layout_exprs = (
            f"{self.shards} AS shards",
            f"{self._blocks} AS blocks",
            "0 AS first_task",
        )
        return self._rows.selectExpr("*", *layout_exprs), len(wave) * self._blocks


class _LabelSharding:
    """Shards rows by label. Each common label gets up to ``shards`` dedicated shards, and rare labels share shards.

    There are only a few common labels per shard, so their lookup table is no larger than a stage's task list.
    """

    def __init__(
        self, df: DataFrame, total: int, rows_per_shard: int, rows_per_block: int
    ):
        self._rows = df.selectExpr("*", "xxhash64(label) AS label_key")
        label_counts_df = self._rows.groupBy("label_key").agg(
            *exprs("count(*) AS n", "count_if(is_anchor) AS anchors")
        )
        layout_exprs = (
            f"int(ceil(n / {rows_per_shard})) AS shards",
            f"int(ceil(anchors / {rows_per_block})) AS blocks",
        )
        self._common = materialize(
            label_counts_df.filter(
                F.col("n") > rows_per_shard * _RARE_LABEL_FRACTION
            ).selectExpr("*", *layout_exprs)
        )
        stats_exprs = (
            "count(*)",
            "nvl(sum(n), 0)",
            "nvl(max(shards) FILTER (WHERE blocks > 0), 1)",
        )
        self._labels, num_common_rows, self.shards = self._common.selectExpr(
            *stats_exprs
        ).first()
        self._shared = math.ceil((total - num_common_rows) / rows_per_shard)

    def placed(self, wave: range) -> tuple[DataFrame, int]:
        """See ``_MixedSharding.placed``. Shared shards are assigned to the first tasks of the first wave."""
        num_shared = 0 if wave.start else self._shared
        wave_shards_expr = f"greatest(least(shards, {wave.stop}) - {wave.start}, 0L)"
        common_df = self._common.selectExpr(
            "*", f"{wave_shards_expr} * blocks AS tasks"
        )
        first_task_expr = (
            f"{num_shared} + sum(tasks) OVER (ORDER BY label_key) - tasks AS first_task"
        )
        layout_df = broadcast_if_small(
            common_df.selectExpr("label_key", "shards", "blocks", first_task_expr),
            self._labels,
        )
        df = self._rows.join(layout_df, "label_key", "left").fillna(
            1, ["shards", "blocks"]
        )
        df = df.withColumn(
            "first_task",
            F.expr(f"nvl(first_task, pmod(label_key, {max(num_shared, 1)}))"),
        )
        return df, num_shared + common_df.selectExpr("nvl(sum(tasks), 0)").first()[0]


def _assign_search_tasks(
    df: DataFrame, windows_df: DataFrame, wave: range
) -> tuple[DataFrame, DataFrame]:
    """Replicate shard rows and anchor queries to each ``task``, which is one (shard, anchor block) pair in the wave."""
    task_expr = f"int(first_task + (shard - {wave.start}) * blocks + block) AS task"
    df = df.filter(f"shards > {wave.start} AND blocks > 0")
    shards_df = (
        df.selectExpr("*", "pmod(xxhash64(vec_id), shards) AS shard")
        .filter(F.col("shard").between(wave[0], wave[-1]))
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
        .selectExpr("vec_id", "label", "vector", task_expr)
    )
    shard_expr = (
        f"explode(sequence({wave.start}, least(shards, {wave.stop}) - 1)) AS shard"
    )
    queries_df = (
        windows_df.groupBy("anchor_id")
        .agg(*exprs("collect_list(struct(window_id, low, high)) AS own"))
        .selectExpr(
            "anchor_id",
            "own.window_id AS window_ids",
            "own.low AS lows",
            "own.high AS highs",
        )
        .join(
            df.filter("is_anchor").withColumnRenamed("vec_id", "anchor_id"), "anchor_id"
        )
        .selectExpr("*", "pmod(xxhash64(anchor_id), blocks) AS block", shard_expr)
        .selectExpr(
            "anchor_id", "window_ids", "lows", "highs", "label", "vector", task_expr
        )
    )
    return shards_df, queries_df


def _group_by_task(df: DataFrame, num_tasks: int) -> GroupedData:
    # Both sides of the cogroup derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    return df.toDF(*df.columns).repartitionById(num_tasks, "task").groupBy("task")


class _ShardedIndex:
    """A sharded index over ``total`` vectors of up to ``dim`` dimensions, of which ``anchors`` are used as queries."""

    def __init__(
        self, df: DataFrame, total: int, anchors: int, dim: int, indexing: IndexConfig
    ):
        rows_per_task = max(indexing.task_values // dim, 1)
        # Spread even a small table across the available cores, up to the size of the first wave.
        min_shards = min(
            df.sparkSession.sparkContext.defaultParallelism, indexing.wave_growth
        )
        num_shards = max(math.ceil(total / rows_per_task), min_shards)
        self._growth = max(indexing.wave_growth, 2)
        self._mixed = _MixedSharding(df, num_shards, math.ceil(anchors / rows_per_task))
        self._by_label = _LabelSharding(
            df, total, math.ceil(total / num_shards), rows_per_task
        )

        sample = bounded_sample(
            df, F.col("vec_id"), max(indexing.sample_values // dim, 1), total
        ).toArrow()
        num_codewords = max(
            round(math.sqrt(total / num_shards / indexing.cell_rows)), 2
        )
        self._codebooks = fit_codebooks(
            _to_padded_matrix(sample["vector"], dim), num_codewords
        )

    def best(self, windows_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per window, with their ``rank``, among those scoring in ``[low, high]``."""
        sharding = self._by_label if same_label else self._mixed
        top_k_df = empty_frame(windows_df.sparkSession, _HITS_SCHEMA).selectExpr(
            "*", "0 AS rank"
        )
        first_shard = 0
        while first_shard < sharding.shards:
            wave = range(
                first_shard, min(max(first_shard, 1) * self._growth, sharding.shards)
            )
            lower_bounds_df = top_k_df.filter(f"rank = {k}").selectExpr(
                *_WINDOW_KEY, "score AS floor"
            )
            narrowed_df = windows_df.join(
                lower_bounds_df, _WINDOW_KEY, "left"
            ).withColumn("low", F.greatest("low", "floor"))
            df, num_tasks = sharding.placed(wave)
            grouped_sides = (
                _group_by_task(side, num_tasks)
                for side in _assign_search_tasks(df, narrowed_df, wave)
            )
            hits_df = self._found(*grouped_sides, k, same_label).unionByName(
                top_k_df.drop("rank")
            )
            top_k_df = materialize_and_clean_shuffle(
                top_per_group(
                    hits_df, _WINDOW_KEY, [F.desc("score"), "vec_id"], k, "rank"
                )
            )
            first_shard = wave.stop
        return top_k_df

    def _found(
        self, shards: GroupedData, queries: GroupedData, k: int, same_label: bool
    ) -> DataFrame:
        """Cogroup a wave's shards with their queries and return each shard's top ``k`` hits per window."""
        codebooks = self._codebooks

        def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
            batches = [
                np.empty((len(_HITS_SCHEMA), 0), np.int64),
                *_search_shard(shard, queries, codebooks, k, same_label),
            ]
            return pa.table(list(np.hstack(batches)), _HITS_SCHEMA.names)

        return shards.cogroup(queries).applyInArrow(search, _HITS_SCHEMA)


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    valid_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter(f"label IS NOT NULL AND forall(embedding, x -> {is_finite('x')})")
    content_expr = f"struct(transform(embedding, x -> floor({scale} * x)) AS vector, label, is_anchor) AS content"
    return deduplicate_by_id(
        materialize(valid_df.selectExpr("vec_id", content_expr)), "vec_id", "content"
    ).select("vec_id", "content.*")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``TRIPLETS`` for the rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) matching ``is_anchor``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then by ascending id.
    ``rank`` numbers each positive's negatives from 1; a positive with no negatives in its window is omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the greatest vector and then the greatest label. Shorter vectors, including empty ones, are zero-padded.
    Other columns are ignored, and empty input produces empty output. Vectors large enough for scores to overflow
    64 bits raise an error.
    """
    vectors_df = _prepare_embeddings(embeddings, is_anchor, mining.scale)
    total, anchors, dim = vectors_df.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    if not anchors:
        return empty_frame(vectors_df.sparkSession, TRIPLETS)
    index = _ShardedIndex(vectors_df, total, anchors, max(dim, 2), indexing)

    # An anchor may appear in its own top-k, so fetch one extra row.
    unbounded_window = (
        F.lit(0).alias("window_id"),
        F.lit(LEAST_SCORE).alias("low"),
        F.lit(GREATEST_SCORE).alias("high"),
    )
    positive_windows_df = vectors_df.filter("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), *unbounded_window
    )
    neighbors_df = index.best(
        positive_windows_df, mining.positives + 1, same_label=True
    ).filter("vec_id != anchor_id")
    positives_df = top_per_group(
        neighbors_df, ["anchor_id"], ["rank"], mining.positives
    ).selectExpr("anchor_id", "vec_id AS window_id", "score AS positive_score")
    one_percent_expr = "CAST(positive_score AS DECIMAL(19, 0)) * 0.01"
    negative_windows_df = materialize(
        positives_df.selectExpr(
            "*",
            f"bigint(ceil({one_percent_expr} * {mining.least_percent})) AS low",
            f"bigint(floor({one_percent_expr} * {mining.most_percent})) AS high",
        )
    )
    triplets_df = index.best(
        negative_windows_df, mining.negatives, same_label=False
    ).join(negative_windows_df, _WINDOW_KEY)
    column_mapping = {
        "window_id": "positive_id",
        "vec_id": "negative_id",
        "score": "negative_score",
    }
    return triplets_df.withColumnsRenamed(column_mapping).select(*TRIPLETS.names)
