"""Market-wide correlation search and clustering, using one plan at any scale and never materializing all pairs.

Each symbol's daily log returns are packed into one row, and identical series are deduplicated. Distributed k-means
partitions the remaining n series into about sqrt(n) cells. Spark then cogroups pairs of bounded-size blocks; a task
correlates each pair by matrix multiplication and emits a few rows per symbol. No series is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small, prepare_lookup, materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import is_finite
from candlemill.operators.components import find_component_roots
from candlemill.operators.ordering import add_row_numbers, top_per_group
from candlemill.operators.panel import DailyPanel
from candlemill.operators.return_blocks import find_top_peers, find_spanning_edges

MIN_SHARED_DAYS = 20
BLOCK_SYMBOLS = 4_096

# Maximum values per block (symbols x days): 32 MB as a matrix.
_BLOCK_VALUES = 4_000_000
_KMEANS_ITERATIONS = 2
_INITIAL_PROBES = 2

BlockComparator = Callable[[pa.Table, pa.Table], pa.Table]


def _pack_series(points: DataFrame) -> DataFrame:
    """Pack ``symbol``, ``day`` and ``value`` rows into one row of ``days`` and ``returns`` arrays per symbol."""
    series = points.groupBy("symbol").agg(
        *exprs("sort_array(collect_list(struct(day, value))) AS points")
    )
    return series.selectExpr("symbol", "points.day AS days", "points.value AS returns")


def _compare_block_pairs(
    queries: DataFrame, candidates: DataFrame, comparator: BlockComparator, schema: str
) -> DataFrame:
    """Cogroup query and candidate blocks and apply ``comparator`` to each pair.

    Each series has a ``cell``, a ``block`` within it, and ``partners``: the other side's blocks to compare against.
    """

    def group_by_block_pair(df: DataFrame, block_cols: str) -> DataFrame:
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references.
        columns = (f"{name} AS {name}" for name in ("symbol", "days", "returns"))
        exploded = df.selectExpr("*", "explode(partners) AS partner")
        return exploded.selectExpr(
            f"concat_ws('/', cell, {block_cols}) AS meeting", *columns
        ).groupBy("meeting")

    cogrouped = group_by_block_pair(queries, "block, partner").cogroup(
        group_by_block_pair(candidates, "partner, block")
    )
    return cogrouped.applyInArrow(comparator, schema)


def _assign_hash_blocks(
    series: DataFrame, num_blocks: str | int, num_partner_blocks: str | int
) -> DataFrame:
    """Hash-partition series into blocks and pair each block with every block on the other side."""
    return series.selectExpr(
        "*",
        f"pmod(xxhash64(symbol), {num_blocks}) AS block",
        f"sequence(0, {num_partner_blocks} - 1) AS partners",
    )


@dataclass(frozen=True)
class _MarketSeries:
    """The market's non-constant return series with enough observations.

    ``size`` counts the retained series. ``copies`` maps each dropped duplicate ``symbol`` to an identical ``peer``.
    """

    series: DataFrame
    size: int
    copies: DataFrame
    calendar: np.ndarray
    min_days: int
    block_symbols: int

    @classmethod
    def from_panel(
        cls, panel: DailyPanel, min_days: int, block_symbols: int, keep_copies: int
    ) -> _MarketSeries:
        points = panel.returns().filter(is_finite("log_return"))
        eligible = materialize(
            _pack_series(
                points.selectExpr(
                    "symbol", "unix_date(date) AS day", "log_return AS value"
                )
            ).filter(
                f"size(days) >= {int(min_days)} AND array_min(returns) < array_max(returns)"
            )
        )
        dedup_cols = ["days", "returns"]
        series = materialize(
            top_per_group(eligible, dedup_cols, ["symbol"], keep_copies).drop("place")
        )
        duplicates = eligible.join(series, "symbol", "left_anti")
        copies = duplicates.join(
            series.withColumnRenamed("symbol", "peer"), dedup_cols
        ).select("symbol", "peer")

        size = series.count()
        parallelism = series.sparkSession.sparkContext.defaultParallelism
        block_size = min(
            block_symbols,
            _BLOCK_VALUES // max(len(panel.calendar), 1),
            math.ceil(size / parallelism),
        )
        return cls(
            series, size, copies, np.array(panel.calendar), min_days, max(block_size, 1)
        )

    @property
    def cells(self) -> int:
        return math.isqrt(self.size) + 1

    def blocks_for(self, num_rows: int) -> int:
        return max(math.ceil(num_rows / self.block_symbols), 1)

    def nominate(
        self, queries: DataFrame, candidates: DataFrame, count: int, min_days: int
    ) -> DataFrame:
        """Return the top ``count`` candidates for each query series within each block pair."""
        calendar = self.calendar

        def find_block_peers(left: pa.Table, right: pa.Table) -> pa.Table:
            return find_top_peers(left, right, calendar, min_days, count)

        return _compare_block_pairs(
            queries,
            candidates,
            find_block_peers,
            "symbol STRING, peer STRING, correlation DOUBLE",
        )

    def nearest_cells(self, centroids: DataFrame, count: int) -> DataFrame:
        """Match each series to its ``count`` nearest cells by correlation; ``choice`` 1 is its assigned cell."""
        series_blocks = self.blocks_for(self.size)
        cell_blocks = self.blocks_for(self.cells)
        sides = (
            _assign_hash_blocks(self.series, series_blocks, cell_blocks),
            _assign_hash_blocks(centroids, cell_blocks, series_blocks),
        )
        matches = self.nominate(
            *(side.selectExpr("*", "'' AS cell") for side in sides), count, min_days=0
        )
        ranked_cells = top_per_group(
            matches, ["symbol"], [F.desc("correlation"), "peer"], count, "choice"
        )
        return self.series.join(
            ranked_cells.selectExpr("symbol", "peer AS cell", "choice"), "symbol"
        )

    def centres(self) -> DataFrame:
        """Compute each cell's centroid by running k-means over all series, with seeds selected by hash."""
        seed_expr = "min_by(struct(days, returns), xxhash64(symbol, 1)) AS seed"
        seeds = self.series.groupBy(
            *exprs(f"pmod(xxhash64(symbol), {self.cells}) AS cell")
        ).agg(*exprs(seed_expr))
        centroids = seeds.selectExpr("concat('cell ', cell) AS symbol", "seed.*")
        rms_expr = "sqrt(aggregate(returns, 0D, (total, value) -> total + value * value) / size(returns)) AS scale"
        for _ in range(_KMEANS_ITERATIONS):
            points = (
                self.nearest_cells(centroids, 1)
                .selectExpr("*", rms_expr)
                .selectExpr(
                    "cell AS symbol",
                    "scale",
                    "inline(arrays_zip(days, returns)) AS (day, value)",
                )
            )
            centroids = _pack_series(
                points.groupBy("symbol", "day").agg(
                    *exprs("avg(value / scale) AS value")
                )
            )
        return materialize(centroids)

    def visits(
        self, centroids: DataFrame, prev_probes: int, probes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Build query and candidate blocks to probe each series' cells ranked ``prev_probes + 1`` through ``probes``.

        A cell with many members or many queries is split into multiple blocks on the corresponding side.
        """
        assignments = materialize(
            self.nearest_cells(centroids, probes).filter(
                f"choice = 1 OR choice > {prev_probes}"
            )
        )
        block_counts = assignments.groupBy("cell").agg(
            *exprs(
                f"ceil(count_if(choice > {prev_probes}) / {self.block_symbols}) AS guest_blocks",
                f"ceil(count_if(choice = 1) / {self.block_symbols}) AS home_blocks",
            )
        )
        assignments = assignments.join(
            broadcast_if_small(
                block_counts.filter("guest_blocks * home_blocks > 0"), self.cells
            ),
            "cell",
        )
        queries = _assign_hash_blocks(
            assignments.filter(f"choice > {prev_probes}"), "guest_blocks", "home_blocks"
        )
        return queries, _assign_hash_blocks(
            assignments.filter("choice = 1"), "home_blocks", "guest_blocks"
        )


def correlated_peers(
    bars: DataFrame,
    count: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    tolerance: float = 0.03,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``count`` most correlated peers, with their rank (``place``) and exact ``correlation``.

    This is an approximate nearest neighbour search. Each symbol probes its 2 nearest cells, then the next 2, 4, 8
    and so on, until a round contributes less than the fraction ``tolerance`` of all peers or every cell is probed.
    Weakly clustered markets need more rounds, and a tolerance of zero gives the exact result.
    """
    market = _MarketSeries.from_panel(
        DailyPanel.from_bars(bars), min_days, block_symbols, keep_copies=count + 1
    )
    centroids = market.centres()
    top_peers = market.copies.selectExpr("*", "1D AS correlation", "0 AS probes")
    prev_probes, probes = 0, _INITIAL_PROBES
    while prev_probes < market.cells:
        matches = market.nominate(
            *market.visits(centroids, prev_probes, probes), count, min_days
        )
        candidates = top_peers.drop("place").unionByName(
            matches.selectExpr("*", f"{probes} AS probes")
        )
        top_peers = materialize(
            top_per_group(
                candidates, ["symbol"], [F.desc("correlation"), "peer"], count
            )
        )
        num_new, num_found = top_peers.selectExpr(
            f"count_if(probes = {probes})", "count_if(probes > 0)"
        ).first()
        if num_new < tolerance * num_found:
            break
        prev_probes, probes = probes, 2 * probes
    return top_peers.select("symbol", "peer", "place", "correlation")


def _build_cross_cluster_blocks(
    market: _MarketSeries, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build query and candidate blocks covering every pair of series not already known to share a cluster.

    Series are sorted by cluster and split into blocks. Each one queries only the blocks containing later clusters.
    """
    labelled = market.series.join(roots.toDF("symbol", "root"), "symbol", "left")
    numbered = add_row_numbers(
        labelled.withColumn("root", F.coalesce("root", "symbol")),
        [],
        ["root", "symbol"],
        "place",
    )
    bounds = numbered.groupBy("root").agg(
        *exprs("min(place) AS first", "max(place) AS last")
    )
    block_expr = f"({{}} - 1) div {market.block_symbols}".format
    blocked = numbered.join(prepare_lookup(bounds), "root").selectExpr(
        "*", "'' AS cell", f"{block_expr('place')} AS block"
    )
    later_blocks = (
        f"sequence({block_expr('last + 1')}, {block_expr(market.size)}) AS partners"
    )
    earlier_blocks = f"sequence(0, {block_expr('first - 1')}) AS partners"
    queries = blocked.filter(f"last < {market.size}")
    candidates = blocked.filter("first > 1")
    return queries.selectExpr("*", later_blocks), candidates.selectExpr(
        "*", earlier_blocks
    )


def correlation_clusters(
    bars: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with a correlation of at least ``threshold``.

    ``cluster_id`` is the cluster's smallest symbol. The result is exact. A first pass over nearby cells finds most
    of each cluster, and a second compares only series from different clusters. The second pass is required: each
    pair is correlated over its own overlapping days, so distance between cells cannot rule out an edge.
    """
    panel = DailyPanel.from_bars(bars)
    market = _MarketSeries.from_panel(panel, min_days, block_symbols, keep_copies=1)
    calendar = market.calendar
    schema = "node STRING, parent STRING"

    def find_edges(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return find_spanning_edges(queries, candidates, calendar, min_days, threshold)

    roots = find_component_roots(
        _compare_block_pairs(
            *market.visits(market.centres(), 0, _INITIAL_PROBES), find_edges, schema
        )
    )
    cross_edges = _compare_block_pairs(
        *_build_cross_cluster_blocks(market, roots), find_edges, schema
    )
    roots = find_component_roots(
        roots.unionByName(cross_edges).unionByName(market.copies.toDF("node", "parent"))
    )

    clusters = (
        panel.days.select("symbol")
        .distinct()
        .join(roots.toDF("symbol", "parent"), "symbol", "left")
        .selectExpr("symbol", "coalesce(parent, symbol) AS cluster_id")
    )
    sizes = prepare_lookup(roots.groupBy(*exprs("parent AS cluster_id")).count())
    return clusters.join(sizes, "cluster_id", "left").selectExpr(
        "symbol", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
