"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split, and groups are ordered by their minimum id. Binary
search finds the minimum capacity at which a greedy pass fits all groups into the requested number of shards.

The search uses the total sizes of id ranges to avoid collecting every group. It first assumes a range can be cut at
any offset, which gives a lower bound. Spark then splits only the ranges that contain cuts, until every cut falls on
a group boundary. At that point the bound is met, so the result is optimal. Tasks run only DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.llm.frames import utf8_bytes, temp_column_name
from candlemill.operators.ordering import add_row_numbers

# Per-row size in addition to the text: the 64-bit id.
ROW_OVERHEAD_BYTES = 8
# A range is split into at most 2 ** _SPLIT_BITS subranges.
_SPLIT_BITS = 10


class _Range(NamedTuple):
    """The groups at positions ``first`` through ``last``, inclusive, and their total size."""

    first: int
    last: int
    size: int


class _RangeLayout:
    """Sorted ranges mapped to cumulative byte offsets. ``blurred`` tracks ranges with a cut inside, to be refined."""

    def __init__(self, ranges: list[_Range]):
        self.ranges = sorted(ranges)
        self.starts = list(
            accumulate((id_range.size for id_range in self.ranges), initial=0)
        )
        self.total = self.starts[-1]
        self.blurred: set[_Range] = set()

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate cut points at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.starts, offset) - 1
        if offset > self.starts[index]:
            id_range = self.ranges[index]
            if id_range.first == id_range.last:
                return self.starts[index], self.starts[index + 1]
            self.blurred.add(id_range)
        return offset, offset

    def fits(self, capacity: int, num_shards: int) -> bool:
        """Return whether all data fits when each shard is filled greedily up to ``capacity``."""
        end = 0
        for _ in range(num_shards):
            end = self.cuts_around(end + capacity)[0]
        return end == self.total

    def minimax_cuts(self, num_shards: int) -> list[int]:
        """Return cut points that balance the shards as evenly as possible within the minimum feasible capacity."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(size, num_shards)
        )
        self.blurred.clear()
        lower_bounds = [self.total]
        for _ in range(num_shards - 1):
            lower_bounds.append(self.cuts_around(lower_bounds[-1] - capacity)[1])
        cuts = [0]
        for remaining in range(num_shards, 1, -1):
            target = cuts[-1] + (self.total - cuts[-1]) // remaining
            before, after = self.cuts_around(target)
            nearest = (
                before
                if cuts[-1] < before and target - before <= after - target
                else after
            )
            cuts.append(
                min(
                    max(nearest, lower_bounds[remaining - 1]),
                    self.cuts_around(cuts[-1] + capacity)[0],
                )
            )
        return cuts[1:]


def _aggregate_ranges(groups: DataFrame, *keys: Column) -> list[_Range]:
    totals = groups.groupBy(*keys).agg(
        F.min("position"), F.max("position"), F.sum("size")
    )
    return [_Range(*row[-3:]) for row in totals.collect() if row[-1] is not None]


def _split_ranges(groups: DataFrame, ranges: set[_Range]) -> list[_Range]:
    """Split each range on the most significant bits in which its positions differ."""
    prefixes_by_shift: dict[int, set[int]] = defaultdict(set)
    for id_range in ranges:
        shift = (
            (((id_range.first ^ id_range.last) % 2**64).bit_length() - 1)
            // _SPLIT_BITS
            * _SPLIT_BITS
        )
        prefixes_by_shift[shift] |= {
            id_range.first >> shift >> _SPLIT_BITS,
            id_range.last >> shift >> _SPLIT_BITS,
        }
    cases = []
    for shift, prefixes in prefixes_by_shift.items():
        subrange = F.shiftright("position", shift)
        cases.append(
            F.when(
                F.shiftright(subrange, _SPLIT_BITS).isin(list(prefixes)),
                F.shiftleft(subrange, shift),
            )
        )
    return _aggregate_ranges(
        groups.withColumn("piece", F.coalesce(*cases)).filter("piece IS NOT NULL"),
        F.col("piece"),
    )


def minimax_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the starting ``position`` of each shard after the first. Every group must have a positive ``size``.

    Trailing empty shards are omitted. ``groups`` is scanned several times.
    """
    layout = _RangeLayout(_aggregate_ranges(groups))
    cuts = layout.minimax_cuts(num_shards)
    while layout.blurred:
        layout = _RangeLayout(
            [
                *(set(layout.ranges) - layout.blurred),
                *_split_ranges(groups, layout.blurred),
            ]
        )
        cuts = layout.minimax_cuts(num_shards)
    return [
        layout.ranges[bisect_left(layout.starts, cut)].first
        for cut in cuts
        if cut < layout.total
    ]


def _shard_for_position(
    position: Column, boundaries: list[int], first_shard: int = 0
) -> Column:
    """Build a column expression that finds the shard for ``position`` by binary search over the boundaries."""
    if not boundaries:
        return F.lit(first_shard)
    middle = len(boundaries) // 2
    below = _shard_for_position(position, boundaries[:middle], first_shard)
    above = _shard_for_position(
        position, boundaries[middle + 1 :], first_shard + middle + 1
    )
    return F.when(position < boundaries[middle], below).otherwise(above)


def _text_digest() -> Column:
    return F.unhex(F.sha2(utf8_bytes("text"), 224))


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Build a manifest of ``doc_id``, ``size``, ``text_crc32``, ``text_digest``, ``shard`` and ``slot`` (zero-based).

    ``size`` is the text's UTF-8 byte length plus 8, and null text is treated as empty. Every row gets its own slot,
    including duplicates and rows with a null id. Groups with the same minimum id share a shard, and a group with only
    null ids is positioned by its digest. A group larger than the average shard size sets the capacity, and the
    remaining data is still balanced across the other shards. If there are too few groups, some shards stay empty.
    Other columns are ignored. Empty input returns an empty manifest.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    metadata = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.length(utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(utf8_bytes("text")).alias("text_crc32"),
            _text_digest().alias("text_digest"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    position = F.coalesce(F.min("doc_id"), F.xxhash64("text_digest")).alias("position")
    groups = materialize(
        metadata.groupBy("text_digest").agg(position, F.sum("size").alias("size"))
    )
    shard = _shard_for_position(
        F.col("position"), minimax_boundaries(groups, num_shards)
    )
    sharded = metadata.join(groups.drop("size"), "text_digest").withColumn(
        "shard", shard
    )
    numbered = add_row_numbers(
        sharded, ["shard"], ["position", "doc_id", "text_digest", "serial"], "place"
    )
    return numbered.select(
        *metadata.columns, "shard", (F.col("place") - 1).alias("slot")
    ).drop("serial")


def write_shards(documents: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet, partitioned by ``shard`` and sorted by ``slot``. Large shards span several files.

    Existing ``shard`` and ``slot`` columns are replaced. ``output_dir`` must not already exist.
    """
    id_col = temp_column_name("id")
    digest_col = temp_column_name("digest")
    join_keys = {
        id_col: F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        digest_col: _text_digest(),
    }
    deduplicated = (
        documents.drop("shard", "slot")
        .withColumns(join_keys)
        .dropDuplicates(list(join_keys))
    )
    slots = manifest.withColumns(
        {**join_keys, digest_col: F.col("text_digest")}
    ).select(*join_keys, "shard", "slot")
    ordered = (
        deduplicated.join(slots, list(join_keys))
        .drop(*join_keys)
        .orderBy("shard", "slot")
    )
    ordered.write.parquet(output_dir, partitionBy="shard", compression="zstd")
