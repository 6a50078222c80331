"""Bentley and Sedgewick's multikey quicksort (1997) for sorting byte strings within a single task."""

from __future__ import annotations

import numpy as np

from candlemill.llm.texts import sizes_to_offsets, offsets_to_segment_ids, ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Each partition is split three ways on the eight bytes at its depth. Rows equal to the pivot advance to the next
    eight bytes, so a common prefix is read only once. All unfinished partitions are split in one vectorized step.
    """
    keys = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unfinished := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unfinished]
        sizes = sizes[unfinished]
        depths = depths[unfinished]
        rows = order[ranges(starts, sizes)]
        partition_ids = offsets_to_segment_ids(sizes_to_offsets(sizes))
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        children = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.bincount(partition_ids[mask], minlength=len(sizes))
            order[ranges(starts, counts)] = rows[mask]
            children.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*children))
    return order


def ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank and the longest common prefix (LCP) array, whose first entry is the full row length."""
    order = multikey_quicksort(strings)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    sorted_strings = strings[order]
    mismatches = np.ones((len(order), strings.shape[1] + 1), bool)
    mismatches[:, :-1] = sorted_strings != np.concatenate(
        [sorted_strings[:1], sorted_strings[:-1]]
    )
    return ranks, mismatches.argmax(axis=1)
