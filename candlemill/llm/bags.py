"""BagMinHash signatures and exact weighted Jaccard similarity for bags (multisets) of word shingles.

BagMinHash (Ertl 2018) gives every element one Poisson process per unit of weight and assigns each point to a random
signature component. Each component keeps its earliest point, and two bags match on a component with probability
equal to their weighted Jaccard similarity. Two optimisations apply. First, processes form a binary hierarchy over the
weight levels, so an element of weight w runs only the merged processes for levels 1, 2, 3-4, 5-8, ..., and random
bits select each point's level. Second, a process stops early once its time exceeds that of every component.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.texts import (
    GOLDEN_RATIO,
    TokenizedBatch,
    hash_strings,
    offsets_to_segment_ids,
    ranges,
    mix64,
    window_hashes,
)

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
# A signature of m components needs about m ln m points however small the bag is, so keep batches small.
_BAGS_PER_BATCH = 128
_COLUMNS_PER_BATCH = 8_192


class Bags(NamedTuple):
    """A batch of multisets. Bag i holds ``elements[bounds[i]:bounds[i + 1]]``, each with a positive integer weight."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values by bag."""
        return np.add.reduceat(values, self.bounds[:-1])

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash and bag ID per element occurrence, expanding bags to sets with the same Jaccard similarity."""
        occurrences = mix64(ranges(0, self.weights).astype(np.uint64))
        return np.repeat(self.elements, self.weights) + occurrences, np.repeat(
            offsets_to_segment_ids(self.bounds), self.weights
        )

    def portions(self, batch_size: int) -> Iterator[Bags]:
        """Yield batches of at most ``batch_size`` bags."""
        for start in range(0, len(self.bounds) - 1, batch_size):
            bounds = self.bounds[start : start + batch_size + 1]
            yield Bags(
                self.elements[bounds[0] : bounds[-1]],
                self.weights[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build a bag of hashed, lower-cased ``width``-word shingles for each text, weighted by frequency.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle of all its words.
    """
    words = TokenizedBatch.split(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_counts = np.maximum(word_counts, width)
    starts = np.cumsum(padded_counts) - padded_counts
    hashes = np.zeros(padded_counts.sum(), np.uint64)
    hashes[ranges(starts, word_counts)] = hash_strings(words.values)
    shingles = window_hashes(hashes, width)[ranges(starts, padded_counts - width + 1)]
    ends = np.cumsum(padded_counts - width + 1)
    for text_shingles in np.split(shingles, ends[:-1]):
        text_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[ends] = True
    run_offsets = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, np.append(0, ends)),
    )


def _compute_signature_batch(bags: Bags, signature_size: int) -> np.ndarray:
    # Tier 0 covers only level 1, and tier t > 0 covers the levels in (2 ** (t - 1), 2 ** t].
    tier_counts = np.frexp(bags.weights - 1)[1] + 1
    tiers = ranges(0, tier_counts)
    bag_ids, weights, seeds = (
        np.repeat(values, tier_counts)
        for values in (offsets_to_segment_ids(bags.bounds), bags.weights, bags.elements)
    )
    lower_bounds = (1 << tiers) >> 1
    rates, residual_weights = (1 << tiers) - lower_bounds, weights - lower_bounds
    seeds, last_times = mix64(seeds + tiers.astype(np.uint64)), np.zeros(len(seeds))

    # Each component packs its earliest point: the float32 time in the high 32 bits and a label in the low 32 bits.
    packed_inf = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_BITS
    components = np.full((len(bags.bounds) - 1, signature_size), packed_inf)
    num_draws = 0
    while len(seeds):
        # All processes use the same increasing step sizes, so a point's time is identical in every bag.
        draw_indices = np.arange(
            num_draws, num_draws + num_draws // 3 + 1, dtype=np.uint64
        )
        points = mix64(seeds + (draw_indices * GOLDEN_RATIO)[:, None])
        labels = points & _LOW_HALF_MASK
        times = (
            last_times
            - np.cumsum(
                np.log(((points >> _HALF_BITS).view(np.int64) + 0.5) / 2**32), axis=0
            )
            / rates
        )
        scaled_labels = labels * np.uint64(signature_size)
        is_relevant = (scaled_labels & _LOW_HALF_MASK).view(
            np.int64
        ) * rates >> 32 < residual_weights
        time_bits = np.where(
            is_relevant,
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS,
            packed_inf,
        )
        component_indices = bag_ids * signature_size + (
            scaled_labels >> _HALF_BITS
        ).view(np.int64)
        np.minimum.at(
            components.ravel(), component_indices.ravel(), (time_bits | labels).ravel()
        )

        max_times = (
            (components.max(axis=1) >> _HALF_BITS).astype(np.uint32).view(np.float32)
        )
        active = np.flatnonzero(times[-1].astype(np.float32) <= max_times[bag_ids])
        seeds, last_times, rates, residual_weights, bag_ids = (
            values[active]
            for values in (seeds, times[-1], rates, residual_weights, bag_ids)
        )
        num_draws += len(draw_indices)
    return components & _LOW_HALF_MASK


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Compute BagMinHash signatures, with one row of ``signature_size`` independent components per bag."""
    return np.concatenate(
        [
            _compute_signature_batch(batch, signature_size)
            for batch in bags.portions(_BAGS_PER_BATCH)
        ]
    )


def weighted_jaccard_matrix(bags: Bags) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity, sum(min weights) / sum(max weights), for a few hundred bags."""
    # Treating each occurrence of an element as a distinct token makes the sum of minimum weights a dot product.
    tokens, bag_ids = bags.tokens()
    order = np.argsort(tokens)
    bag_ids, tokens = bag_ids[order], tokens[order]
    is_run_start = np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    bag_ids = bag_ids[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    totals = bags.sums(bags.weights)
    intersections = np.zeros((len(totals), len(totals)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(totals), columns[batch_slice][-1] - start + 1), np.float32
        )
        incidence[bag_ids[batch_slice], columns[batch_slice] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)
