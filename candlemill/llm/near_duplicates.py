"""Cluster near-duplicates by weighted Jaccard similarity of word shingles, using BagMinHash and LSH banding.

Duplicate classes are the connected components of a similarity graph whose links are all verified on the full texts.
Any two documents that share a band are compared, proven too dissimilar, or already known to be in the same class.
Candidate pairs are never materialized as rows:

1. Identical shingle bags are deduplicated to one representative.
2. Each LSH bucket is merged into the *candidate group* of its best-connected member (the centre), so a set of
   near-duplicates is compared once rather than once per band.
3. Each group is compared in bounded-size tiles that all include the centre. Most groups fit in one tile, and a large
   set of near-duplicates is connected through its centre in linear time.
4. If a large group still spans several classes, documents with too much unique text to have any link are pruned,
   which eliminates buckets caused only by boilerplate. The remaining documents outside the group's largest class
   are compared with all the rest, tile by tile.
5. When many such documents remain, as with templated pages, that would be quadratic. Prefix filtering (Xiao et al.
   2008) instead orders shingles by frequency and only compares documents that share one of their rarest. Neither
   strategy loses a link, and the one that shuffles less text is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import prepare_lookup, materialize
from candlemill.functions import exprs
from candlemill.llm.bags import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard_matrix,
)
from candlemill.llm.frames import (
    annotate,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
    text_or_empty,
    temp_column_name,
)
from candlemill.llm.repeats import find_repeated_marks
from candlemill.llm.texts import (
    GOLDEN_RATIO,
    to_binary_array,
    to_list_array,
    offsets_to_segment_ids,
    mix64,
)
from candlemill.operators.components import find_component_roots

# Try prefix filtering if most of a candidate group, and more than this many blocks, lies outside its largest class.
_MAX_OUTER_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and tiling settings for near-duplicate detection.

    With the default 32 bands of 5 components, the false negative rate at exactly the threshold is 3 in a million.

    Attributes:
        tile_documents: Approximate number of documents per tile side, for short documents.
        tile_shingles: Approximate number of shingles per tile side, for long documents. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tile_documents: int = 128
    tile_shingles: int = 400_000


def _compute_fingerprints(rule: SimilarityConfig, texts: pa.Array) -> dict[str, object]:
    bags = build_shingle_bags(texts, rule.shingle_words)
    signatures = compute_signatures(bags, rule.bands * rule.band_size).reshape(
        len(texts), rule.bands, rule.band_size
    )
    bucket_keys = np.arange(rule.bands, dtype=np.uint64) * GOLDEN_RATIO
    for position in range(rule.band_size):
        bucket_keys = mix64(bucket_keys + signatures[:, :, position])
    entry_hashes = mix64(bags.elements + mix64(bags.weights.astype(np.uint64)))
    digests = np.column_stack([bags.sums(entry_hashes), bags.sums(mix64(entry_hashes))])
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
    return {
        "digest": to_binary_array(digests.view(np.uint8).ravel(), 16 * row_offsets),
        "weight": bags.sums(bags.weights),
        "buckets": pa.ListArray.from_arrays(
            rule.bands * row_offsets, bucket_keys.ravel().view(np.int64)
        ),
    }


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``centre``, ``doc_id`` and ``weight`` rows such that documents sharing a bucket also share a group."""
    entries = representatives.selectExpr(
        "doc_id", "weight", "explode(buckets) AS bucket"
    )
    shared_buckets = materialize_and_clean_shuffle(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    entries = materialize_and_clean_shuffle(
        entries.join(prepare_lookup(shared_buckets), "bucket").selectExpr(
            "*", "sum(count) OVER (PARTITION BY doc_id) AS company"
        )
    )
    centres = entries.groupBy("bucket").agg(
        *exprs("max(struct(company, doc_id)).doc_id AS centre")
    )
    return materialize(
        entries.join(prepare_lookup(centres), "bucket")
        .select("centre", "doc_id", "weight")
        .distinct()
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compare all documents per ``centre`` and ``tile``, and link each to the minimum id in its connected component."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        is_linked = (
            weighted_jaccard_matrix(
                build_shingle_bags(tile["text"].combine_chunks(), rule.shingle_words)
            )
            >= rule.threshold
        )
        ids = tile["doc_id"].to_numpy()
        parents = np.arange(len(tile))
        while not np.array_equal(
            new_parents := np.where(is_linked, parents, len(tile)).min(axis=1), parents
        ):
            parents = new_parents[new_parents]
        return pa.table({"node": ids, "parent": ids[parents]}).filter(
            ids != ids[parents]
        )

    by_tile = texts.join(prepare_lookup(tiles), "doc_id").groupBy("centre", "tile")
    return materialize_and_clean_shuffle(
        by_tile.applyInArrow(find_tile_links, "node long, parent long")
    )


def _shingle_weights(
    width: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bags = build_shingle_bags(texts, width)
    return bags.elements, offsets_to_segment_ids(bags.bounds), bags.weights


def _with_class_id(df: DataFrame, roots: DataFrame, node: str = "doc_id") -> DataFrame:
    labelled = df.join(roots.toDF(node, "class_id"), node, "left")
    return labelled.withColumn("class_id", F.coalesce("class_id", node))


def _shingle_tokens(width: int, texts: pa.Array) -> dict[str, object]:
    tokens, doc_indices = build_shingle_bags(texts, width).tokens()
    return {"tokens": to_list_array(tokens.view(np.int64), doc_indices, len(texts))}


def _group_by_rare_shingles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Group distinct documents by prefix filtering, so that every linked pair shares a group keyed by ``centre``.

    Linked documents overlap enough that their rarest common shingle is in both documents' prefixes, and in an even
    shorter prefix of the shorter document. ``is_inner`` flags members for which it is outside that shorter prefix.
    Shingles with the same set of documents form one group, and groups that lie within a single class are dropped.
    """

    def build_prefix_predicate(min_overlap_ratio: float) -> str:
        return (
            f"place <= weight - ceil(weight * {min_overlap_ratio * (1 - 1e-12)}D) + 1"
        )

    member_texts = texts.join(prepare_lookup(members), "doc_id")
    tokenized = annotate(
        member_texts,
        partial(_shingle_tokens, rule.shingle_words),
        "tokens array<long>",
        F.col("text"),
    ).drop("text")
    tokens = materialize_and_clean_shuffle(tokenized).selectExpr(
        *members.columns, "explode(tokens) AS token"
    )
    prefix_tokens = materialize_and_clean_shuffle(
        tokens.join(
            prepare_lookup(tokens.groupBy("token").count().filter("count > 1")),
            "token",
            "left",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id ORDER BY count NULLS FIRST, token) AS place",
        )
        .filter(f"count IS NOT NULL AND {build_prefix_predicate(rule.threshold)}")
        .selectExpr(
            "*",
            f"NOT ({build_prefix_predicate(2 * rule.threshold / (1 + rule.threshold))}) AS is_inner",
        )
    )
    is_needed = "min(class_id) < max(class_id) AND NOT bool_and(is_inner) AS is_needed"
    groups = prefix_tokens.groupBy("token").agg(
        *exprs("bit_xor(xxhash64(doc_id)) AS centre", is_needed)
    )
    grouped = prefix_tokens.join(prepare_lookup(groups.filter("is_needed")), "token")
    return grouped.groupBy("centre", "doc_id", "cost").agg(
        *exprs("bool_and(is_inner) AS is_inner")
    )


def _blocks(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the total cost and block count of the ``inner`` and ``outer`` members of each ``centre``."""
    costs = exprs(
        "sum(if(is_inner, cost, 0)) AS inner_cost",
        "sum(if(is_inner, 0, cost)) AS outer_cost",
    )
    counts = (
        f"ceil({side}_cost / {rule.tile_shingles}) AS {side}_blocks"
        for side in ("inner", "outer")
    )
    return (
        members.groupBy("centre")
        .agg(*costs)
        .selectExpr("*", *counts)
        .filter("outer_blocks > 0")
    )


def _estimate_shuffle_size(members: DataFrame, rule: SimilarityConfig) -> float:
    shuffle_size = "double(outer_cost) * (outer_blocks + inner_blocks) + double(inner_cost) * outer_blocks"
    return _blocks(members, rule).selectExpr(f"sum({shuffle_size})").first()[0] or 0


def _build_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles covering every pair of members of a ``centre``, except pairs where both have ``is_inner`` set."""
    # Outer blocks are numbered first and pair with every block; inner blocks pair only with outer blocks.
    block = "if(is_inner, outer_blocks + pmod(xxhash64(doc_id), inner_blocks), pmod(xxhash64(doc_id), outer_blocks))"
    partners = "sequence(0, outer_blocks + if(is_inner, 0, inner_blocks) - 1)"
    return (
        members.join(prepare_lookup(_blocks(members, rule)), "centre")
        .selectExpr(
            "centre", "doc_id", f"{block} AS block", f"explode({partners}) AS partner"
        )
        .selectExpr(
            "centre",
            "doc_id",
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
        )
    )


def _build_remaining_tiles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame | None:
    """Build tiles for the comparisons still needed in large groups, given each member's current ``class_id``."""
    mixed_groups = (
        members.groupBy("centre")
        .agg(*exprs("min(class_id) < max(class_id) AS is_mixed"))
        .filter("is_mixed")
    )
    members = materialize(
        members.join(prepare_lookup(mixed_groups), "centre", "left_semi")
    )
    unresolved_docs = prepare_lookup(members.select("doc_id", "weight").distinct())
    num_shingles = unresolved_docs.agg(F.sum("weight")).first()[0]
    if not num_shingles:
        return None
    # A document can only have a link if the fraction of its weight in shared shingles reaches the threshold.
    weight_fn = partial(_shingle_weights, rule.shingle_words)
    shared_weights = find_repeated_marks(
        texts.join(unresolved_docs, "doc_id", "left_semi"), weight_fn, num_shingles
    )
    shared_weights = shared_weights.selectExpr(
        "doc_id", "aggregate(marks, 0L, (total, mark) -> total + mark) AS shared"
    )
    members = materialize_and_clean_shuffle(
        members.join(shared_weights, "doc_id").filter(
            F.col("shared") / F.col("weight") >= rule.threshold
        )
    )

    needs_prefix_filter = f"sum(cost) - max(cost) > greatest(max(cost), {_MAX_OUTER_BLOCKS * rule.tile_shingles}) AS is_crowded"
    class_costs = members.groupBy("centre", "class_id").agg(*exprs("sum(cost) AS cost"))
    group_stats = prepare_lookup(
        class_costs.groupBy("centre").agg(
            *exprs("max(struct(cost, class_id)) AS largest", needs_prefix_filter)
        )
    )
    members = members.join(group_stats, "centre").selectExpr(
        "*", "class_id = largest.class_id AS is_inner"
    )
    groups = members.select("centre", "doc_id", "cost", "is_inner")
    if not group_stats.filter("is_crowded").isEmpty():
        docs_to_regroup = materialize(
            members.filter("is_crowded")
            .select("doc_id", "class_id", "weight", "cost")
            .distinct()
        )
        # A group whose members are all being regrouped needs no tiles of its own.
        retained_centres = prepare_lookup(
            members.join(docs_to_regroup, "doc_id", "left_anti")
            .select("centre")
            .distinct()
        )
        regrouped = groups.join(retained_centres, "centre", "left_semi").unionByName(
            _group_by_rare_shingles(docs_to_regroup, texts, rule)
        )
        groups = min(
            groups,
            materialize_and_clean_shuffle(regrouped),
            key=partial(_estimate_shuffle_size, rule=rule),
        )
    return _build_tiles(groups, rule)


def near_duplicate_classes(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the minimum id in its connected component.

    Words are split on ASCII whitespace and lowercased, and the threshold is inclusive. Texts shorter than a shingle
    match only if their words are equal, so null, empty and blank texts form one class. Rows with a null id are
    dropped, and duplicate ids keep the row with the greatest text. Other columns are ignored, and empty input gives
    empty output. A very long text is shingled in full and counts as one whole side of a tile.
    """
    documents = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    return _compute_classes(documents, rule)


def _compute_classes(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    fingerprints = annotate(
        texts,
        partial(_compute_fingerprints, rule),
        "digest binary, weight long, buckets array<long>",
        texts.text,
    )
    fingerprints = materialize(fingerprints.drop("text"))
    duplicate_digests = (
        fingerprints.groupBy("digest")
        .agg(*exprs("min(doc_id) AS first", "count(*) AS rows"))
        .filter("rows > 1")
    )
    fingerprints = fingerprints.join(
        prepare_lookup(duplicate_digests), "digest", "left"
    ).withColumn("first", F.coalesce("first", "doc_id"))

    cost = F.greatest("weight", F.lit(rule.tile_shingles // rule.tile_documents))
    members = _build_candidate_groups(fingerprints.filter("doc_id = first")).withColumn(
        "cost", F.least(cost, F.lit(rule.tile_shingles))
    )
    tile_counts = members.groupBy("centre").agg(
        *exprs(f"ceil(sum(cost) / {rule.tile_shingles}) AS tiles")
    )
    members = members.join(prepare_lookup(tile_counts), "centre")
    tile_assignments = members.selectExpr(
        "centre", "doc_id", "pmod(xxhash64(doc_id, centre), tiles) AS tile"
    )
    with_centres = tile_assignments.selectExpr(
        "centre", "explode(array(doc_id, centre)) AS doc_id", "tile"
    ).distinct()
    links = _verified_links(with_centres, texts, rule)
    roots = find_component_roots(links)

    remaining_tiles = _build_remaining_tiles(
        _with_class_id(members.filter("tiles > 1"), roots), texts, rule
    )
    if remaining_tiles is not None:
        roots = find_component_roots(
            roots.unionByName(_verified_links(remaining_tiles, texts, rule))
        )
    return _with_class_id(
        fingerprints.select("doc_id", "first"), roots, "first"
    ).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each class's lowest-id document, with all its columns. See ``near_duplicate_classes`` for edge cases."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_id_col = temp_column_name("copy")
    duplicates = prepare_lookup(
        _compute_classes(documents, rule)
        .filter("doc_id != class_id")
        .select(F.col("doc_id").alias(duplicate_id_col))
    )
    return documents.join(
        duplicates, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
