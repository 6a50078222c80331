from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import near_duplicates, queries
from candlemill.llm.bags import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard_matrix,
)
from candlemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_texts_by_id,
    generate_text,
    with_extra_columns,
    words,
)

SMALL_TILES = SimilarityConfig(tile_documents=4, tile_shingles=4_000)


def count_shingles(text: str) -> Counter:
    tokens = text.lower().encode().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(rows: list) -> dict[int, int]:
    bags = {
        doc_id: count_shingles(text)
        for doc_id, text in sorted(get_texts_by_id(rows).items())
    }
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            right_id not in clusters[left_id]
            and jaccard(bags[left_id], bags[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"edit{rng.random()}" if pos in edit_positions else word
        for pos, word in enumerate(tokens)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [2]),
        ([3, 20], [30, 7]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1_000, 1], [700, 5]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    trials, weights = 300, np.array([one, other])
    elements = np.random.default_rng(6).integers(
        2**63, size=(trials, 1, len(one)), dtype=np.uint64
    )
    elements, weights = np.broadcast_arrays(elements, weights)
    offsets = np.append(0, np.cumsum((weights > 0).sum(axis=2)))
    signatures = compute_signatures(
        Bags(elements[weights > 0], weights[weights > 0], offsets), 64
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = weights[0].min(0).sum() / weights[0].max(0).sum()
    variance = expected * (1 - expected) / 64
    assert abs(estimates.mean() - expected) < 4 * np.sqrt(variance / trials)
    assert 0.7 < estimates.var() / variance < 1.4


def test_signatures_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(i, 10 * i) for i in range(30)
    ]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 32)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 32), unbatched
    )


def test_similarities_count_repeated_shingles():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ab " * 100,
        "AB " * 7 + "c",
        generate_text(1, 9_000),
        generate_text(1, 12_000),
    ]
    expected = [
        [jaccard(count_shingles(left), count_shingles(right)) for right in texts]
        for left in texts
    ]
    assert (
        weighted_jaccard_matrix(build_shingle_bags(pa.array(texts), 5)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SMALL_TILES], ids=["one tile", "many tiles"]
)
def test_clusters_match_brute_force(spark, rule):
    rng = random.Random(6)
    edit_chain = [words("chain", 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, rng))
    variants = [
        apply_random_edits(words("loose", 150), rng.randint(1, 3), rng)
        for _ in range(60)
    ]
    boilerplate = [
        words("shared", 100) + words(i, rng.randint(8, 60)) for i in range(60)
    ]
    threshold_cases = [
        words("edge", 44),
        words("edge", 54),
        words("under", 43),
        words("under", 54),
    ]
    same_shingle_set = [words("loop", 10) * 3, words("loop", 10) * 9]
    texts = [
        *edit_chain,
        *variants,
        *boilerplate,
        *threshold_cases,
        *same_shingle_set,
        *[words("copy", 30)] * 70,
    ]
    texts += [words("long", 120_000), words("long", 110_000)]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))]
    documents = with_extra_columns(
        make_documents_df(spark, rows), "class_id", "weight", "digest", "first"
    )
    assert sorted(near_duplicate_classes(documents, rule).collect()) == sorted(
        brute_force_clusters(rows).items()
    )


def test_verification_scales_linearly_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(7)
    tile_row_counts = []
    original_verify = near_duplicates._verified_links

    def count_and_verify(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    cluster = [
        words("base", 150),
        *(apply_random_edits(words("base", 150), 3, rng) for _ in range(300)),
    ]
    texts = [*cluster, *(words("shared", 100) + words(i, 40) for i in range(300))]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))), SMALL_TILES
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(301, 601),
    ]
    assert sum(tile_row_counts) < 10 * len(texts)


def make_templated_pages(num_pages: int, num_values: int) -> list[tuple]:
    """Generate pages of varying length from a 200-word template whose eight slots each take one of `num_values` values."""
    rng = random.Random(9)
    template = words("template", 200)

    def render_page() -> list[str]:
        return [
            f"value{rng.randrange(num_values)}" if pos % 24 == 9 else word
            for pos, word in enumerate(template)
        ]

    return [
        (doc_id, " ".join(render_page()[: 200 - doc_id % 3 * 4]))
        for doc_id in range(num_pages)
    ]


def test_templated_page_clusters_match_brute_force(spark):
    rows = make_templated_pages(250, 12)
    expected = brute_force_clusters(rows)
    assert (
        dict(
            near_duplicate_classes(
                make_documents_df(spark, rows), SMALL_TILES
            ).collect()
        )
        == expected
    )
    assert 100 < len(set(expected.values())) < 240


def test_templated_pages_are_compared_only_when_sharing_a_slot_value(
    spark, monkeypatch
):
    tile_row_counts = []
    original_verify = near_duplicates._verified_links

    def count_and_verify(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    near_duplicate_classes(
        make_documents_df(spark, make_templated_pages(1_000, 200)),
        SimilarityConfig(tile_documents=16),
    )
    assert tile_row_counts[1] < 20 * 1_000


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    clusters = dict(queries.near_duplicates(spark, corpus_dir).collect())
    assert clusters == brute_force_clusters(corpus_rows) and len(
        set(clusters.values())
    ) < len({text for _, text in corpus_rows})


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
