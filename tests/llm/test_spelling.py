"""Spelling variants, against a search that tries every edit of every word. All words are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from candlemill.llm import spelling
from candlemill.llm.spelling import (
    group_variants,
    find_single_edit_pairs,
    unify_spellings,
    word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_extra_columns


def extract_words(text: str | None) -> list[str]:
    return [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_neighbours(words: set[str]) -> dict[str, set[str]]:
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word, pos in ((word, pos) for word in words for pos in range(len(word))):
        for other in {
            word[:pos] + letter + word[pos + 1 :] for letter in ["", *alphabet]
        } & words:
            if other != word:
                neighbours[word].add(other)
                neighbours[other].add(word)
    return neighbours


def brute_force_variants(occurrences, min_length: int = 7) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= 2
    }
    neighbours = find_neighbours(set(counts))
    forms = {}
    rows = []
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append(
            (word, form, root, counts[word], len(neighbours[word]), counts.get(form))
        )
    return sorted(rows)


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "'extra' AS n", "'extra' AS form"
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_group_variants_matches_brute_force(spark, corpus_rows):
    long_word = "xy" * 1_500
    rows = [
        *corpus_rows[:300],
        *EDGE_CASE_ROWS,
        (1, "ÉCOLE×ÀÿZ École×Àÿz " * 2),
        (2, f"{long_word} {long_word[1:]} " * 2),
    ]
    rows.append((3, "Harbours " * 20 + "harbors " * 2))
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "word", "n", "block"
    )
    expected = brute_force_variants(
        word for _, text in rows for word in extract_words(text)
    )
    assert (
        collect_sorted_rows(
            group_variants(word_occurrences(documents_df), block_words=200)
        )
        == expected
    )
    assert (
        any(form for _, form, *_ in expected)
        and (long_word, None, long_word, 2, 1, None) in expected
    )


@pytest.mark.parametrize(
    "block_words", [3, 100_000], ids=["halved to single letters", "by length alone"]
)
def test_finds_each_pair_once_in_dense_vocabulary(spark, block_words):
    words = {
        "".join(letters)
        for size in range(1, 7)
        for letters in itertools.product("ab語", repeat=size)
    }
    words = set(random.Random(1).sample(sorted(words), 700))
    pairs_df = find_single_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], "word string, n long"),
        block_words,
    )
    expected = sorted(
        (word, other)
        for word, neighbours in find_neighbours(words).items()
        for other in neighbours
        if word < other
    )
    assert (
        sorted(tuple(sorted((pair.word, pair.other))) for pair in pairs_df.collect())
        == expected
    )


def test_common_prefix_does_not_skew_blocks(spark):
    vocabulary_df = spark.range(10_000, 14_000).selectExpr(
        "'thesamelongstem' || id AS word", "2L AS n"
    )
    # With ten distinct digits, a block that cannot be split further can hold up to 100 words.
    assert (
        spelling._assign_blocks(vocabulary_df, 50)
        .groupBy("block")
        .count()
        .filter("count > 100")
        .isEmpty()
    )


def test_very_long_words_do_not_skew_blocks_or_lose_pairs(spark):
    rng = random.Random(3)
    long_words = ["".join(rng.choices("acgt", k=50_000)) for _ in range(40)]
    variants = [
        long_words[0][:-1] + "x",
        long_words[1][1:],
        long_words[2][:30_000] + "x" + long_words[2][30_000:],
    ]
    vocabulary_df = spark.createDataFrame(
        [(word, 2) for word in long_words + variants], "word string, n long"
    )
    block_sizes_df = (
        spelling._assign_blocks(vocabulary_df, spelling.BLOCK_WORDS)
        .groupBy("block")
        .count()
    )
    assert block_sizes_df.filter("count > 2").isEmpty()
    pairs = [
        sorted((pair.word, pair.other))
        for pair in find_single_edit_pairs(vocabulary_df).collect()
    ]
    assert sorted(pairs) == sorted(map(sorted, zip(long_words, variants)))


def test_group_variants_breaks_ties_and_resolves_chains(spark):
    chain = {
        "abcdefg": 2,
        "abcdefgh": 20,
        "abcdefghi": 200,
        "abcdefghij": 2_000,
        "abcdefghijk": 20_000,
    }
    counts = chain | {
        "zzzzzzb": 3,
        "zzzzzzé": 30,
        "zzzzzzz": 30,
        "qqqqqqa": 3,
        "qqqqqqb": 29,
        "qqqqqaq": 99,
    }
    counts |= {"qqqqqqc": 1, "qqqqqq": 500}
    actual = collect_sorted_rows(
        group_variants(make_occurrences_df(spark, counts | {None: 5}))
    )
    assert actual == brute_force_variants(Counter(counts).elements())
    assert ("abcdefg", "abcdefgh", "abcdefghijk", 2, 1, 20) in actual
    assert ("zzzzzzb", "zzzzzzz", "zzzzzzz", 3, 2, 30) in actual and (
        "qqqqqqa",
        None,
        "qqqqqqa",
        3,
        1,
        None,
    ) in actual


def test_empty_input(spark):
    groups_df = group_variants(word_occurrences(make_documents_df(spark, [])))
    assert groups_df.isEmpty() and groups_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
    assert unify_spellings(make_documents_df(spark, []), groups_df).isEmpty()
    assert unify_spellings(
        make_documents_df(spark, [(1, "as it was")]), groups_df
    ).collect() == [(1, "as it was", 0)]


def test_unify_spellings_replaces_variants_with_roots_and_preserves_other_text(
    spark, corpus_rows
):
    rows = [
        *corpus_rows[:200],
        *EDGE_CASE_ROWS,
        (1, "harbours " * 50_000 + "Harbors, HARBORS; (harbors)"),
    ]
    documents_df = make_documents_df(spark, rows).selectExpr(
        "*", "text AS root", "'extra' AS n_respelled", "'extra' AS word"
    )
    roots = {
        word: root
        for word, _, root, *_ in brute_force_variants(
            word for _, text in rows for word in extract_words(text)
        )
    }
    unified_df = unify_spellings(
        documents_df,
        spark.createDataFrame(list(roots.items()), "word string, root string"),
    )
    assert unified_df.columns == documents_df.columns
    results = unified_df.collect()
    assert Counter((row.doc_id, row.root) for row in results) == Counter(
        map(tuple, rows)
    )
    for _, text, original, n_respelled, _ in results:
        assert extract_words(text) == [
            roots.get(word, word) for word in extract_words(original)
        ]
        assert n_respelled == sum(
            roots.get(word, word) != word for word in extract_words(original)
        )
        assert (
            re.split("[A-Za-zÀ-ÿ]+", text) == re.split("[A-Za-zÀ-ÿ]+", original)
            if n_respelled
            else text == original
        )
    assert any(
        row.text.endswith("Harbours, HARBOURS; (harbours)")
        for row in results
        if row.n_respelled
    )
