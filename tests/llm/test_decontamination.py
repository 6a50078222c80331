from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm import queries
from candlemill.llm.decontamination import BLOCK_BYTES, find_contamination
from candlemill.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words,
)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows: list, items: list) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split_words(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index[tokens[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[tokens[start : start + size]]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                tuple(sorted(item_ids)),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return results


@pytest.mark.parametrize("size", [1, 2, 3, 6, 13])
def test_pattern_search_finds_all_occurrences(size):
    rng = np.random.default_rng(size)
    source = rng.integers(2, size=60)
    text = rng.integers(3 - (size > 5), size=5_000)
    starts = np.arange(0, len(source) - size + 1, 3)
    patterns = PatternSet(source, starts, size)
    pattern_ids = {
        tuple(source[start : start + size]): pattern_id
        for start, pattern_id in zip(starts, patterns.numbers)
    }
    ngrams = (tuple(text[start : start + size]) for start in range(len(text)))
    expected = [
        (start, pattern_ids[ngram])
        for start, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]
    assert expected and sorted(zip(*patterns.search(text))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500])
def test_edge_case_documents_and_items_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    items = [
        (item_id, " ".join(words(item_id, size)))
        for item_id, size in enumerate([2, 4, 12, 13, 14, 30, 30, 40], 7)
    ]
    items += [
        (None, "wide　 SPACES"),
        (7, "one"),
        (20, items[5][1]),
        (21, None),
        (22, "?!"),
        items[3],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text("long", 400_000) + items[4][1]),
        (2, "x " * 19 + "ONE"),
        (3, "x " * 20 + "one"),
    ]
    for doc_id in range(10, 200):
        tokens = rng.choice(items[:8])[1].split()
        passage = rng.choice([" ", ", ", "-\n"]).join(
            tokens[rng.randint(0, 2) : rng.randint(2, 45)]
        )
        rows.append(
            (
                doc_id,
                generate_text(doc_id, rng.choice([0, 5, 300]))
                + rng.choice([str, str.upper])(passage),
            )
        )
    documents = with_extra_columns(
        make_documents_df(spark, rows), "n_hit", "item_id", "key"
    )
    result = find_contamination(
        documents,
        make_documents_df(spark, items).toDF("item_id", "text"),
        block_bytes=block_bytes,
    )
    result = result.drop("text").collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    )
    assert actual == Counter(brute_force_contamination(rows, items))
    assert all(
        sum(span.end - span.start for span in row.hit_spans) == row.n_hit
        for row in result
    )
    assert {(row.item_id, row.key) for row in result} == {("extra", "extra")}


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents = make_documents_df(spark, [(1, "red"), (2, "red")], partitions=1)
    result_df = find_contamination(
        documents, make_documents_df(spark, [(1, "red red")]).toDF("item_id", "text")
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_benchmark_overlap_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            *leading_fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *leading_fields, item_ids, is_contaminated in brute_force_contamination(
            corpus_rows, items
        )
    ]
    assert sorted(queries.benchmark_overlap(spark, corpus_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_empty_tables(spark):
    non_empty_df = make_documents_df(spark, [(1, "a few words")])
    empty_df = make_documents_df(spark, [])
    assert (
        find_contamination(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert find_contamination(non_empty_df, empty_df.toDF("item_id", "text")).first()[
        2:
    ] == (3, 0, [], [], False)
