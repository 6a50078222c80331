from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries, substrings
from candlemill.llm.multikey import multikey_quicksort, ranks_and_lcp
from candlemill.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_texts_by_id,
    generate_text,
    with_extra_columns,
)


def brute_force_substrings(rows: list, length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(get_texts_by_id(rows).items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results.append((doc_id, len(data), sum(duplicate_mask), spans, deduplicated))
    return results


def test_multikey_quicksort_orders_bytes_as_unsigned():
    strings = np.random.default_rng(8).choice(
        np.array([0, 200], np.uint8), (3_000, 21), p=[0.9, 0.1]
    )
    sorted_strings = sorted(map(bytes, strings))
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted_strings
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([sorted_strings[0], *sorted_strings], sorted_strings)
    ]
    assert ranks_and_lcp(strings)[1].tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, per_bucket", [(100, 100_000), (100, 250), (20, 1_500)]
)
def test_substring_deduplication_matches_brute_force(spark, length, per_bucket):
    rng = random.Random(8)
    common_text = generate_text("hot", 30)
    texts = [
        generate_text(i, rng.randint(0, 9)) + common_text[rng.randint(0, 40) :] + str(i)
        for i in range(400)
    ]
    texts += [
        "".join(rng.choices(["x" * 30, "y" * 7, "\0" * 45, "é"], k=12))
        for _ in range(12)
    ]
    texts += [
        f"{delimiter}{str(size) * 50:.{size}}{delimiter}"
        for size in (99, 100, 101)
        for delimiter in "<>"
    ]
    texts += (
        [generate_text("copy", 60)] * 5
        + ["short copy"] * 2
        + [generate_text("long", 20_000) + generate_text("long", 100)]
    )
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "marks", "start", "size"
    )
    assert sorted(
        remove_duplicate_substrings(documents_df, length, per_bucket).collect()
    ) == brute_force_substrings(rows, length)


def test_handles_periodic_runs_and_matches_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 700)
    units = [
        " ",
        "abc",
        "é",
        *(generate_text(size, 60)[:size] for size in (7, 39, 40, 61, 62, 150)),
    ]
    texts = [
        generate_text(unit, 30)
        + unit * (5_000 // len(unit))
        + generate_text(unit, 130)
        + unit * 9
        for unit in units
    ]
    texts += [" " * size + "!" for size in (99, 100, 101)] + [
        "".join(f"{'-' * size}{size}" for size in range(90, 130))
    ]
    texts += [generate_text("shifted", 900)[start:] for start in (0, 1, 650)] + [
        "cab" * 40,
        "z" * 700,
        "y" * 799,
    ]
    rows = list(enumerate(texts))
    assert sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    ) == brute_force_substrings(rows, 100)


@pytest.mark.parametrize("unit", [b" ", b"abc", b"0123456789"])
def test_periodic_run_produces_few_anchors(unit):
    chunk = (unit * substrings.PART_BYTES)[: substrings.PART_BYTES]
    assert len(substrings._AnchorSelector(100).anchors(pa.array([chunk]))[0]) < 10


def test_deduplicates_very_long_whitespace_run(spark):
    (row,) = remove_duplicate_substrings(
        spark.sql("SELECT 1 AS doc_id, space(int(12000000 + id)) AS text FROM range(1)")
    ).collect()
    assert row == (1, 12_000_000, 11_999_999, [(1, 12_000_000)], b" ")


def test_repeated_passages_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_substrings(corpus_rows, 100)
    ]
    assert sorted(queries.repeated_passages(spark, corpus_dir).collect()) == expected


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
