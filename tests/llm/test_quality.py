from __future__ import annotations

import base64
import random
import re
import string
import textwrap
from collections import Counter

import pytest
import zstandard

from candlemill.llm import queries
from candlemill.llm.quality import QualityRules, calibrate_bands, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def compact(text: str) -> bytes:
    data, block = bytearray(), None
    for code_point in map(ord, text):
        is_multibyte_bmp = 0x80 <= code_point < 0x10000
        data += (
            bytes([0x80 | code_point & 0x7F])
            if is_multibyte_bmp and code_point >> 7 == block
            else chr(code_point).encode()
        )
        block = code_point >> 7 if is_multibyte_bmp else block
    return bytes(data)


def brute_force_quality(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)

    def is_ratio_in_band(data: bytes) -> bool:
        min_ratio, max_ratio = QualityRules().band(len(data))
        return min_ratio <= len(zstandard.compress(data, 3)) / len(data) <= max_ratio

    data = compact(text)
    chunks = [
        data[: start + 1024][-1024:]
        for start in range(0, len(data), 1024)
        if len(data) >= 1024
    ]
    passed = (
        not base_failed
        and is_ratio_in_band(data)
        and 100 * sum(not is_ratio_in_band(chunk) for chunk in chunks)
        <= 30 * len(chunks)
    )
    metrics = (
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, len(tokens), *metrics, base_failed, passed


def generate_noise(size: int) -> str:
    return " ".join(
        textwrap.wrap(
            base64.b85encode(random.Random(size).randbytes(size)).decode(), 40
        )
    )


def test_each_rule_reports_its_rejection_reason(spark):
    # The noise and templated lines are synthetic test data.
    template = "".join(
        f"Click here to open product page number {number}\n" for number in range(80)
    )
    repeated_text = " ".join(
        [*words("twice", 9), *words("once", 41), *words("twice", 9)]
    )
    expected_reasons = {
        generate_text("fine", 500): None,
        " ".join(words("few", 20)): None,
        " ".join(words("few", 19)): "too_few_words",
        repeated_text + " sixtieth": None,
        repeated_text: "repeated_words",
        template: "repetitive",
        generate_noise(3_000): "incompressible",
        generate_text("half", 600) + generate_noise(3_000): "bad_chunks",
        generate_text("half", 900) + template: "bad_chunks",
        None: "too_few_words",
    }
    assert (
        dict(
            evaluate_quality(
                make_documents_df(spark, list(enumerate(expected_reasons)))
            )
            .select("text", "reason")
            .collect()
        )
        == expected_reasons
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 150_000))]
    rows += [
        (size, generate_noise(size) + generate_text(size, 80))
        for size in range(0, 3_000, 60)
    ]
    result_df = evaluate_quality(
        with_extra_columns(
            make_documents_df(spark, rows), "kept", "ratio", "input_0", "odd.name"
        )
    )
    assert Counter(result_df.select(BASE_COLUMNS).collect()) == Counter(
        brute_force_quality(*row) for row in rows
    )
    assert result_df.select("input_0", "`odd.name`").distinct().collect() == [
        ("extra", "extra")
    ]


@pytest.mark.parametrize(
    "first_letter", [0x905, 0x410, 0xE01], ids=["Devanagari", "Cyrillic", "Thai"]
)
def test_quality_results_are_consistent_across_alphabets(
    spark, corpus_rows, first_letter
):
    # The noise and templated lines are synthetic test data.
    template = "".join(
        f"Click here to open product page number {number}\n" for number in range(80)
    )
    rows = [*corpus_rows, (-1, template), (-2, generate_noise(3_000))]
    translation_table = {
        ord(letter): first_letter + offset
        for offset, letter in enumerate(string.ascii_letters)
    }
    latin_reasons, non_latin_reasons = (
        dict(
            evaluate_quality(make_documents_df(spark, input_rows))
            .select("doc_id", "reason")
            .collect()
        )
        for input_rows in (
            rows,
            [(doc_id, text.translate(translation_table)) for doc_id, text in rows],
        )
    )
    assert (non_latin_reasons[-1], non_latin_reasons[-2]) == (
        "repetitive",
        "incompressible",
    )
    assert sum(
        latin_reasons[doc_id] == non_latin_reasons[doc_id] for doc_id in latin_reasons
    ) >= 0.99 * len(rows)


def test_invalid_utf8_bytes_are_counted_as_is(spark):
    # Intentionally invalid UTF-8: multibyte sequences are truncated mid-text and at the end.
    malformed_df = spark.sql(
        "SELECT string(col) AS text FROM explode(array(X'C3A9C3A9E0A4', X'95C320E0', X'C3'))"
    )
    assert [
        row.n_bytes
        for row in evaluate_quality(malformed_df).select("n_bytes").collect()
    ] == [5, 4, 1]


def pad_to_columns(text: str) -> str:
    """Pad each word to 24 characters to mimic a fixed-width report."""
    return "".join(word.ljust(24) for word in text.split())


def test_calibrated_bands_accept_text_from_a_new_domain(spark):
    trusted_rows = [
        (doc_id, pad_to_columns(generate_text(doc_id, 25 + doc_id)))
        for doc_id in range(300)
    ]
    # The templated lines are synthetic. Their duplicates make up a third of the rows but count as one distinct text.
    template = pad_to_columns(
        "".join(
            f"click here to open product page number {number}\n" for number in range(80)
        )
    )
    rules = calibrate_bands(
        with_extra_columns(
            make_documents_df(spark, [*trusted_rows, *[(None, template)] * 150]),
            "ratio",
            "size",
        )
    )
    documents = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    pad_to_columns(generate_text("new", 400)),
                    template,
                    generate_noise(3_000),
                ]
            )
        ),
    )
    assert evaluate_quality(documents).filter("kept").collect() == []
    assert sorted(
        evaluate_quality(documents, rules).select("doc_id", "reason").collect()
    ) == [
        (0, None),
        (1, "repetitive"),
        (2, "incompressible"),
    ]


def test_calibration_keeps_default_bands_with_too_few_trusted_texts(spark):
    assert (
        calibrate_bands(make_documents_df(spark, EDGE_CASE_ROWS * 30))
        == calibrate_bands(make_documents_df(spark, []))
        == QualityRules()
    )


def test_quality_verdicts_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    actual = queries.quality_verdicts(spark, corpus_dir).select(BASE_COLUMNS).collect()
    assert sorted(actual) == sorted(brute_force_quality(*row) for row in corpus_rows)


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
