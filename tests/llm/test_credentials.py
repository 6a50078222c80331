"""Every credential in this file is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.credentials import PATTERNS, find_secrets, redact
from candlemill.llm.frames import SPANS
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_extra_columns

STRONG_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
WEAK_PATTERNS = [
    (pattern.kind, pattern.regex, pattern.group, pattern.least)
    for pattern in PATTERNS
    if not pattern.is_strong
]
IS_SECRET = {pattern.kind: pattern.role == "secret" for pattern in PATTERNS}
ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "madeUp0madeUp1madeUp2/x"


def matches(text: str, patterns: list, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text: str | None, max_distance: int) -> tuple:
    text = text or ""
    strong_spans = matches(text, STRONG_PATTERNS)
    weak_spans = matches(text, WEAK_PATTERNS)

    def is_linked(span: tuple, other: tuple) -> bool:
        gap = (min(span[2], other[2]), max(span[1], other[1]))
        is_near = 0 <= gap[1] - gap[0] <= max_distance and not re.search(
            r"\n[ \t\r]*\n", text[slice(*gap)]
        )
        extends_strong_span = (
            span[0] == "passphrase"
            and other in strong_spans
            and span[1] == other[1]
            and span[2] > other[2]
        )
        return (
            extends_strong_span
            or is_near
            and IS_SECRET[span[0]] != IS_SECRET[other[0]]
            and (span[0], other[0]) != ("url", "hex")
        )

    linked_spans = [
        span
        for span in weak_spans
        if any(is_linked(span, other) for other in strong_spans + weak_spans)
    ]
    return tuple(sorted(strong_spans + linked_spans, key=lambda span: span[1]))


def test_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        *(
            "token:",
            "TOKEN = '",
            "PassWd=",
            'api_key": "',
            "apikey",
            "toKen=",
            "ſecret=",
            "abc",
            "abcdefg",
            "'",
        ),
        *(
            ACCESS,
            ACCESS[:-1],
            "0a" * 12,
            "f" * 23,
            OPAQUE,
            " user=bob",
            " pwd: x!y#",
            " host=db.example:5",
        ),
        *(" db://al:p@s:s@a.example:1", "@", ";", ",", "!"),
        *(" ftp://a.example/b ", "😀", "é", " ", " " * 9, "\n", "\n \n"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n % 200 or None, "".join(rng.choices(fragments, k=14))) for n in range(500)),
    ]
    rows += rows[-20:]
    secrets_df = find_secrets(
        with_extra_columns(
            make_documents_df(spark, rows), "secrets", "hex", "start", "text_hash"
        ),
        reach=10,
    )
    assert secrets_df.columns == [
        "doc_id",
        "text",
        "hex",
        "start",
        "text_hash",
        "secrets",
    ]
    spans = Counter(
        (row.doc_id, row.text, tuple(span[:3] for span in row.secrets))
        for row in secrets_df.collect()
    )
    assert spans == Counter(
        (doc_id, text, brute_force_spans(text, 10)) for doc_id, text in rows
    )


def test_weak_matches_are_redacted_only_near_a_complementary_match(spark):
    cases = {
        f"id {ACCESS} and {OPAQUE}.": "id [SECRET] and [SECRET].",
        f"only {OPAQUE} here": None,
        f"{ACCESS}\n\n{OPAQUE}": f"[SECRET]\n\n{OPAQUE}",
        f"{ACCESS}{' ' * 201}{OPAQUE}": f"[SECRET]{' ' * 201}{OPAQUE}",
        "😀 host=db.example user=bob pwd=s3cr!t": "😀 host=[SECRET] user=[SECRET] pwd=[SECRET]",
        "user=bob at https://a.example/b": None,
        f"see https://a.example/{OPAQUE}": None,
        f'token = "{"0a" * 20}"': 'token = "[SECRET]"',
        "user=bob password=p@ssw0rd!x host=db.example": "user=[SECRET] password=[SECRET] host=[SECRET]",
        "postgres://admin:madeUpPw9@db.example.com:5432/prod": "postgres://[SECRET]:[SECRET]@[SECRET]/prod",
        "redis://:m@de:up@cache.example.": "redis://:[SECRET]@[SECRET].",
        "password=abcdef!tail99 is set": "password=[SECRET] is set",
        "Server=db.example;dbPassword=a;b,c!;User=bob": "Server=[SECRET];dbPassword=[SECRET];User=[SECRET]",
        '{"login": "bob", "secret": "two words, more"}': '{"login": "[SECRET]", "secret": "[SECRET]"}',
        f"In {'0a' * 20}, see https://docs.example/guide": "In [SECRET], see https://docs.example/guide",
        "ssh://git@code.example:22/a and http://a.example:80/@me": None,
        "The secret: love, they say.": None,
        None: None,
    }
    secrets_df = find_secrets(make_documents_df(spark, list(enumerate(cases))))
    redacted = dict(
        secrets_df.select("text", redact(F.col("text"), F.col("secrets"))).collect()
    )
    assert redacted == {text: expected or text for text, expected in cases.items()}


def test_redacts_long_text_with_many_credentials(spark):
    text = "user=bob pwd=s3cr!t " * 10_000 + "x" * 1_000_000 + " token=abcdef"
    secrets_df = find_secrets(make_documents_df(spark, [(1, text)]))
    spans, redacted = secrets_df.select(
        "secrets", redact(F.col("text"), F.col("secrets"))
    ).first()
    assert len(spans) == 20_001 and spans[-1] == (
        "assign",
        len(text) - 6,
        len(text),
        True,
    )
    assert redacted == re.sub("bob|s3cr!t|abcdef", "[SECRET]", text)


def test_redaction_matches_per_character_masking(spark):
    rng, rows = random.Random(5), []
    for size in [1, 511, 512, 513, 1_024, 3_000] * 30:
        text = "".join(rng.choices("aé語😀\r\n\x00", k=size))
        offsets = sorted(
            {
                min(offset, size)
                for offset in (
                    0,
                    511,
                    512,
                    513,
                    1_024,
                    size,
                    *rng.choices(range(size), k=9),
                )
            }
        )
        start_indices = rng.choices(range(len(offsets) - 1), k=rng.randint(0, 5))
        spans = [
            (offsets[i], rng.choice(offsets[i + 1 : i + 4])) for i in start_indices
        ]
        masked_positions = {pos for span in spans for pos in range(*span)}
        runs = groupby(range(size), masked_positions.__contains__)
        rows.append(
            (
                text,
                spans,
                "".join(
                    "#" if is_masked else "".join(text[pos] for pos in run)
                    for is_masked, run in runs
                ),
            )
        )
    df = spark.createDataFrame(rows, f"text string, spans {SPANS}, expected string")
    assert (
        df.filter(
            ~redact(F.col("text"), F.col("spans"), "#").eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # Intentionally invalid UTF-8: the text starts with only the lead byte of a four-byte sequence.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, string(concat(X'F0', binary(' token=abcdef and more'))) AS text"
    )
    redacted = (
        find_secrets(malformed_df)
        .select(redact(F.col("text"), F.col("secrets")))
        .first()[0]
    )
    assert redacted == "\ufffd token=[SECRET] and more"


def test_secret_spans_query_reports_strong_spans(spark, corpus_dir, corpus_rows):
    expected = []
    for doc_id, text in corpus_rows:
        spans = matches(text, STRONG_PATTERNS, whole=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in STRONG_PATTERNS
                ),
                digest,
            )
        )
    assert sorted(
        row[:5] for row in queries.secret_spans(spark, corpus_dir).collect()
    ) == sorted(expected)
    assert any(row[1] for row in expected)


def test_secret_spans_query_includes_key_name_in_assignment_span(spark, tmp_path):
    cases = {
        "😀 PassWd : 'abcdef'": (1, 0, 0, "assign:2:18", ""),
        f'token="{"0a" * 12}"': (1, 0, 1, "assign:0:31,hex:7:31", ""),
        f"{'0' * 23}apikey={ACCESS}": (
            1,
            1,
            1,
            "hex:0:24,assign:23:50,access:30:50",
            "",
        ),
        "secret=abcdef!x user=bob": (
            1,
            0,
            0,
            "assign:0:13",
            ",passphrase:7:15,user:21:24",
        ),
        "token=abcde": (0, 0, 0, "", ""),
        None: (0, 0, 0, "", ""),
    }
    make_documents_df(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:6] for row in actual] == [
        (*counts, hashlib.sha256(base.encode()).hexdigest(), base + linked)
        for *counts, base, linked in cases.values()
    ]


def test_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
