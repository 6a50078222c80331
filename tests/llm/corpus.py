"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba ko ri tu mel san dor vi que ñe lö xa pin gro 語 the and ung ion es".split()
)


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words with punctuation and line breaks."""
    rng = random.Random(str(seed))
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in words(seed, num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, each set to the literal 'extra'."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "\x00nul\x00 bytes\x00",
    "no break   wide　 spaces \u0085 here  and   there \n\n end ",
    "😀 astral 𝒳 İstanbul STRASSE ẞ K",
    "it's <|endoftext|>  <|endoftext|> they've 12345 ... ",
    "a" * 700,
    "ab " * 400,
    "line\nline\n\nline \nline\r\n \n \n",
]
# Covers negative IDs, null IDs, and duplicate IDs with both identical and conflicting texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9_000),
    (-7, generate_text("negative", 40)),
    (None, generate_text("nameless", 40)),
    (None, None),
    *[(9_100, generate_text("twice", 40))] * 2,
    (9_101, generate_text("left", 40)),
    (9_101, generate_text("right", 40)),
]


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Keep the lexicographically greatest text per non-null ID, matching operators that deduplicate by ID."""
    texts: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(text or "", texts.get(doc_id, ""))
    return texts
