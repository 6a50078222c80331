from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.queries import CAPTURED_AT
from candlemill.llm.warc import (
    coalesce_ranges,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_texts_by_id,
    generate_text,
    with_extra_columns,
)

# Synthetic pages; one mimics a WARC record boundary.
PAGES = [
    *EDGE_CASE_ROWS,
    *(
        (page_id, f"<p>{generate_text(page_id % 7 and page_id, 50)}</p>")
        for page_id in range(60)
    ),
    (100, "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
    (101, generate_text("long", 400_000)),
]


def pages(spark, rows):
    url_expr = "CASE page_id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'http://a.example/ü ber\\r\\nX: y' ELSE 'http://b.test/' END"
    pages_df = (
        make_documents_df(spark, rows)
        .toDF("page_id", "html")
        .selectExpr("*", f"{url_expr} AS url")
    )
    return with_extra_columns(pages_df, "payload", "refers_to", "digest")


def expected_rows(rows):
    texts = get_texts_by_id(rows)
    canonical_ids = {text: page_id for page_id, text in sorted(texts.items())}
    return {
        (
            page_id,
            len(text.encode()),
            base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[text] == page_id
            else ("revisit", canonical_ids[text])
        )
        for page_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "with space"
    return warc_dir, write_archives(
        pages(spark, PAGES), str(warc_dir), CAPTURED_AT, limit=5_000
    )


def test_pages_round_trip(archived):
    warc_dir, index_df = archived
    restored = read_pages(index_df, str(warc_dir)).collect()
    assert sorted((row.page_id, row.html) for row in restored) == sorted(
        get_texts_by_id(PAGES).items()
    )
    urls = {row.page_id: row.url for row in restored}
    assert (urls[0], urls[1]) == (
        "urn:page:0",
        "http://a.example/%C3%BC%20ber%0D%0AX:%20y",
    )


def test_archives_can_be_read_sequentially_without_index(archived):
    warc_dir, index_df = archived
    files = list((warc_dir / "archives").iterdir())
    ids = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            ids.append(
                int(re.search(rb"WARC-Record-ID: <urn:page:(-?\d+)>", header)[1])
            )
            remaining = remaining[size + 4 :]
    assert len(files) > 3 and sorted(ids) == sorted(get_texts_by_id(PAGES))
    assert index_df.agg(F.sum("length")).first()[0] == sum(
        file.stat().st_size for file in files
    )


def test_reads_only_selected_records_and_verifies_digests(archived):
    warc_dir, index_df = archived
    records = read_records(
        index_df.filter("page_id IN (3, 7, 40)"), str(warc_dir), gap=0
    ).collect()
    assert sorted((row.page_id, row.refers_to) for row in records) == [
        (3, None),
        (7, 56),
        (40, None),
    ]
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(
            index_df.withColumn("payload_digest", F.lit("X")), str(warc_dir)
        ).collect()


def test_coalesce_ranges_merges_small_gaps_within_file_and_size_limit():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 100),
        ("b", 141, 1),
    ]
    groups = coalesce_ranges(
        [
            dict(zip(("file", "offset", "length"), byte_range))
            for byte_range in byte_ranges
        ],
        gap=5,
        limit=50,
    )
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 15],
        [31],
        [41],
        [141],
    ]


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    index_df = write_archives(
        pages(spark, [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")]),
        str(tmp_path),
        CAPTURED_AT,
        3,
    )
    assert {row.page_id: row.refers_to for row in index_df.collect()} == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_query_on_edge_case_tables(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == sorted(expected_rows(rows))


def test_round_trip_query_on_generated_pages(spark, corpus_dir):
    rows = [
        (row["page_id"], row["html"])
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected_rows(rows))
