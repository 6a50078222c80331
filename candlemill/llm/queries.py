"""Queries that run each corpus operator on a full dataset table and summarize the output for validation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.llm.credentials import PATTERNS, find_secrets
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.near_duplicates import near_duplicate_classes
from candlemill.llm.packing import tokenize_and_split, pack_pieces
from candlemill.llm.pii import find_pii, fit_pii
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.quality import evaluate_quality
from candlemill.llm.sharding import assign_shards
from candlemill.llm.substrings import remove_duplicate_substrings
from candlemill.llm.token_counts import attribute_tokens, add_sections
from candlemill.llm.toxicity import fit_toxicity, score_toxicity
from candlemill.llm.warc import read_records, write_archives
from candlemill.session import configure, new_work_dir

SHARDS = 24
# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_AT = datetime(2025, 1, 10, tzinfo=UTC)

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"
_FORMAT_SPANS_SQL = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the dataset directory."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keeping identical texts in the same shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and summarize the records read back. Revisits report the original response's size."""
    archive_dir = new_work_dir(spark, "warc")
    index = write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT
    )
    records = read_records(index, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS own_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    records = materialize(records)
    responses = records.filter("refers_to IS NULL").selectExpr(
        "page_id AS refers_to", "own_bytes AS held_bytes"
    )
    revisits = (
        records.join(responses, "refers_to")
        .withColumn("own_bytes", F.col("held_bytes"))
        .drop("held_bytes")
    )
    return (
        records.filter("refers_to IS NULL")
        .unionByName(revisits)
        .withColumnRenamed("own_bytes", "payload_bytes")
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_split(documents).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(chunks)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest of the strong matches."""
    strong_kinds = [pattern.kind for pattern in PATTERNS if pattern.is_strong]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({_FORMAT_SPANS_SQL.format('filter(secrets, span -> span.is_strong)')}, 256) AS base_sha256",
        f"{_FORMAT_SPANS_SQL.format('secrets')} AS spans",
        "bigint(size(filter(secrets, span -> NOT span.is_strong))) AS n_linked",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        *("sha2(array_join(item_ids, ','), 256) AS items_sha256", "contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence, body and last line. The counts sum to ``doc_tokens``."""
    token_counts = attribute_tokens(
        add_sections(read_table(spark, data_dir, "documents"))
    )
    sections = token_counts.selectExpr(
        "doc_id", "inline(section_tokens)", "n_tokens AS doc_tokens"
    )
    return sections.withColumnRenamed("name", "section")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the result per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratio, quality filter result and rejection reason."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "ratio"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Training holds out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT ({_IS_HELD_OUT})")
    )
    return score_toxicity(documents, model).selectExpr(
        *("doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"),
        "array_join(transform(offending, span -> concat_ws(':', span.start, span.end)), ',') AS offending",
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the high-confidence spans."""
    documents = read_table(spark, data_dir, "documents")
    pii = find_pii(documents, fit_pii(generate_synthetic_examples(documents)))
    kinds = ("email", "ip", "card", "phone")
    return pii.selectExpr(
        "doc_id", "personal", "filter(personal, span -> span.is_certain) AS certain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({_FORMAT_SPANS_SQL.format('certain')}, 256) AS base_sha256",
        f"{_FORMAT_SPANS_SQL.format('personal')} AS spans",
        "bigint(size(personal) - size(certain)) AS n_added",
    )
