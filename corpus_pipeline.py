"""Build a packing plan for training sequences from a raw corpus: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated, and empty input produces empty output.

Run ``spark-submit corpus_pipeline.py DATASET TARGET`` to write each stage's output and then the sequences themselves.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.credentials import find_secrets, redact
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.packing import assemble_sequences, tokenize_and_split
from candlemill.llm.quality import evaluate_quality
from candlemill.llm.queries import packing_plan, read_table
from candlemill.session import build_session, configure, new_work_dir
from candlemill.sources.files import Folder


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, preserving each input row in a ``document`` struct to avoid column name collisions."""
    configure(docs.sparkSession)
    return operator(docs.select("doc_id", "text", F.struct("*").alias("document")))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return _apply_operator(docs, evaluate_quality).filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID from each near-duplicate cluster.

    Rows with a null ID are dropped. Null and empty texts form one cluster.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    check_contamination = partial(
        find_contamination, benchmark=read_table(spark, sf_dir, "benchmark")
    )
    return (
        _apply_operator(docs, check_contamination)
        .filter("NOT contaminated")
        .select("document.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` if it is an integer column.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged.
    """
    redacted = _apply_operator(docs, find_secrets).withColumn(
        "text", redact(F.col("document.text"), F.col("secrets"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if (dtype := dict(docs.dtypes).get("n_chars")) in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        length = F.when(
            F.size("secrets") > 0, F.length("text").try_cast(dtype)
        ).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", length)
    return redacted.select(document.alias("document")).select("document.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to 2,048-token sequences. A null or empty text yields only the end-of-document token."""
    configure(spark)
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def _load_or_compute(
    folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load table ``name``, computing it if missing. Output is staged and renamed only after the write completes."""
    if not folder.exists(name):
        staging_name = folder.new_name(f".{name}-")
        try:
            compute().write.parquet(folder / staging_name, compression="zstd")
        except BaseException:
            folder.remove_own(staging_name)
            raise
        folder.move(staging_name, name)
    return folder.spark.read.parquet(folder / name)


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each under its name to limit recomputation after executor loss.

    Without ``output_dir``, results go to a new directory in the shared folder. With it, the run resumes after the last
    completed stage, so a changed corpus needs a new output directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = Folder(spark, output_dir or new_work_dir(spark, "corpus"))
    for name, stage in STAGES:
        docs = _load_or_compute(folder, name, partial(stage, spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run or resume the stages in ``output_dir``, then write the ``sequences`` table there from the packing plan."""
    placements = run(spark, sf_dir, output_dir).select(
        "doc_id", "start", "sequence_id", "offset"
    )
    folder, (cleaned_table, _) = Folder(spark, output_dir), STAGES[-2]
    chunks = tokenize_and_split(spark.read.parquet(folder / cleaned_table)).join(
        placements, ["doc_id", "start"]
    )
    return _load_or_compute(folder, "sequences", partial(assemble_sequences, chunks))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn one dataset into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet and benchmark.parquet; it is only read",
    )
    parser.add_argument(
        "target",
        help="folder for each stage's table and the sequences; finished ones are reused",
    )
    args = parser.parse_args(argv)
    write_sequences(build_session("corpus pipeline"), args.dataset, args.target)


if __name__ == "__main__":
    main()
