"""Command-line jobs for PII redaction, spelling normalization and hard negative mining.

Each job reads one Parquet table and writes its output and supporting tables under a target directory. A job fails
if an output table already exists; it never overwrites one.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.llm import pii, spelling
from candlemill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.session import build_session

MIN_PRECISION = 0.98

# Holdout set for tuning thresholds, excluded from training. Hashing the text keeps duplicates in the same split.
_IS_THRESHOLD_HOLDOUT = "pmod(xxhash64('thresholds', text), 4) = 0"


def _write_and_reload(df: DataFrame, target: str, name: str) -> DataFrame:
    df.write.parquet(f"{target}/{name}", compression="zstd")
    return df.sparkSession.read.parquet(f"{target}/{name}")


def _fit_redaction(documents: DataFrame, target: str, examples: str | None) -> None:
    labelled = (
        documents.sparkSession.read.parquet(examples)
        if examples
        else materialize(generate_synthetic_examples(documents))
    )
    model = pii.fit_pii(labelled.filter(f"NOT ({_IS_THRESHOLD_HOLDOUT})"))
    _write_and_reload(model.as_table(documents.sparkSession), target, "model")
    _write_and_reload(
        pii.threshold_curve(labelled.filter(_IS_THRESHOLD_HOLDOUT), model),
        target,
        "curve",
    )


def redact_personal_data(
    documents: DataFrame,
    target: str,
    examples: str | None = None,
    precision: float = MIN_PRECISION,
    like: str | None = None,
) -> None:
    """Write the PII-redacted 'documents', the 'model', and the precision 'curve' used to choose its thresholds."""
    if like is None:
        _fit_redaction(documents, target, examples)
    model, curve = (
        documents.sparkSession.read.parquet(f"{like or target}/{name}")
        for name in ("model", "curve")
    )
    thresholds = pii.choose_thresholds(curve, precision)
    _write_and_reload(
        pii.redact_pii(documents, pii.PiiModel.from_table(model), thresholds),
        target,
        "documents",
    )


def normalize_spelling(
    documents: DataFrame, target: str, dominance: int = spelling.DOMINANCE
) -> None:
    """Write the spelling variant 'groups', and the 'documents' with each variant normalized to its dominant form."""
    groups = spelling.group_variants(
        spelling.word_occurrences(documents), dominance=dominance
    )
    _write_and_reload(
        spelling.unify_spellings(
            documents, _write_and_reload(groups, target, "groups")
        ),
        target,
        "documents",
    )


def mine_triplets(
    embeddings: DataFrame, target: str, anchors: str, **mining: int
) -> None:
    """Write (anchor, positive, hard negative) 'triplets' for contrastive training."""
    _write_and_reload(
        mine_hard_negatives(embeddings, F.expr(anchors), MiningConfig(**mining)),
        target,
        "triplets",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m candlemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[..., None], columns: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "source", help=f"Parquet table with {columns}; it is only read"
        )
        subparser.add_argument("target", help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    subparser = add_command("redact", redact_personal_data, "doc_id and text")
    model_source = subparser.add_mutually_exclusive_group()
    model_source.add_argument(
        "--examples",
        help="Parquet table of text and labelled spans; by default values are invented",
    )
    model_source.add_argument(
        "--like",
        help="target of an earlier run, whose model and curve are used instead of new ones",
    )
    subparser.add_argument(
        "--precision",
        type=float,
        default=MIN_PRECISION,
        help="that each kind must reach",
    )
    subparser = add_command("respell", normalize_spelling, "doc_id and text")
    subparser.add_argument(
        "--dominance",
        type=int,
        default=spelling.DOMINANCE,
        help="times as frequent as its variants",
    )
    subparser = add_command("triplets", mine_triplets, "vec_id, embedding and label")
    subparser.add_argument(
        "--anchors", required=True, help="SQL condition that picks the anchors"
    )
    for field in fields(MiningConfig):
        subparser.add_argument(
            f"--{field.name.replace('_', '-')}", type=int, default=field.default
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    job(build_session("corpus job").read.parquet(source), **options)
