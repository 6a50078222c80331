"""The command-line jobs, from a Parquet table to their results. All texts and addresses are made up for the tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from candlemill.llm.hard_negatives import MiningConfig
from candlemill.llm.jobs import main
from tests.llm.corpus import make_documents_df, generate_text
from tests.llm.test_hard_negatives import brute_force_triplets, make_clustered_vectors


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a job on a DataFrame and returns the sorted rows of each output table."""

    def run_job(job: str, source_df, *options: str) -> dict[str, list[tuple]]:
        pq.write_table(source_df.toArrow(), tmp_path / "source.parquet")
        main(
            [job, str(tmp_path / "source.parquet"), str(tmp_path / "target"), *options]
        )
        tables = {
            path.name: pq.read_table(path).to_pylist()
            for path in (tmp_path / "target").iterdir()
        }
        return {
            name: sorted(tuple(row.values()) for row in rows)
            for name, rows in tables.items()
        }

    return run_job


def test_redact_job_masks_pii_and_saves_reusable_model(spark, run, tmp_path):
    rows = [
        (1, "Ask jo.doe [at] example [dot] org or jo@example.com for it."),
        (2, generate_text(2, 200)),
        (3, None),
    ]
    outputs = run("redact", make_documents_df(spark, rows), "--precision", "0.5")
    assert outputs["documents"] == [
        (1, "Ask [PERSONAL] or [PERSONAL] for it."),
        *rows[1:],
    ]
    assert {kind for kind, *_ in outputs["curve"]} == {
        "email",
        "ip",
        "card",
        "phone",
        "iban",
        "ssn",
    }
    source_path, target_path, rerun_path = (
        str(tmp_path / name) for name in ("source.parquet", "target", "later")
    )
    main(
        ["redact", source_path, rerun_path, "--like", target_path, "--precision", "0.5"]
    )
    assert (
        sorted(map(tuple, spark.read.parquet(f"{rerun_path}/*").collect()))
        == outputs["documents"]
    )


def test_respell_job_normalizes_spelling_and_does_not_overwrite_output(spark, run):
    documents = make_documents_df(
        spark, [(1, "harbours " * 6), (2, "Harbors, harbors")]
    )
    outputs = run("respell", documents, "--dominance", "3")
    assert outputs["documents"] == [
        (1, "harbours " * 6, 0),
        (2, "Harbours, harbours", 2),
    ]
    assert outputs["groups"][0] == ("harbors", "harbours", "harbours", 2, 1, 6)
    with pytest.raises(AnalysisException, match="already exists"):
        run("respell", documents)


def test_triplets_job_matches_brute_force(spark, run):
    rows = [
        (vec_id, vector.tolist(), vec_id % 3)
        for vec_id, vector in enumerate(make_clustered_vectors(80, 5))
    ]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    outputs = run(
        "triplets", embeddings, "--anchors", "vec_id % 8 = 0", "--negatives", "2"
    )
    assert (
        outputs["triplets"]
        == brute_force_triplets(rows, 8, MiningConfig(negatives=2))
        != []
    )
