"""Tests that results are unaffected by executor loss between steps and do not rely on broadcast joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlemill import execution
from candlemill.llm.credentials import find_secrets
from candlemill.llm.hard_negatives import mine_hard_negatives
from candlemill.llm.near_duplicates import near_duplicate_classes
from candlemill.llm.sharding import assign_shards
from candlemill.llm.spelling import group_variants, word_occurrences
from candlemill.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import make_documents_df, generate_text
from tests.test_resilience import simulate_executor_loss

# A third of the rows share the same text. The secret tokens are synthetic test data.
ROWS = [
    (
        n,
        (
            generate_text(n % 20, 150) + f"token=madeup{n}"
            if n % 3
            else generate_text("hot", 90)
        ),
    )
    for n in range(90)
]


def assign_five_shards(documents):
    return assign_shards(documents, 5)


def run_spelling_variants(documents):
    return group_variants(word_occurrences(documents), block_words=100)


def run_hard_negatives(documents):
    select_exprs = (
        "doc_id AS vec_id",
        "array(sin(doc_id), cos(doc_id)) AS embedding",
        "doc_id % 4 AS label",
    )
    return mine_hard_negatives(
        documents.selectExpr(*select_exprs), F.expr("vec_id % 5 = 0")
    )


@pytest.mark.parametrize(
    "operator",
    [
        assign_five_shards,
        find_secrets,
        near_duplicate_classes,
        remove_duplicate_substrings,
        run_spelling_variants,
        run_hard_negatives,
    ],
)
def test_results_are_unchanged_with_shuffle_joins_and_executor_loss(
    spark, monkeypatch, operator
):
    expected = sorted(operator(make_documents_df(spark, ROWS)).collect())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents = make_documents_df(session, ROWS, partitions=5)
    plans = []
    original_checkpoint = type(documents).checkpoint

    def checkpoint_with_executor_loss(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(execution, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(type(documents), "checkpoint", checkpoint_with_executor_loss)
    assert sorted(operator(documents).checkpoint().collect()) == expected
    assert not any("Broadcast" in plan or "Cartesian" in plan for plan in plans)
    assert any("Arrow" in plan for plan in plans) == (
        operator not in (assign_five_shards, find_secrets)
    )
