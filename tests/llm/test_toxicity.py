"""The insults in this file are made up for the test."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from candlemill.llm import queries, toxicity
from candlemill.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

INSULTS = ["zorblat", "zorblatish", "Zorblaten", "fnurk", "wibbox"]


def make_labels_df(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int"), "text", "lot"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Every fifth document has one insult; a few others are labelled toxic as noise."""
    rng = random.Random(10)
    insults = [rng.choice(INSULTS) * (doc_id % 5 == 0) for doc_id in range(600)]
    rows = [
        (n, f"{generate_text(n, rng.randint(5, 300))}{insult} {generate_text(-n, 20)}")
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(n % 5 == 0 or n % 67 == 0)) for n in range(600)]
    labels += [
        (None, 1),
        (9_000, 0),
        (9_001, None),
        (9_002, 7),
        (9_100, 0),
        (9_100, 1),
        (123_456, 1),
    ]
    return with_extra_columns(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), "toxic", "size"
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_single_toxic_sentence_flags_document_and_reports_span(spark, model):
    clean_text = generate_text("long", 400_000)
    texts = [
        clean_text,
        f"{clean_text}. So 😀 é FNURK né! More words.",
        "Fine. A zorblatung, unseen\nFine. wibbox",
    ]
    scored = sorted(
        score_toxicity(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert [row.predicted for row in scored] == [0, 1, 1]
    offending_sentences = [
        [row.text[span.start : span.end] for span in row.offending] for row in scored
    ]
    assert offending_sentences == [
        [],
        ["So 😀 é FNURK né"],
        ["A zorblatung, unseen", "wibbox"],
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(["", "fnurk", "zorb", "fnurk. zorb"]))),
        model,
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert math.isclose(
        (1 - scores[3]) * (1 - scores[0]),
        (1 - scores[1]) * (1 - scores[2]),
        rel_tol=1e-6,
    )


def logistic(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def brute_force_toxicity(model, text: str | None) -> tuple[float, list[tuple]]:
    """Compute the reference score and offending sentence spans by looping over sentences and words."""
    weights, sentences = {
        int(key) % 2**64: weight for key, weight in zip(model.features, model.weights)
    }, []
    for sentence in re.finditer(r"[^.!?\n]+", text or ""):
        matches, logit = (
            list(
                re.compile("[0-9A-Za-z\x80-\U0010ffff]+").finditer(
                    text, *sentence.span()
                )
            ),
            model.bias,
        )
        for word in (match[0].lower() for match in matches):
            stem_hashes = [
                ~xxh3_64_intdigest(word[:size].encode()) % 2**64
                for size in (4, 5, 6)
                if len(word) >= size
            ]
            logit += sum(
                weights.get(key, 0)
                for key in [xxh3_64_intdigest(word.encode()), *stem_hashes]
            )
        sentences += (
            [(matches[0].start(), matches[-1].end(), logistic(logit))]
            if matches
            else []
        )
    probs = [prob for *_, prob in sentences]
    score = 1 - math.prod(1 - prob for prob in [logistic(model.leak), *probs])
    return score, [
        row[:2]
        for row in sentences
        if row[2] >= 0.3 or score >= 0.3 and row[2] == max(probs)
    ]


def test_scores_and_spans_match_brute_force(labelled, model):
    scored = score_toxicity(labelled[0], model).collect()
    for row in scored:
        score, offending = brute_force_toxicity(model, row.text)
        assert (
            math.isclose(row.score, score, rel_tol=1e-9)
            and [span[:2] for span in row.offending] == offending
        )
    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 600, 5))


def test_gradient_matches_finite_differences():
    rows = [
        (1, 3, [[0, 1], [2]], 1.0),
        (0, 9, [[1, 1]], 2.5),
        (1, 0, [], 1.0),
        (0, 1, [[0], [0, 2]], 2.5),
    ]

    def compute_loss(parameters: np.ndarray) -> float:
        *weights, bias, leak = parameters
        total = 0.2 * sum(weights) + (bias + 14) ** 2 / 2 + 0.1 * (leak + 1) ** 2 / 2
        for toxic, n_featureless, sentence_features, sample_weight in rows:
            logits = [
                leak,
                *[bias] * n_featureless,
                *(
                    bias + sum(weights[i] for i in indices)
                    for indices in sentence_features
                ),
            ]
            clean_prob = math.prod(1 - logistic(logit) for logit in logits)
            total -= sample_weight * math.log(1 - clean_prob if toxic else clean_prob)
        return total

    examples = pa.table(
        list(map(list, zip(*rows))), ["toxic", "plain", "marked", "importance"]
    )
    point = np.array([1, 2, 0.5, -3, -2])
    gradient = toxicity._Loss(
        examples, examples["importance"].to_numpy(), -1, 0.2
    ).gradient(point[:3], *point[3:])
    assert np.allclose(
        gradient,
        [
            (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
            for step in 1e-6 * np.eye(5)
        ],
    )


def test_toxicity_threshold_is_inclusive(spark, model):
    documents_df = make_documents_df(spark, [(1, "zorb")])
    score = score_toxicity(documents_df, model).first().score
    assert [
        score_toxicity(documents_df, model, threshold).first().predicted
        for threshold in (score, math.nextafter(score, 2))
    ] == [1, 0]


def test_falls_back_to_prior_without_documents(spark):
    prior_model = fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [(1, 0), (2, 1)])
    )
    assert math.isclose(
        score_toxicity(make_documents_df(spark, [(1, None)]), prior_model)
        .first()
        .score,
        0.1,
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scored = score_toxicity(
        with_extra_columns(
            make_documents_df(spark, EDGE_CASE_ROWS), "score", "predicted", "toxic"
        ),
        model,
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.score < 0.1
        and (row.predicted, row.offending, row.toxic) == (0, [], "extra")
        for row in scored
    )


def fit_test_model(spark, suffixes: dict[int, str]):
    """Fit a model on 60 documents. Those with a suffix are labelled toxic; every tenth gets a common insult as one."""
    suffixes = {doc_id: " fnurk" for doc_id in range(9, 60, 10)} | suffixes
    rows = [
        (doc_id, generate_text(doc_id, 80) + suffixes.get(doc_id, ""))
        for doc_id in range(60)
    ]
    return fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(
            spark, [(doc_id, int(doc_id in suffixes)) for doc_id, _ in rows]
        ),
    )


def test_learns_stem_from_multiple_word_forms_in_few_documents(spark):
    fitted_model = fit_test_model(
        spark,
        {n: "".join(f". Quibblo{n}{letter}" for letter in "abcd") for n in range(3)},
    )
    scored_df = score_toxicity(
        make_documents_df(
            spark,
            [(0, "So quibblox. Quibbloy too."), (1, generate_text("clean", 5_000))],
        ),
        fitted_model,
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {0: 1, 1: 0}


def test_does_not_learn_word_repeated_in_single_document(spark):
    fitted_model = fit_test_model(
        spark,
        {0: ". quibblo Quibblo QUIBBLO qUibblo quIbblo quiBblo quibBlo quibbLo" * 50},
    )
    assert (
        score_toxicity(make_documents_df(spark, [(0, "quibblo. " * 50)]), fitted_model)
        .first()
        .predicted
        == 0
    )


def test_training_sample_respects_document_and_byte_limits(labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "_fit", lambda *args: args)
    examples, sample_weights, *_ = fit_toxicity(
        *labelled, TrainingConfig(most_documents=40)
    )
    assert (
        30 < len(examples) <= 40
        and 0.2
        < sample_weights @ examples["toxic"].to_numpy() / sample_weights.sum()
        < 0.23
    )
    assert (
        0
        < sum(
            fit_toxicity(*labelled, TrainingConfig(most_bytes=20_000))[0][
                "size"
            ].to_pylist()
        )
        <= 20_000
    )


@pytest.mark.parametrize(
    "labels, predicted",
    [([], 0), ([(9_003, 0)], 0), ([(9_003, 1)], 1), ([(9_000, 0), (9_001, 1)], 1)],
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, predicted):
    prior_model = fit_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )
    assert {
        row.predicted
        for row in score_toxicity(
            make_documents_df(spark, EDGE_CASE_ROWS), prior_model
        ).collect()
    } == {predicted}
    assert score_toxicity(make_documents_df(spark, []), prior_model).collect() == []


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    joined_df = scores_df.join(labels_df, "doc_id")
    held_out = joined_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.93 * len(held_out)
    assert (
        sum(row.predicted and row.toxic for row in held_out)
        >= 0.5 * sum(row.toxic for row in held_out)
        > 0
    )

    queries.read_table(spark, corpus_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = joined_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
