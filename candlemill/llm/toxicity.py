"""Train a sentence-level toxicity model from document labels, then score documents and flag toxic sentences.

This is multiple-instance learning. A sentence's probability is a logistic function of its words, and a document is
toxic if any sentence is (noisy-OR). A small leak term accounts for labels that the text does not explain. Only
document labels are needed. Features are whole words and their prefixes, so unseen forms of a stem are also detected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.llm.frames import annotate, text_or_empty
from candlemill.llm.texts import (
    TokenizedBatch,
    to_list_array,
    build_byte_mask,
    flatten_texts,
    hash_strings,
    lookup_bytes,
    offsets_to_segment_ids,
    iter_batch_slices,
)

DEFAULT_THRESHOLD = 0.3

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_SENTENCE_TERMINATORS = b".!?\n"
_STEM_LENGTHS = (4, 5, 6)
# A sentence with no active features scores about 1e-6, so even a book-length text of them is not flagged.
_PRIOR_BIAS = -14.0
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        most_documents: Maximum number of labelled rows to sample. Each class gets up to half, taken in hash order.
        most_bytes: Maximum total text size of the sample, also split evenly by class. Texts are never truncated.
            This also limits the size of the model, which includes every qualifying feature in the sample.
        least_evidence: Minimum likelihood-ratio statistic for the association between a feature and the label.
            Many features are tested, so the default allows only a few false positives per million.
        least_odds_ratio: Minimum factor by which a feature must increase the odds of the toxic label. This excludes
            common words from a language or topic that merely has a somewhat higher toxicity rate.
        penalty: L1 regularisation strength, relative to a loss summed over documents.
    """

    most_documents: int = 20_000
    most_bytes: int = 32 * 2**20
    least_evidence: float = 22.0
    least_odds_ratio: float = 8.0
    penalty: float = 0.1
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash, the sentence ``bias`` and the noisy-OR ``leak``, all as logits."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _SentenceFeatures:
    """Sentence boundaries and word features for a batch of texts.

    Attributes:
        features: One row of feature hashes per distinct word, with zero where the word is too short for a stem.
        codes: The row index into ``features`` for each word.
        bounds: Word offsets per sentence. Sentence i contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        rows: The index of the text that contains each sentence.
    """

    def __init__(self, texts: pa.Array):
        self.words = TokenizedBatch.split(texts, _SEPARATORS)
        encoded = self.words.values.dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        self.codes = encoded.indices.to_numpy()
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        stems = [
            hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, size))
            for size in _STEM_LENGTHS
        ]
        stems = [
            np.where(word_lengths >= size, ~stem, 0)
            for size, stem in zip(_STEM_LENGTHS, stems)
        ]
        self.features = np.column_stack([hash_strings(vocabulary), *stems]).view(
            np.int64
        )

        terminator_offsets = np.flatnonzero(
            lookup_bytes(
                build_byte_mask(_SENTENCE_TERMINATORS), flatten_texts(texts)[0]
            )
        )
        is_sentence_start = np.zeros(len(self.codes) + 1, bool)
        is_sentence_start[self.words.bounds] = is_sentence_start[
            np.searchsorted(self.words.starts, terminator_offsets)
        ] = True
        self.bounds = np.flatnonzero(is_sentence_start)
        self.rows = np.searchsorted(self.words.bounds, self.bounds[:-1], "right") - 1

    def occurrences(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into ``feature_hashes`` for each occurrence of those features."""
        feature_ids = (
            pc.index_in(self.features.ravel(), pa.array(feature_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        feature_ids = feature_ids.reshape(self.features.shape)
        matched_words = np.flatnonzero((feature_ids >= 0).any(axis=1)[self.codes])
        feature_ids = feature_ids[self.codes[matched_words]]
        sentence_ids = np.searchsorted(self.bounds, matched_words, "right") - 1
        return (
            np.repeat(sentence_ids, (feature_ids >= 0).sum(axis=1)),
            feature_ids[feature_ids >= 0],
        )


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - sigmoid(logits))``, which is additive across the causes of a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return -np.expm1(-_softplus(logits))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each feature, overall and in toxic examples, for every few megabytes of input.

    A word counts once per text, but each form of a stem counts separately, so a stem can qualify from a few texts.
    """
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_batch_slices(full_batch["text"])
    ):
        sentences = _SentenceFeatures(batch["text"])
        features, feature_ids = np.unique(sentences.features, return_inverse=True)
        # Case variants have the same features, so treat them as one word.
        _, first_indices, word_ids = np.unique(
            feature_ids[:, 0], return_index=True, return_inverse=True
        )
        row_word_keys = np.sort(
            offsets_to_segment_ids(sentences.words.bounds) << 32
            | word_ids[sentences.codes]
        )
        rows, word_ids = np.divmod(
            row_word_keys[np.diff(row_word_keys, prepend=-1) > 0], 2**32
        )
        occurrences = feature_ids[first_indices[word_ids]].ravel()
        labels = batch["toxic"].to_numpy()[rows].repeat(feature_ids.shape[1])
        toxic_counts = np.bincount(occurrences, labels).astype(np.int64)
        yield pa.record_batch(
            {
                "feature": features,
                "seen": np.bincount(occurrences),
                "toxic": toxic_counts,
            }
        )


def _select_features(sample: DataFrame, config: TrainingConfig) -> pa.Table:
    """Select each ``feature`` significantly overrepresented in toxic examples, with their ``share`` of its count."""
    feature_counts = materialize(
        sample.mapInArrow(_count_features, "feature long, seen long, toxic long")
        .groupBy("feature")
        .agg(
            *exprs(
                "sum(seen) AS seen",
                "sum(toxic) AS toxic",
                "sum(toxic) / sum(seen) AS share",
            )
        )
    )
    # If toxic texts are longer, the document-level base rate underestimates their expected share of each feature.
    doc_rate = sample.selectExpr("avg(toxic)")
    word_rate = feature_counts.selectExpr("sum(toxic) / sum(seen)")
    base_rate = f"{max(doc_rate.first()[0] or 0, word_rate.first()[0] or 0)}D"
    toxic_term = f"toxic * ln(try_divide(share, {base_rate}))"
    non_toxic_term = (
        f"coalesce((seen - toxic) * ln(try_divide(1 - share, 1 - {base_rate})), 0)"
    )
    return (
        feature_counts.selectExpr(
            "feature", "share", f"2 * ({toxic_term} + {non_toxic_term}) AS evidence"
        )
        .filter(f"feature != 0 AND evidence >= {config.least_evidence}")
        .filter(
            f"share * (1 - {base_rate}) > {config.least_odds_ratio} * (1 - share) * {base_rate}"
        )
        .orderBy(F.desc("evidence"), "feature")
        .toArrow()
    )


def _encode_sentences(features: np.ndarray, texts: pa.Array) -> dict[str, object]:
    """Encode sentences as lists of indices into ``features``. Featureless ones score the same, so only count them."""
    sentences = _SentenceFeatures(texts)
    sentence_ids, feature_ids = sentences.occurrences(features)
    matched_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    return {
        "plain": np.bincount(
            np.delete(sentences.rows, matched_sentences), minlength=len(texts)
        ),
        "marked": to_list_array(
            to_list_array(feature_ids, sentence_ids, len(matched_sentences)),
            sentences.rows[matched_sentences],
            len(texts),
        ),
    }


class _Loss:
    """Weighted negative log-likelihood of the document labels, plus an L1 penalty and priors on the bias and leak."""

    def __init__(
        self,
        examples: pa.Table,
        sample_weights: np.ndarray,
        base_logit: float,
        penalty: float,
    ):
        matched_sentences = examples["marked"].combine_chunks()
        self._labels = examples["toxic"].to_numpy()
        self._plain = examples["plain"].to_numpy()
        self._rows, self._holders = (
            pc.list_parent_indices(lists).to_numpy()
            for lists in (matched_sentences, matched_sentences.flatten())
        )
        self._places = matched_sentences.flatten().flatten().to_numpy()
        self._importance = sample_weights
        self._base_logit = base_logit
        self._penalty = penalty

    def gradient(self, weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        """Return the gradient with respect to the weights, bias and leak, in that order."""
        rows = self._rows
        sentence_ids = self._holders
        feature_ids = self._places
        featureless_counts = self._plain
        logits = bias + np.bincount(sentence_ids, weights[feature_ids], len(rows))
        hazards = (
            _softplus(leak)
            + featureless_counts * _softplus(bias)
            + np.bincount(rows, _softplus(logits), len(featureless_counts))
        )
        hazard_grads = self._importance * np.where(
            self._labels == 1, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        logit_grads = hazard_grads[rows] * _sigmoid(logits)
        bias_grad = (
            logit_grads.sum()
            + hazard_grads @ featureless_counts * _sigmoid(bias)
            + bias
            - _PRIOR_BIAS
        )
        leak_grad = hazard_grads.sum() * _sigmoid(leak) + 0.1 * (
            leak - self._base_logit
        )
        weight_grads = (
            np.bincount(feature_ids, logit_grads[sentence_ids], len(weights))
            + self._penalty
        )
        return np.append(weight_grads, [bias_grad, leak_grad])


def _fit(
    examples: pa.Table,
    sample_weights: np.ndarray,
    selected_features: pa.Table,
    config: TrainingConfig,
) -> ToxicityModel:
    """Maximise the penalised likelihood of the document labels with Adam, constraining weights to be non-negative."""
    labels = examples["toxic"].to_numpy()
    features = selected_features["feature"].to_numpy()
    toxic_shares = selected_features["share"].to_numpy()
    base_rate = (sample_weights @ labels + 0.1) / (sample_weights.sum() + 1)
    base_logit = float(np.log(base_rate / (1 - base_rate)))
    if len(np.unique(labels)) < 2:
        return ToxicityModel(features[:0], toxic_shares[:0], _PRIOR_BIAS, base_logit)
    loss = _Loss(examples, sample_weights, base_logit, config.penalty)

    # Initialise a word's features to jointly land near the decision boundary; the gradient vanishes far below it.
    parameters = np.append(-_PRIOR_BIAS * toxic_shares / 2, [_PRIOR_BIAS, base_logit])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        grad = loss.gradient(parameters[:-2], *parameters[-2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = 0.4 * (1 - (step - 1) / config.steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    nonzero = np.flatnonzero(parameters[:-2])
    return ToxicityModel(
        features[nonzero], parameters[nonzero], *map(float, parameters[-2:])
    )


def _sample_training_data(
    documents: DataFrame, valid_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a stratified sample (``toxic``, ``text``, ``lot``) with the lowest ``lot`` hashes, within both limits."""
    class_samples = [
        valid_labels.filter(f"toxic = {label}")
        .orderBy("lot")
        .limit(config.most_documents // 2)
        for label in (0, 1)
    ]
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    examples = materialize(
        texts.join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .selectExpr(
            "toxic",
            "xxhash64(lot, text) AS lot",
            "text",
            "octet_length(text) + 8 AS size",
        )
        .filter(f"size <= {config.most_bytes // 2}")
        .distinct()
    )
    bytes_by_label, hash_cutoffs = Counter(), {}
    for label, sample_hash, size in sorted(
        examples.drop("text").orderBy("lot").take(config.most_documents)
    ):
        bytes_by_label[label] += size
        if bytes_by_label[label] <= config.most_bytes // 2:
            hash_cutoffs[label] = sample_hash
    return examples.filter(
        F.col("lot")
        <= F.when(F.col("toxic") == 1, hash_cutoffs.get(1)).otherwise(
            hash_cutoffs.get(0)
        )
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``documents`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Feature selection and encoding run in Spark. Only the encoded examples are collected to the driver, where they
    are reweighted to the original class distribution. Invalid or null labels and rows with a null ID are ignored, an
    ID with conflicting labels is treated as toxic, and duplicate rows count once. Unless both classes are present,
    the model scores every text at about the toxic base rate, or 0.1 if there are no labels at all.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = materialize(
        valid_labels.selectExpr(
            "doc_id", "int(toxic) AS toxic", "xxhash64(doc_id) AS lot"
        )
    )
    sample = materialize(_sample_training_data(documents, valid_labels, config))
    selected_features = _select_features(sample, config)
    encode = partial(_encode_sentences, selected_features["feature"].to_numpy())
    examples = (
        annotate(sample, encode, "plain long, marked array<array<int>>", F.col("text"))
        .drop("text")
        .toArrow()
    )
    examples = examples.sort_by("lot")

    sampled_labels = examples["toxic"].to_numpy()
    class_counts = np.array(
        valid_labels.agg(*exprs("count_if(toxic = 0)", "count_if(toxic = 1)")).first()
    )
    sample_weights = (
        class_counts[sampled_labels] / np.bincount(sampled_labels)[sampled_labels]
    )
    return _fit(
        examples,
        sample_weights / sample_weights.min(initial=np.inf),
        selected_features,
        config,
    )


def _score_batch(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> dict[str, object]:
    sentences = _SentenceFeatures(texts)
    rows, (sentence_ids, feature_ids) = sentences.rows, sentences.occurrences(
        model.features
    )
    hazards = _softplus(
        model.bias + np.bincount(sentence_ids, model.weights[feature_ids], len(rows))
    )
    scores = -np.expm1(-_softplus(model.leak) - np.bincount(rows, hazards, len(texts)))

    max_hazards = np.zeros(len(texts))
    np.maximum.at(max_hazards, rows, hazards)
    sentence_scores = -np.expm1(-hazards)
    flagged = np.flatnonzero(
        (sentence_scores >= threshold)
        | (scores[rows] >= threshold) & (hazards == max_hazards[rows])
    )
    first_words = sentences.bounds[flagged]
    last_words = sentences.bounds[flagged + 1] - 1
    (data, offsets), words = flatten_texts(texts), sentences.words
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            offsets[rows[flagged]],
            words.starts[first_words],
            words.starts[last_words]
            + pc.binary_length(words.values.take(last_words)).to_numpy(),
        )
    )
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, sentence_scores[flagged]],
        ["start", "end", "score"],
    )
    return {
        "score": scores,
        "offending": to_list_array(spans, rows[flagged], len(texts)),
    }


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each full ``text``, adding ``score``, ``predicted`` (1 if at least the threshold) and ``offending``.

    ``offending`` lists the sentences that reach the threshold on their own or score highest in a toxic text. Each has
    a ``score`` and the ``start`` and ``end`` of its words in code points. Scores depend only on the text, so IDs may
    be null or duplicated. Null or empty text scores the leak probability. Existing columns with these names are
    overwritten; all others are preserved. Empty input produces empty output.
    """
    scored = annotate(
        documents,
        partial(_score_batch, model, threshold),
        _SCORES_SCHEMA,
        text_or_empty("text"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
