"""Detect and redact PII: email and IP addresses, and card, phone, bank account and social security numbers.

Strict pattern matches are always reported. In addition, generators produce overlapping candidate spans, boosted trees
score each one on its format and context, and the raw margins are calibrated to probabilities per PII kind on held-out
examples. Candidates that meet a probability threshold are selected greedily, highest score first, skipping overlaps.
Each kind can have its own threshold, tuned on labelled examples to reach a target precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.llm.boosting import Forest, fit_forest, fit_isotonic, sigmoid
from candlemill.llm.credentials import redact
from candlemill.llm.frames import annotate, bounded_sample, text_or_empty
from candlemill.llm.pii_candidates import NUM_FEATURES, KINDS, TextBuffer
from candlemill.llm.texts import to_binary_array, to_list_array, flatten_texts

MIN_PROBABILITY = 0.6
PLACEHOLDER = "[PERSONAL]"
CANDIDATE_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99)

# Minimum candidate probability, either global or by kind name. Unlisted kinds default to ``MIN_PROBABILITY``.
Thresholds = float | Mapping[str, float]

# Bin edges for calibrating raw margins.
_MARGIN_BIN_EDGES = np.arange(-8, 8.1, 0.25)
_MODEL_SIGNATURE = (
    f"{NUM_FEATURES} features of {', '.join(kind.name for kind in KINDS)}"
)
_DETECTIONS_SCHEMA = "personal array<struct<kind: string, start: long, end: long, chance: double, is_certain: boolean>>"
_THRESHOLD_SWEEP_SCHEMA = "tried array<struct<kind: string, start: long, end: long, least_chance: double, is_certain: boolean>>"
_LABELLED_SPANS_EXPR = "transform(spans, span -> struct(span.kind, bigint(span.start) AS start, bigint(span.end) AS end))"
_CANDIDATES_SCHEMA = (
    "candidates array<struct<kind: string, start: long, end: long, features: binary>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training a PII model.

    Attributes:
        most_candidates: Sample size limit for the labelled candidates used to train the trees.
        held_out_every: One in this many examples is held out from training. All of those are used for calibration.
    """

    most_candidates: int = 60_000
    held_out_every: int = 4
    trees: int = 60
    depth: int = 6
    rate: float = 0.3
    penalty: float = 1.0


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and their calibrated PII probabilities (``chances``), indexed by kind and margin bin."""

    forest: Forest
    chances: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for reuse on other corpora. It contains no training text."""
        columns = {
            name: [values.tolist()]
            for name, values in {**vars(self.forest), "chances": self.chances}.items()
        }
        return spark.createDataFrame(
            pa.table({"fitted_for": [_MODEL_SIGNATURE], **columns})
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> PiiModel:
        """Load a model from ``as_table`` output. Raise ``ValueError`` if it was fitted for other kinds or features."""
        row = model_df.first()
        if row.fitted_for != _MODEL_SIGNATURE:
            raise ValueError(
                f"The model was fitted for {row.fitted_for}, not for {_MODEL_SIGNATURE}."
            )
        forest = Forest(
            np.array(row.features), np.array(row.limits, np.uint8), np.array(row.leaves)
        )
        return cls(forest, np.array(row.chances))


def _group_spans_by_text(
    buffer: TextBuffer, texts: int, spans: np.ndarray, **extra_fields: pa.Array
) -> pa.Array:
    """Return one list of spans per text, sorted by kind and start, with code point offsets and any extra fields."""
    order = np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))
    rows, starts, ends = buffer.in_texts(spans)
    order = order[np.argsort(rows[order], kind="stable")]
    kinds = pa.array([kind.name for kind in KINDS]).take(spans[:, 0])
    structs = pa.StructArray.from_arrays(
        [kinds, starts, ends, *extra_fields.values()],
        ["kind", "start", "end", *extra_fields],
    )
    return to_list_array(structs.take(order), rows[order], texts)


def _featurize_candidates(texts: pa.Array) -> dict[str, object]:
    buffer = TextBuffer(texts)
    batches = list(buffer.candidates())
    spans = np.concatenate([np.empty((0, 3), np.int64), *batches])
    features = np.concatenate(
        [np.empty((0, NUM_FEATURES), np.uint8), *map(buffer.features, batches)]
    )
    packed = to_binary_array(features.ravel(), NUM_FEATURES * np.arange(len(spans) + 1))
    return {
        "candidates": _group_spans_by_text(buffer, len(texts), spans, features=packed)
    }


def _unpack_features(features: pa.Array) -> np.ndarray:
    return flatten_texts(features)[0].reshape(-1, NUM_FEATURES)


def _calibrate_probabilities(holdout_df: DataFrame, forest: Forest) -> np.ndarray:
    """Estimate the PII rate per kind and margin bin, using isotonic regression to make it monotonic in the margin."""

    def bin_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _unpack_features(batch["features"])
            kinds = features[:, 0].astype(np.int64)
            bins = np.searchsorted(_MARGIN_BIN_EDGES, forest.margins(features))
            yield pa.record_batch(
                {"kind": kinds, "step": bins, "is_personal": batch["is_personal"]}
            )

    binned_df = holdout_df.mapInArrow(
        bin_margins, "kind long, step long, is_personal boolean"
    )
    bin_counts = (
        binned_df.groupBy("kind", "step")
        .agg(*exprs("count_if(is_personal)", "count(*)"))
        .toArrow()
    )
    kinds, bins, positives, totals = (
        column.to_numpy() for column in bin_counts.columns
    )
    # Smooth with a pseudo-count of 0.5 at the uncalibrated probability, so that empty bins also get an estimate.
    trials = np.full((len(KINDS), len(_MARGIN_BIN_EDGES) + 1), 0.5)
    successes = trials * sigmoid(np.append(_MARGIN_BIN_EDGES, _MARGIN_BIN_EDGES[-1]))
    successes[kinds, bins] += positives
    trials[kinds, bins] += totals
    return np.array(list(map(fit_isotonic, successes, trials)))


def fit_pii(examples: DataFrame, config: TrainingConfig = TrainingConfig()) -> PiiModel:
    """Fit a model on rows of ``text`` and all its ``spans``, each with ``kind``, ``start`` and ``end`` in code points.

    A candidate is positive only if it exactly matches a labelled span. Null texts and null spans are treated as empty,
    rows are not deduplicated, and other columns are ignored. If there are no candidates, every probability is 0.5.
    """
    featurized_df = annotate(
        examples.select("text", "spans"),
        _featurize_candidates,
        _CANDIDATES_SCHEMA,
        text_or_empty("text"),
    )
    candidates_df = materialize(
        featurized_df.selectExpr(
            "xxhash64(text) AS example",
            f"{_LABELLED_SPANS_EXPR} AS labelled",
            "inline(candidates)",
        ).selectExpr(
            f"pmod(example, {config.held_out_every}) = 0 AS is_held_out",
            "xxhash64(example, kind, start, end) AS key",
            "features",
            "array_contains(labelled, struct(kind, start, end)) IS TRUE AS is_personal",
        )
    )
    train_df = candidates_df.filter("NOT is_held_out")
    sample = bounded_sample(
        train_df, F.col("key"), config.most_candidates, train_df.count()
    ).toArrow()
    features = _unpack_features(sample["features"].combine_chunks())
    labels = sample["is_personal"].to_numpy()
    forest = fit_forest(
        features, labels, config.trees, config.depth, config.rate, config.penalty
    )
    return PiiModel(
        forest, _calibrate_probabilities(candidates_df.filter("is_held_out"), forest)
    )


def _resolve_overlaps(
    buffer_size: int, strict_spans: np.ndarray, ranked_spans: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping candidates, chosen in rank order, that neither equal nor split a strict match."""
    is_inside = np.zeros(buffer_size + 1, bool)
    is_covered = bytearray(buffer_size)
    strict_bounds = set()
    for _, start, end in strict_spans.tolist():
        is_inside[start + 1 : end] = True
        strict_bounds.add((start, end))
    keep_mask = ~is_inside[ranked_spans[:, 1]] & ~is_inside[ranked_spans[:, 2]]
    for row in np.flatnonzero(keep_mask):
        _, start, end = ranked_spans[row].tolist()
        keep_mask[row] = (start, end) not in strict_bounds and is_covered.find(
            1, start, end
        ) < 0
        if keep_mask[row]:
            is_covered[start:end] = b"\1" * (end - start)
    return keep_mask


def _rank_candidates(
    buffer: TextBuffer, model: PiiModel, thresholds: Thresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that meet their kind's threshold and their probabilities, by descending margin."""
    thresholds_by_kind = (
        thresholds
        if isinstance(thresholds, Mapping)
        else {kind.name: thresholds for kind in KINDS}
    )
    min_probs = np.array(
        [thresholds_by_kind.get(kind.name, MIN_PROBABILITY) for kind in KINDS]
    )
    filtered_batches = [(np.empty((0, 3), np.int64), np.empty(0), np.empty(0))]
    for spans in buffer.candidates():
        margins = model.forest.margins(buffer.features(spans))
        probs = model.chances[spans[:, 0], np.searchsorted(_MARGIN_BIN_EDGES, margins)]
        filtered_batches.append(
            [
                values[probs >= min_probs[spans[:, 0]]]
                for values in (spans, margins, probs)
            ]
        )
    spans, margins, probs = map(np.concatenate, zip(*filtered_batches))
    order = np.lexsort((*spans.T, -margins))
    return spans[order], probs[order]


def _detect_spans(
    model: PiiModel, least_chance: Thresholds, texts: pa.Array
) -> dict[str, object]:
    buffer = TextBuffer(texts)
    strict_spans, (spans, probs) = buffer.certain(), _rank_candidates(
        buffer, model, least_chance
    )
    keep_mask = _resolve_overlaps(len(buffer), strict_spans, spans)
    probs = np.append(np.ones(len(strict_spans)), probs[keep_mask])
    fields = {
        "chance": pa.array(probs),
        "is_certain": pa.array(np.arange(len(probs)) < len(strict_spans)),
    }
    return {
        "personal": _group_spans_by_text(
            buffer,
            len(texts),
            np.concatenate([strict_spans, spans[keep_mask]]),
            **fields,
        )
    }


def find_pii(
    documents: DataFrame, model: PiiModel, least_chance: Thresholds = MIN_PROBABILITY
) -> DataFrame:
    """Add ``personal``: an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``chance``.

    ``is_certain`` marks strict pattern matches, which may overlap if their kinds differ. Spans are sorted in ``KINDS``
    order, then by start. Ties between overlapping candidates with equal margins go to the one that ends first.

    Texts are scanned in linear time without truncation, and null or empty texts have no spans. Only the text is used,
    so ids may be null or duplicated. An existing ``personal`` column is replaced and other columns are preserved. No
    shuffle is needed, and empty input returns an empty DataFrame.
    """
    if isinstance(least_chance, Mapping) and (
        unknown := least_chance.keys() - {kind.name for kind in KINDS}
    ):
        raise ValueError(
            f"There are no such kinds of personal data: {', '.join(sorted(unknown))}."
        )
    return annotate(
        documents,
        partial(_detect_spans, model, least_chance),
        _DETECTIONS_SCHEMA,
        text_or_empty("text"),
    )


def redact_pii(
    documents: DataFrame, model: PiiModel, least_chance: Thresholds = MIN_PROBABILITY
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with ``PLACEHOLDER``, leaving all other data unchanged."""
    detected_df = find_pii(
        documents.select("text", F.struct("*").alias("document")), model, least_chance
    )
    redacted_text = redact(F.col("text"), F.col("personal"), PLACEHOLDER)
    return detected_df.select(
        F.col("document").withField("text", redacted_text).alias("document")
    ).select("document.*")


def _sweep_thresholds(
    model: PiiModel, thresholds: list[float], texts: pa.Array
) -> dict[str, object]:
    """Return the spans ``_detect_spans`` would find at each threshold, generating and scoring candidates only once."""
    buffer, results = TextBuffer(texts), []
    strict_spans, (spans, probs) = buffer.certain(), _rank_candidates(
        buffer, model, min(thresholds)
    )
    for threshold in thresholds:
        ranked_spans = spans[probs >= threshold]
        detections = np.concatenate(
            [
                strict_spans,
                ranked_spans[
                    _resolve_overlaps(len(buffer), strict_spans, ranked_spans)
                ],
            ]
        )
        results.append(
            (
                detections,
                np.full(len(detections), threshold),
                np.arange(len(detections)) < len(strict_spans),
            )
        )
    detections, span_thresholds, is_certain = map(np.concatenate, zip(*results))
    return {
        "tried": _group_spans_by_text(
            buffer,
            len(texts),
            detections,
            least_chance=pa.array(span_thresholds),
            is_certain=pa.array(is_certain),
        )
    }


def threshold_curve(
    examples: DataFrame,
    model: PiiModel,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall of ``find_pii`` per threshold (``least_chance``) and labelled or detected kind.

    ``recall`` is the fraction of ``labelled`` spans that are matched exactly. ``precision`` covers only the spans
    ``added`` by the model, since thresholds do not affect strict matches. Either is null if its denominator is zero.
    Examples have the same schema as for ``fit_pii``, but should be separate from the training data. All examples and
    thresholds are evaluated in one pass, and only counts are shuffled. Empty input returns an empty DataFrame.
    """
    thresholds = sorted(set(map(float, thresholds)))
    labelled_df = examples.selectExpr(
        "text", f"array_distinct({_LABELLED_SPANS_EXPR}) AS labelled"
    )
    sweep_df = annotate(
        labelled_df,
        partial(_sweep_thresholds, model, thresholds),
        _THRESHOLD_SWEEP_SCHEMA,
        text_or_empty("text"),
    )
    is_match_expr = (
        "array_contains(labelled, struct(span.kind, span.start, span.end)) IS TRUE"
    )
    format_outcome = "struct(span.kind, {} AS least_chance, {} AS is_label, {} AS is_added, {} AS is_right)".format
    detections_expr = f"transform(tried, span -> {format_outcome('span.least_chance', False, 'NOT span.is_certain', is_match_expr)})"
    labels_expr = f"flatten(transform(labelled, span -> transform(steps, step -> {format_outcome('step', True, False, False)})))"
    outcomes_df = sweep_df.withColumn("steps", F.lit(thresholds)).selectExpr(
        f"inline({detections_expr} || nvl({labels_expr}, array()))"
    )
    return outcomes_df.groupBy("kind", "least_chance").agg(
        *exprs(
            "count_if(is_label) AS labelled",
            "count_if(is_added) AS added",
            "try_divide(count_if(is_added AND is_right), count_if(is_added)) AS precision",
            "try_divide(count_if(is_right), count_if(is_label)) AS recall",
        )
    )


def choose_thresholds(curve_df: DataFrame, min_precision: float) -> dict[str, float]:
    """Return the lowest threshold per kind in a ``threshold_curve`` that meets ``min_precision``, for ``find_pii``.

    If none does, the threshold is infinite and only strict matches remain. Kinds with no ``added`` spans are omitted.
    """
    by_kind = curve_df.filter("added > 0").groupBy("kind")
    thresholds_df = by_kind.agg(
        F.min(
            F.when(
                F.col("precision") >= min_precision, F.col("least_chance")
            ).otherwise(math.inf)
        )
    )
    return dict(thresholds_df.collect())
