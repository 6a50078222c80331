"""Reject texts that are too short, too repetitive, or too noisy to be prose.

The compression ratio of prose falls within a narrow band: boilerplate and repeated text compress much more, and encoded
data much less. The band depends on length, because short inputs compress poorly. It is applied to the whole text, to
detect long-range repetition, and to fixed-size chunks, to detect low-quality sections in an otherwise good text.

UTF-8 uses two or three bytes per letter for most alphabets, which would make their prose look repetitive. Texts are
therefore compacted to about one byte per letter before compression, so the same bands apply to every alphabet. Source
code and other content types compress differently; use ``calibrate_bands`` to derive their bands from a trusted corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.llm.frames import annotate, utf8_bytes
from candlemill.llm.texts import (
    WHITE_SPACE,
    TokenizedBatch,
    to_binary_array,
    build_byte_mask,
    count_per_segment,
    flatten_texts,
    lookup_bytes,
    merge_spans,
    offsets_to_segment_ids,
    mix64,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"

# Rows of (size in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size for prose at zstandard
# level 3. Limits are interpolated on log size between rows and clamped outside the table's range.
PROSE_BANDS = (
    (32, 0.50, 1.50),
    (128, 0.40, 1.10),
    (256, 0.38, 0.95),
    (512, 0.35, 0.84),
    (1_024, 0.32, 0.78),
    (4_096, 0.27, 0.72),
    (16_384, 0.22, 0.68),
    (65_536, 0.18, 0.65),
)

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long,
    ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Attributes:
        repeat_window: N-gram size. Words count as repeated if they are in an n-gram that occurs twice or more in a text.
        most_bad_chunk_percent: Maximum percentage of chunks with a compression ratio outside the band for their size.
    """

    least_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    most_bad_chunk_percent: int = 30

    def band(self, size: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for ``size`` bytes."""
        sizes, *limits = zip(*self.bands)
        min_ratio, max_ratio = (
            float(np.interp(np.log(size), np.log(sizes), values)) for values in limits
        )
        return min_ratio, max_ratio


def _band_limit(
    bands: tuple[tuple[int, float, float], ...], limit_index: int
) -> Column:
    """Build a column expression for the lower (1) or upper (2) limit of ``QualityRules.band`` at ``n_bytes``."""
    size = F.col("n_bytes")
    limit = F.when(size <= bands[0][0], bands[0][limit_index])
    for low, high in zip(bands, bands[1:]):
        weight = F.log(size / low[0]) / float(np.log(high[0] / low[0]))
        limit = limit.when(
            size <= high[0],
            low[limit_index] + weight * (high[limit_index] - low[limit_index]),
        )
    return limit.otherwise(bands[-1][limit_index])


def _count_repeated_words(words: TokenizedBatch, ngram_size: int) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.bounds)
    # Include the text index in each word's hash, so n-grams from different texts never match.
    word_hashes = mix64(
        (text_ids << 32 | words.values.dictionary_encode().indices.to_numpy()).view(
            np.uint64
        )
    )
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    ngram_hashes = window_hashes(word_hashes, ngram_size)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    rows, starts, ends = merge_spans(text_ids[starts], starts, starts + ngram_size)
    return np.bincount(rows, ends - starts, len(words.bounds) - 1).astype(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _compact_multibyte_chars(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each 2- or 3-byte character as one byte if it shares a 128-code-point block with the previous such one."""
    leads = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    tails = leads + 1 + (data[leads] >= 0xE0)
    rows = np.searchsorted(offsets, leads, "right")
    is_valid = tails < offsets[rows]
    is_valid[is_valid] = (data[leads[is_valid] + 1] >> 6 == 2) & (
        data[tails[is_valid]] >> 6 == 2
    )
    leads = leads[is_valid]
    tails = tails[is_valid]
    rows = rows[is_valid]

    block_ids = (
        rows << 16 | (tails - leads - 1) * data[leads] << 8 | data[tails - 1] >> 1
    )
    is_same_block = np.diff(block_ids, prepend=-1) == 0
    leads = leads[is_same_block]
    tails = tails[is_same_block]
    compact = data.copy()
    keep_mask = np.ones(len(data), bool)
    compact[tails] |= (data[tails - 1] & 1) << 6
    keep_mask[leads] = keep_mask[tails - 1] = False
    return to_binary_array(
        compact[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> dict[str, object]:
    (data, offsets), words = flatten_texts(texts), TokenizedBatch.split(texts)
    compact_texts = _compact_multibyte_chars(data, offsets).to_pylist()
    sizes = np.array(list(map(len, compact_texts)))
    chunk_size = rules.chunk_bytes
    is_space_or_continuation = lookup_bytes(
        build_byte_mask(WHITE_SPACE + bytes(range(0x80, 0xC0))), data
    )
    compress = zstandard.ZstdCompressor(rules.level).compress

    # Align the last chunk with the end of its text, so that all chunks have the same size.
    chunk_counts = np.where(sizes >= chunk_size, -(-sizes // chunk_size), 0)
    chunk_ratios = np.array(
        [
            len(compress(text[min(start, len(text) - chunk_size) : start + chunk_size]))
            / chunk_size
            for text, count in zip(compact_texts, chunk_counts.tolist())
            for start in range(0, count * chunk_size, chunk_size)
        ]
    )
    text_ids, (min_ratio, max_ratio) = np.repeat(
        np.arange(len(texts)), chunk_counts
    ), rules.band(chunk_size)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets)
        - count_per_segment(is_space_or_continuation, offsets),
        "n_symbols": count_per_segment(
            lookup_bytes(build_byte_mask(SYMBOLS), data), offsets
        ),
        "n_dup_lines": pa.array(
            map(_count_duplicate_lines, texts.to_pylist()), pa.int64()
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "n_bytes": sizes,
        "ratio": pa.array(
            [
                len(compress(text)) / len(text) if text else None
                for text in compact_texts
            ],
            pa.float64(),
        ),
        "n_chunks": chunk_counts,
        "n_repetitive_chunks": np.bincount(
            text_ids[chunk_ratios < min_ratio], minlength=len(texts)
        ),
        "n_incompressible_chunks": np.bincount(
            text_ids[chunk_ratios > max_ratio], minlength=len(texts)
        ),
    }


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each ``text``, plus ``base_failed``, the first rejection ``reason``, and ``kept``.

    The metrics are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words``; and, for the compacted text,
    ``n_bytes``, the compression ``ratio``, ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks``.
    ``base_failed`` flags word-level rule failures; other texts are checked against the bands. Limits are inclusive.

    Null or empty texts have a null ratio and too few words, and long texts are not truncated. Rows are evaluated
    independently, regardless of id. The new columns replace any with the same names, and other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    too_short = F.col("n_words") < rules.least_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    num_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_repetitive, "repeated_words")
        .when(F.col("ratio") < _band_limit(rules.bands, 1), "repetitive")
        .when(F.col("ratio") > _band_limit(rules.bands, 2), "incompressible")
        .when(
            100 * num_bad_chunks > rules.most_bad_chunk_percent * F.col("n_chunks"),
            "bad_chunks",
        )
    )
    metrics_df = annotate(
        documents, partial(_compute_metrics, rules), _METRICS_SCHEMA, utf8_bytes("text")
    )
    evaluated_df = metrics_df.withColumns(
        {"base_failed": too_short | too_repetitive, "reason": reason}
    )
    return evaluated_df.withColumn("kept", F.col("reason").isNull())


def calibrate_bands(
    trusted_df: DataFrame,
    rules: QualityRules = QualityRules(),
    tail_fraction: float = 0.01,
    margin: float = 0.15,
    min_texts: int = 20,
) -> QualityRules:
    """Return a copy of ``rules`` with bands calibrated on a trusted corpus, without sampling.

    Texts are bucketed by byte size, rounded to a power of two. Each bucket's band covers its compression ratios, with
    ``tail_fraction`` trimmed from each end, and is widened by the relative ``margin``. Texts are deduplicated. Those
    that fail the word-level rules, such as null and empty ones, are excluded, as are buckets with fewer than
    ``min_texts`` texts. If no bucket remains, the rules are unchanged. Columns other than ``text`` are ignored.
    """
    metrics_df = evaluate_quality(trusted_df.select("text"), rules).filter(
        "NOT base_failed AND n_bytes > 0"
    )
    # Rounding leaves a few hundred distinct ratios, so exact percentiles use little memory regardless of bucket size.
    buckets_df = (
        metrics_df.selectExpr(
            "xxhash64(text) AS digest", "n_bytes", "round(ratio, 2) AS ratio"
        )
        .distinct()
        .groupBy(*exprs("bigint(pow(2, round(log2(n_bytes)))) AS size"))
        .agg(
            *exprs(
                f"percentile(ratio, array({tail_fraction}, {1 - tail_fraction})) AS limits",
                "count(*) AS texts",
            )
        )
        .filter(F.col("texts") >= min_texts)
    )
    bands = sorted(
        (size, low * (1 - margin), high * (1 + margin))
        for size, (low, high), _ in buckets_df.collect()
    )
    return replace(rules, bands=tuple(bands) or rules.bands)
