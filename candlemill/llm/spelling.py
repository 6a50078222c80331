"""Group rare spelling variants in a corpus under their canonical forms.

A single edit changes a word's letter-count vector by a squared distance of at most two, and its length by at most one.
Words of two adjacent lengths therefore form a block. A matrix product of their letter counts gives all pairwise
distances in the block, and only the few candidate pairs are compared character by character.

Oversized blocks are split without losing any pairs. An edit falls in one half of the word, so the other half must match
exactly and can be added to the blocking key. Splitting repeats while a block remains oversized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small, materialize
from candlemill.functions import exprs
from candlemill.llm.frames import (
    annotate,
    utf8_bytes,
    materialize_and_clean_shuffle,
    text_or_empty,
    temp_column_name,
)
from candlemill.schemas import LONG, STRING, schema

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# A word one edit away is treated as the preferred spelling if it is at least this many times as frequent.
DOMINANCE = 10
BLOCK_WORDS = 1_024

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_SMALL = str.maketrans(_CAPITALS, _CAPITALS.lower())
_TO_CAPITALS = str.maketrans(_CAPITALS.lower(), _CAPITALS)
_LETTER_RUNS = re.compile(f"([{LETTERS}]+)")
# Bytes of word data that count as one row toward the broadcast threshold.
_BYTES_PER_ROW = 32
_ROWS_PER_PRODUCT = 128
# A word adds one extra unit of block weight per this many letters. Blocks with very few words are not split for that.
_LETTERS_PER_WORD = 256
_HANDFUL = 4
# Up to this word length, squared distances are integers that float32 represents exactly.
_SINGLE_PRECISION_LETTERS = 2_000

# A block holds words of length ``size`` or ``size + 1`` that match outside the range from ``low`` up to ``high``.
_BLOCK_KEY_EXPR = (
    "xxhash64(size, low, high, left(word, low), right(word, size - high)) AS block"
)
_PAIRS_SCHEMA = schema(word=STRING, n=LONG, other=STRING, other_n=LONG)


def word_occurrences(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, with A-Z lowercased.

    Texts are never truncated, and null or empty texts yield no words. Rows with null or duplicate ids are included.
    Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty("text"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), 0
    )
    words = documents.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return one row per word and block. Blocks that cannot be split are bounded by the alphabet size squared."""
    middle = "int((low + high) div 2)"
    halves = f"array(struct(low, {middle} AS high), struct({middle} AS low, high))"
    weight = f"sum(1 + size div {_LETTERS_PER_WORD}) AS weight"
    is_oversized = f"weight > {block_words} AND words > {min(block_words, _HANDFUL)}"
    entries = (
        vocabulary.selectExpr(
            "word", "n", "explode(array(length(word) - 1, length(word))) AS size"
        )
        .filter("size > 0")
        .selectExpr("*", "true AS is_open", "0 AS low", "size AS high")
        .selectExpr("*", _BLOCK_KEY_EXPR)
    )
    while True:
        sizes = (
            entries.filter("is_open AND high - low > 1")
            .groupBy("block")
            .agg(*exprs("count(*) AS words", weight))
        )
        oversized = materialize_and_clean_shuffle(
            sizes.filter(is_oversized).selectExpr("block", "true AS is_open")
        )
        if not (num_oversized := oversized.count()):
            return entries.drop("is_open")
        entries = (
            entries.drop("is_open")
            .join(broadcast_if_small(oversized, num_oversized), "block", "left")
            .selectExpr(
                "word",
                "n",
                "size",
                "is_open",
                f"inline(if(is_open, {halves}, array(struct(low, high))))",
            )
            .selectExpr("*", _BLOCK_KEY_EXPR)
        )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that each batch holds complete blocks with the same ``size`` value."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        sizes = batch["size"].to_numpy()
        blocks = batch["block"].to_numpy()
        last_block_start = np.flatnonzero(blocks != blocks[-1]).max(initial=-1) + 1
        offsets = sorted({0, *(np.flatnonzero(np.diff(sizes)) + 1), last_block_start})
        yield from (batch[start:end] for start, end in pairwise(offsets))
        carryover = [batch[offsets[-1] :]]
    yield from carryover


def _distance_factors(
    letters: np.ndarray, is_longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose row dot products are the squared distances between letter-count vectors."""
    n_words, width = letters.shape
    columns = (np.cumsum(np.bincount(letters.ravel()) > 0) - 1)[letters]
    n_symbols = columns.max() + 1
    counts = np.bincount(
        (columns + n_symbols * np.arange(n_words)[:, None]).ravel(),
        minlength=n_words * n_symbols,
    )
    counts = counts.reshape(n_words, n_symbols).astype(
        np.float32 if width <= _SINGLE_PRECISION_LETTERS else np.float64
    )
    # Exclude the trailing padding of shorter words from the letter counts.
    counts[~is_longer, 0] -= 1
    squared_norms = (counts * counts).sum(axis=1, keepdims=True)
    ones = np.ones_like(counts[:, :1])
    return np.hstack([-2 * counts, squared_norms, ones]), np.hstack(
        [counts, ones, squared_norms]
    )


def _find_edit_positions(
    shorter: np.ndarray, other: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return each pair's first mismatch, capped at the shorter word's last index, or -1 if edit distance is not 1."""
    size = shorter.shape[1] - 1
    differs = shorter[:, :size] != other[:, :size]
    first_mismatch = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    differs_after_insertion = (shorter[:, :size] != other[:, 1:]) & (
        np.arange(size) >= first_mismatch[:, None]
    )
    is_single_edit = np.where(
        is_longer, ~differs_after_insertion.any(axis=1), differs.sum(axis=1) == 1
    )
    return np.where(is_single_edit, np.minimum(first_mismatch, size - 1), -1)


def _find_neighbor_rows(entries: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield row index pairs of words one edit apart. Small blocks share a matrix product; large ones need several."""
    size = entries["size"][0].as_py()
    blocks, lows, highs = (
        entries[name].to_numpy() for name in ("block", "low", "high")
    )
    letters = (
        entries["word"]
        .to_numpy(zero_copy_only=False)
        .astype(f"U{size + 1}")
        .view(np.int32)
        .reshape(-1, size + 1)
    )
    is_longer = pc.utf8_length(entries["word"]).to_numpy() > size
    left_factors, right_factors = _distance_factors(letters, is_longer)

    # Shorter words sort first in a block. Longer words are compared with each other in the blocks for ``size + 1``.
    block_ends = np.searchsorted(blocks, blocks, "right")
    query_rows = np.flatnonzero(~is_longer & (block_ends > np.arange(len(blocks)) + 1))
    for start in range(0, len(query_rows), _ROWS_PER_PRODUCT):
        rows = query_rows[start : start + _ROWS_PER_PRODUCT]
        distances = left_factors[rows] @ right_factors[rows[0] : block_ends[rows[-1]]].T
        left_idx, right_idx = np.divmod(
            np.flatnonzero(distances <= 2), distances.shape[1]
        )
        left_idx = rows[left_idx]
        right_idx = right_idx + rows[0]
        in_block = (right_idx > left_idx) & (right_idx < block_ends[left_idx])
        candidates = np.column_stack([left_idx, right_idx])[in_block]
        for pairs in np.array_split(candidates, len(candidates) * size // 2**22 + 1):
            left_idx, right_idx = pairs.T
            edit_positions = _find_edit_positions(
                letters[left_idx], letters[right_idx], is_longer[right_idx]
            )
            # A pair may share several blocks. To avoid duplicates, emit it only from the one covering its edit.
            yield pairs[
                (edit_positions >= lows[left_idx]) & (edit_positions < highs[left_idx])
            ]


def _compare_within_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_block(batches):
        pairs = np.concatenate(
            [np.empty((0, 2), np.int64), *_find_neighbor_rows(entries)]
        )
        columns = [
            entries[name].take(rows)
            for rows in pairs.T.copy()
            for name in ("word", "n")
        ]
        yield pa.record_batch(columns, _PAIRS_SCHEMA.names)


def find_single_edit_pairs(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the unique word pairs that differ by one inserted, deleted or substituted code point.

    ``vocabulary`` must have one row per ``word`` with its count ``n``, and is scanned several times. The output columns
    are ``word``, ``n``, ``other`` and ``other_n``. A word has at most two neighbors per alphabet letter and position,
    so the pair count grows at most linearly with the vocabulary. ``block_words`` only controls the block size.
    """
    entries = _assign_blocks(vocabulary, block_words).repartition("block")
    return entries.sortWithinPartitions("size", "block", F.length("word")).mapInArrow(
        _compare_within_blocks, _PAIRS_SCHEMA
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``form`` that is itself a variant to the ``root`` of its chain, using pointer doubling."""
    edges = forms.filter("form IS NOT NULL")
    inner_edges = edges.join(
        edges.selectExpr("form AS word").distinct(), "word", "left_semi"
    )
    roots = materialize(
        inner_edges.selectExpr("word AS form", "form AS root", "true AS has_moved")
    )
    while not roots.filter("has_moved").isEmpty():
        joined = roots.join(
            roots.selectExpr("form AS root", "root AS onward"), "root", "left"
        )
        roots = materialize(
            joined.selectExpr(
                "form", "nvl(onward, root) AS root", "onward IS NOT NULL AS has_moved"
            )
        )
    return broadcast_if_small(roots.drop("has_moved"), roots.count())


def group_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Group spelling variants, returning one row per ``word`` that meets ``min_letters`` and ``min_count``.

    ``n`` is the word's count and ``n_near`` is the number of words one edit away. The most frequent of those, with ties
    broken by code-point order, is the word's ``form`` if its count ``form_n`` is at least ``dominance`` times ``n``.
    Otherwise both are null. ``root`` is the canonical spelling at the end of the chain of forms and identifies the
    group. A word without a form is its own root.

    Null words are skipped, duplicate rows are counted, and other columns are ignored. Empty input returns no rows.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be at least twice as frequent as its variants, or chains of forms could loop."
        )
    counts = (
        occurrences.filter(f"length(word) >= {min_letters}")
        .groupBy("word")
        .agg(*exprs("count(*) AS n"))
    )
    vocabulary = materialize_and_clean_shuffle(counts.filter(f"n >= {min_count}"))

    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    best_form_expr = f"min(if(other_n >= {dominance} * n, struct(-other_n AS rarity, other), NULL)) AS best"
    forms = materialize_and_clean_shuffle(
        find_single_edit_pairs(vocabulary, block_words)
        .selectExpr(symmetric_pairs_expr)
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(*exprs("count(other) AS n_near", best_form_expr))
        .selectExpr(
            "word", "best.other AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    # Most words have no form. To avoid skew on a null join key, fall back to the word itself, which never matches.
    root_lookup = _resolve_roots(forms).withColumnRenamed("form", "step")
    return (
        forms.selectExpr("*", "nvl(form, word) AS step")
        .join(root_lookup, "step", "left")
        .selectExpr("word", "form", "nvl(root, step) AS root", "n", "n_near", "form_n")
    )


def _match_case(word: str, root: str) -> str:
    n_upper = (
        len(root)
        if word.translate(_TO_CAPITALS) == word != word.translate(_TO_SMALL)
        else word[0] in _CAPITALS
    )
    return root[:n_upper].translate(_TO_CAPITALS) + root[n_upper:]


def _respell_text(text: str, roots: dict[str, str]) -> dict:
    tokens, n_changes = _LETTER_RUNS.split(text), 0
    for i in range(1, len(tokens), 2):
        if (root := roots.get(tokens[i].translate(_TO_SMALL))) is not None:
            tokens[i], n_changes = _match_case(tokens[i], root), n_changes + 1
    return {"text": "".join(tokens), "changes": n_changes}


def _respell_batch(texts: pa.Array, roots: pa.Array) -> dict[str, object]:
    results = [
        _respell_text(text, dict(pairs)) if pairs else None
        for text, pairs in zip(texts.to_pylist(), roots.to_pylist())
    ]
    return {
        "n_respelled": pa.array(
            results, pa.struct({"text": pa.string(), "changes": pa.int64()})
        )
    }


def unify_spellings(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each variant in ``text`` with its group's root and add the replacement count as ``n_respelled``.

    ``groups`` is the output of ``group_variants`` or an approved subset of it. Uppercase and capitalized words keep
    their case, and text between words is unchanged. Each text is joined to only the roots of its own words, so no
    task needs the full vocabulary.

    Texts are never truncated, and null or empty texts are unchanged. All rows and other columns are preserved,
    including rows with null or duplicate ids. A word listed with several roots uses the first in sort order. Empty
    input returns no rows.
    """
    variants = materialize(
        groups.filter("word != root").groupBy("word").agg(*exprs("min(root) AS root"))
    )
    weight = f"sum(ceil(octet_length(word || root) / {_BYTES_PER_ROW}))"
    weighted_rows, min_letters = variants.selectExpr(
        f"nvl({weight}, 0)", "greatest(min(length(word)), 1)"
    ).first()

    # Include the id in the join key so that duplicate texts do not all share one key.
    join_key = temp_column_name("key")
    roots_col = temp_column_name("roots")
    keyed = documents.withColumn(
        join_key,
        F.unhex(F.md5(F.concat(utf8_bytes("doc_id"), F.lit(b":"), utf8_bytes("text")))),
    )
    roots_by_doc = (
        word_occurrences(
            keyed.select(F.col(join_key).alias("doc_id"), "text"), min_letters
        )
        .join(broadcast_if_small(variants, weighted_rows), "word")
        .groupBy(F.col("doc_id").alias(join_key))
        .agg(
            *exprs(f"map_from_entries(collect_set(struct(word, root))) AS {roots_col}")
        )
    )
    input_text = F.when(F.col(roots_col).isNotNull(), text_or_empty("text")).otherwise(
        ""
    )
    result_schema = "n_respelled struct<text: string, changes: long>"
    respelled = annotate(
        keyed.join(roots_by_doc, join_key, "left"),
        _respell_batch,
        result_schema,
        input_text,
        F.col(roots_col),
    )
    output_cols = {
        "text": F.expr("nvl(n_respelled.text, text)"),
        "n_respelled": F.expr("nvl(n_respelled.changes, 0)"),
    }
    return respelled.withColumns(output_cols).drop(join_key, roots_col)
