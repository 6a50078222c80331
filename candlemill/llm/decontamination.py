"""Detect passages from evaluation benchmarks that have leaked into a corpus.

The benchmark is compiled into Wu-Manber tables that are shipped to the executors, so the corpus is scanned once
without a shuffle. A benchmark too large for that is split into size-bounded blocks, with one pass per block.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.llm.frames import (
    SPANS,
    annotate,
    utf8_bytes,
    text_or_empty,
    temp_column_name,
)
from candlemill.llm.texts import (
    TokenizedBatch,
    to_binary_array,
    to_list_array,
    to_span_array,
    flatten_texts,
    merge_spans,
    offsets_to_segment_ids,
    ranges,
)
from candlemill.llm.wu_manber import PatternSet

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many words matches the benchmark.
WORDS_PER_HIT = 20
# Benchmark text per block. The compiled tables take about five times as many bytes.
BLOCK_BYTES = 16 * 2**20

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())


def _words(texts: pa.Array) -> TokenizedBatch:
    data, offsets = flatten_texts(texts)
    return TokenizedBatch.split(
        to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets),
        SEPARATORS,
    )


class _BenchmarkBlock:
    """A compiled block of benchmark items, with tables per n-gram length so short items don't slow down the rest."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self._names = items["item_id"].combine_chunks().cast(pa.string())
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        item_indices = offsets_to_segment_ids(words.bounds)
        ngram_sizes = np.minimum(np.diff(words.bounds), window)[item_indices]
        ngram_sizes[words.remaining() < ngram_sizes] = 0
        self._searches = []
        for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
            starts = np.flatnonzero(ngram_sizes == size)
            patterns = PatternSet(word_ids, starts, size)
            postings = np.unique(
                patterns.numbers.astype(np.int64) << 32 | item_indices[starts]
            )
            self._searches.append((patterns, postings))

    def search(
        self, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> dict[str, object]:
        """Match ``texts`` against this block and merge the hits with those from previous blocks."""
        words = _words(texts)
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        span_fields = (field.to_numpy() for field in previous_spans.flatten().flatten())
        spans = [(pc.list_parent_indices(previous_spans).to_numpy(), *span_fields)]
        item_rows = [pc.list_parent_indices(previous_item_ids).to_numpy()]
        item_ids = [previous_item_ids.flatten().cast(pa.string())]
        for patterns, postings in self._searches:
            starts, pattern_ids = patterns.search(word_ids)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = starts + patterns.size <= words.bounds[rows + 1]
            rows, starts, pattern_ids = (
                rows[within_text],
                (starts - words.bounds[rows])[within_text],
                pattern_ids[within_text],
            )
            spans.append((rows, starts, starts + patterns.size))

            rows, pattern_ids = np.divmod(np.unique(rows << 32 | pattern_ids), 2**32)
            posting_starts = np.searchsorted(postings, pattern_ids << 32)
            posting_counts = (
                np.searchsorted(postings, pattern_ids + 1 << 32) - posting_starts
            )
            row_item_pairs = np.unique(
                np.repeat(rows, posting_counts) << 32
                | postings[ranges(posting_starts, posting_counts)] % 2**32
            )
            item_rows.append(row_item_pairs >> 32)
            item_ids.append(self._names.take(row_item_pairs % 2**32))

        rows, starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))
        item_rows = np.concatenate(item_rows)
        order = np.argsort(item_rows)
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            "hit_spans": to_span_array(starts, ends, rows, len(texts)),
            "item_ids": to_list_array(
                pa.concat_arrays(item_ids).take(order), item_rows[order], len(texts)
            ),
        }


def _blocks(benchmark: DataFrame, limit: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``limit`` bytes, excluding each block's largest item."""
    items_df = benchmark.select(
        text_or_empty("item_id").alias("item_id"), utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes, num_blocks = F.length("text") + F.octet_length("item_id") + 8, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        largest_block_bytes = (
            items_df.groupBy(block_id)
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        if (largest_block_bytes or 0) <= limit:
            return [items_df.filter(block_id == i) for i in range(num_blocks)]
        num_blocks = math.ceil(num_blocks * largest_block_bytes / limit)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of ``text`` in any ``window``-word n-gram shared with a benchmark item (``item_id``, ``text``).

    Items shorter than ``window`` must match in full. Matching ignores ASCII case, and ASCII punctuation separates
    words. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word offsets, end exclusive), ``item_ids`` (distinct, sorted as
    strings) and ``contaminated``. Existing columns with these names are replaced and other columns are preserved.

    Null text is treated as empty in both tables. A null item id is treated as the empty string, and items that share
    an id count as one. Each document is evaluated independently and in full, regardless of its id or length. An empty
    benchmark matches nothing, and empty ``documents`` produce empty output.
    """
    schema = f"n_words long, n_hit long, hit_spans {SPANS}, item_ids array<string>"
    join_key = temp_column_name("key")
    spans_column = temp_column_name("spans")
    items_column = temp_column_name("items")
    keyed_df = documents.withColumn(
        join_key,
        F.sha2(F.concat(utf8_bytes("doc_id"), F.lit(b":"), utf8_bytes("text")), 256),
    )

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        previous_hits = (
            F.coalesce(name, F.array()) for name in (spans_column, items_column)
        )
        return annotate(
            df,
            partial(_BenchmarkBlock.search, _BenchmarkBlock(block.toArrow(), window)),
            schema,
            utf8_bytes("text"),
            *previous_hits,
        )

    *earlier_blocks, last_block = _blocks(benchmark, block_bytes)
    df = keyed_df.withColumns(
        {
            spans_column: F.lit(None).cast(SPANS),
            items_column: F.lit(None).cast("array<string>"),
        }
    )
    for block in earlier_blocks:
        hits_df = (
            search_block(df, block)
            .filter("n_hit > 0")
            .select(join_key, "hit_spans", "item_ids")
            .toDF(join_key, spans_column, items_column)
        )
        df = keyed_df.join(
            materialize(hits_df.dropDuplicates([join_key])), join_key, "left"
        )
    result_columns = {
        "item_ids": F.sort_array(F.array_distinct("item_ids")),
        "contaminated": F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words"),
    }
    return (
        search_block(df.drop(join_key), last_block)
        .drop(spans_column, items_column)
        .withColumns(result_columns)
    )
