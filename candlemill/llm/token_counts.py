"""Count tokens by field or section, as a model will see them.

Encoding sections separately gives counts that do not sum to the full text's count, because tokens can cross section
boundaries. Instead, each text is encoded once and the tokens' character spans are interval-joined with its sections.
A token that crosses a boundary is assigned to exactly one section by an attribution rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.encoding import Encoder
from candlemill.llm.frames import annotate, text_or_empty
from candlemill.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

# Rules for assigning a token that overlaps several sections. Ties on overlap go to the first section.
ATTRIBUTION_RULES = ("largest_overlap", "first", "last")

_TOKEN_COUNTS_SCHEMA = """n_tokens long, unassigned_tokens long,
    section_tokens array<struct<name: string, start: long, end: long, tokens: long, crossing_tokens: long>>"""


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return F.struct(
        F.lit(name).alias("name"),
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate columns into ``text`` (nulls as empty) and list their spans, minus separators, in ``sections``."""
    sections, start = [], F.lit(0)
    for name in fields:
        end = start + F.length(text_or_empty(name))
        sections.append(_section_struct(name, start, end))
        start = end + len(separator)
    return df.withColumns(
        {
            "text": F.concat_ws(separator, *map(text_or_empty, fields)),
            "sections": F.array(*sections),
        }
    )


def add_sections(documents: DataFrame) -> DataFrame:
    """Add ``sections``: the first sentence with trailing whitespace, the body, and the remainder of the last line.

    Boilerplate is concentrated in headings and footers, so this shows how many tokens it accounts for.
    """
    text = text_or_empty("text")
    lead_end = F.length(F.regexp_extract(text, r"(?s)\A.*?(?:[.!?]\s+|\n\s*|\z)", 0))
    last_line_start = F.greatest(
        lead_end, F.length(text) - F.length(F.substring_index(text, "\n", -1))
    )
    boundaries = [F.lit(0), lead_end, last_line_start, F.length(text)]
    return documents.withColumn(
        "sections",
        F.array(
            *map(
                _section_struct,
                ("lead", "body", "last_line"),
                boundaries,
                boundaries[1:],
            )
        ),
    )


def _attribute_batch_tokens(
    encoder: Encoder, rule: str, texts: pa.Array, sections: pa.Array
) -> dict[str, object]:
    # Convert spans to batch-wide offsets so that tokens and sections are both sorted across all texts.
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    shifts = text_offsets[offsets_to_segment_ids(token_offsets)]
    token_starts = token_starts + shifts
    token_ends = token_ends + shifts

    rows = pc.list_parent_indices(sections).to_numpy()
    flat_sections = sections.flatten()
    starts, ends = (
        text_offsets[rows]
        + np.clip(
            flat_sections.field(field_name).to_numpy(), 0, np.diff(text_offsets)[rows]
        )
        for field_name in ("start", "end")
    )
    order = np.lexsort((starts, rows))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])

    # Interval join: each section overlaps a contiguous range of tokens and fully contains an inner subrange.
    first = np.searchsorted(token_ends, starts, "right")
    last = np.where(starts < ends, np.searchsorted(token_starts, ends), first)
    inner_first = np.clip(np.searchsorted(token_starts, starts), first, last)
    inner_last = np.clip(np.searchsorted(token_ends, ends, "right"), inner_first, last)
    boundary_counts = np.concatenate([inner_first - first, last - inner_last])
    boundary_tokens = ranges(np.concatenate([first, inner_last]), boundary_counts)
    section_ids = np.repeat(np.tile(np.arange(len(rows)), 2), boundary_counts)

    overlaps = np.minimum(token_ends[boundary_tokens], ends[section_ids]) - np.maximum(
        token_starts[boundary_tokens], starts[section_ids]
    )
    priority_order = np.lexsort(
        (
            section_ids,
            {"largest_overlap": -overlaps, "first": section_ids, "last": -section_ids}[
                rule
            ],
            boundary_tokens,
        )
    )
    assigned_sections = section_ids[priority_order][
        np.unique(boundary_tokens[priority_order], return_index=True)[1]
    ]
    crossing_counts = np.bincount(assigned_sections, minlength=len(rows))
    counts = inner_last - inner_first + crossing_counts

    section_stats = pa.StructArray.from_arrays(
        [
            flat_sections.field("name").take(order),
            starts - text_offsets[rows],
            ends - text_offsets[rows],
            counts,
            crossing_counts,
        ],
        ["name", "start", "end", "tokens", "crossing_tokens"],
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "unassigned_tokens": np.diff(token_offsets)
        - np.bincount(rows, counts, len(texts)).astype(np.int64),
        "section_tokens": to_list_array(section_stats, rows, len(texts)),
    }


def attribute_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    rule: str = ATTRIBUTION_RULES[0],
) -> DataFrame:
    """Attribute the tokens of ``text`` to ``sections``, an array of ``name``, ``start`` and ``end`` in code points.

    Adds ``n_tokens``, ``section_tokens`` (the sections sorted by start, with their ``tokens`` and how many of those
    are ``crossing_tokens``) and ``unassigned_tokens`` (tokens that overlap no section). The section and unassigned
    counts sum to ``n_tokens``. Existing columns with these names are overwritten; all others are preserved.

    Sections are clipped to the text, and an overlap between two sections belongs to the one that starts first.
    Sections with a null start or end are dropped. Null arrays and null text are treated as empty. Each row is
    processed independently, regardless of its ID or text length, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}.")
    sections = F.expr(
        "filter(coalesce(sections, array()), part -> part.start IS NOT NULL AND part.end IS NOT NULL)"
    )
    return annotate(
        documents,
        partial(_attribute_batch_tokens, Encoder(tokenizer_path), rule),
        _TOKEN_COUNTS_SCHEMA,
        text_or_empty("text"),
        sections,
    )
