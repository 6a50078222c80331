"""Tests for encoding, sequence packing and token attribution, using direct tokenizer output as the reference."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from candlemill.llm import queries
from candlemill.llm.encoding import Encoder
from candlemill.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_minimum_slack,
    pack_pieces,
)
from candlemill.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
    add_sections,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)


def encode_with_eos(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and fit ``capacity``, then return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_and_spans_match_full_text_tokenization(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *" " * 30,
        "a",
        "the",
        "'s",
        "'",
        "é",
        "à",
        "語",
        "😀",
        "7",
        ".",
        "᠎",
        "<|endoftext|>",
    ]
    fragments += [*"\n" * 9, *",.;:!?×÷Ñ" * 2, *["word", "É"] * 5]
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path)
    tokenizer.post_processor = None
    for _ in range(3):
        texts = [text or "" for text in EDGE_CASE_TEXTS] + [
            "".join(rng.choices(fragments, k=30)) for _ in range(1_500)
        ]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, offsets = encoder.ids(pa.array(["skipped", *texts])[1:])
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            row.ids for row in expected
        ]
        starts, ends, _ = encoder.spans(pa.array(texts))
        assert list(zip(starts, ends)) == [
            span for row in expected for span in row.offsets
        ]


def test_pack_minimum_slack_fills_each_sequence_optimally_from_remaining_pieces():
    rng = random.Random(2)
    for _ in range(200):
        remaining = Counter(rng.choices(range(1, 31), k=rng.randint(0, 11)))
        for lengths in list(pack_minimum_slack(remaining, 30)):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert lengths[0] == longest and sum(lengths) == max(
                total for total in sums if total <= 30
            )
            assert Counter(lengths) <= remaining
            remaining -= Counter(lengths)
        assert not remaining


def test_packed_sequences_query_packs_each_token_once_with_little_padding(
    spark, corpus_dir, corpus_rows, tokenizer
):
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    expected = []
    for doc_id, text in corpus_rows:
        ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        chunks = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(check_sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 20_000))]
    pieces_df = tokenize_and_split(
        with_extra_columns(make_documents_df(spark, rows), "ids", "start", "length"),
        capacity=64,
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "offset", "pool"), capacity=64, pool_pieces=200
    )
    assert sum(check_sequence_lengths(packed_df.collect(), 64)) == sum(
        len(encode_with_eos(tokenizer, text)) for _, text in rows
    )

    actual = Counter()
    for sequence in assemble_sequences(packed_df, capacity=64, pad_id=50_256).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.tokens :] == [50_256] * (64 - sequence.tokens) * (
            sequence.tokens.bit_count() > 1
        )
        for piece in sequence.pieces:
            piece_tokens = ids[piece.offset : piece.offset + piece.length]
            actual.update(
                (piece.doc_id, pos, token)
                for pos, token in enumerate(piece_tokens, piece.start)
            )
    assert actual == Counter(
        (doc_id, *item)
        for doc_id, text in rows
        for item in enumerate(encode_with_eos(tokenizer, text))
    )


def test_identical_pieces_do_not_skew_pools(spark):
    pieces_df = spark.range(1_000).selectExpr(
        "bigint(NULL) AS doc_id", "0L AS start", "1L AS length"
    )
    lengths = check_sequence_lengths(
        pack_pieces(pieces_df, pool_pieces=100).collect(), 2048
    )
    assert len(lengths) == 10 and sum(lengths) == 1_000 and max(lengths) < 150


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0L AS start", "1 + id % 90 AS length"
    )
    first, second = (
        Counter(
            pack_pieces(
                pieces_df.repartition(num_partitions), pool_pieces=200
            ).collect()
        )
        for num_partitions in (3, 5)
    )
    assert first == second and first.total() == 3_000


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    packed_df = spark.range(1_023, 1_026).selectExpr(
        "id AS sequence_id", "0 AS offset", "id AS doc_id", "0 AS start"
    )
    sequences_df = assemble_sequences(
        packed_df.selectExpr(
            "*", "doc_id AS length", "binary(space(4 * int(doc_id))) AS ids"
        )
    )
    assert {row.tokens: len(row.ids) // 4 for row in sequences_df.collect()} == {
        1_023: 2_048,
        1_024: 1_024,
        1_025: 2_048,
    }


def test_encoder_matches_tokenizer_with_incomplete_byte_vocabulary(tmp_path):
    # The vocabulary is synthetic.
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "Ġ": 2, "ab": 3}, [("a", "b")]))
    texts = ["ab é語 ba zab", "z"]
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))
    encoder = Encoder(str(tmp_path / "small.json"))
    expected = tokenizer.encode(texts[0])
    assert encoder.ids(pa.array(texts))[0].tolist() == expected.ids
    assert list(zip(*encoder.spans(pa.array(texts))[:2])) == expected.offsets


def brute_force_attribution(tokenizer, text, sections, rule):
    text, prev_end, section_counts = text or "", 0, []
    valid_sections = [
        section for section in sections or [] if section and None not in section[1:]
    ]
    clipped = [
        (name, *(min(max(bound, 0), len(text)) for bound in bounds))
        for name, *bounds in valid_sections
    ]
    for name, start, end in sorted(clipped, key=lambda section: section[1]):
        section_counts.append(
            [name, max(start, prev_end), prev_end := max(start, end, prev_end), 0, 0]
        )
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    unassigned = 0
    for start, end in spans:
        overlaps = [
            (overlap, entry)
            for entry in section_counts
            if (overlap := min(end, entry[2]) - max(start, entry[1])) > 0
        ]
        unassigned += not overlaps
        if overlaps:
            largest = max(overlaps, key=lambda item: item[0])
            overlap, entry = {
                "first": overlaps[0],
                "last": overlaps[-1],
                "largest_overlap": largest,
            }[rule]
            entry[3:] = entry[3] + 1, entry[4] + (overlap < end - start)
    return len(spans), unassigned, [tuple(entry) for entry in section_counts]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_brute_force(spark, tokenizer, rule):
    rng, rows = random.Random(rule), []
    for doc_id, text in [*EDGE_CASE_ROWS * 3, (1, generate_text("long", 30_000))]:
        starts = [
            rng.randint(-3, len(text or "") + 3) for _ in range(rng.randint(0, 12))
        ]
        sections = [
            (f"s{start}", start, start + rng.choice([-2, 0, 1, 2, 3, 40]))
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                text,
                rng.choice(
                    [sections, [*sections, None, (None, 0, 1), ("open", 0, None)], None]
                ),
            )
        )
    schema = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"
    documents_df = spark.createDataFrame(rows, schema)
    results = attribute_tokens(
        with_extra_columns(documents_df, "n_tokens", "tokens"), rule=rule
    ).collect()
    assert [
        (row.n_tokens, row.unassigned_tokens, row.section_tokens) for row in results
    ] == [
        brute_force_attribution(tokenizer, text, sections, rule)
        for _, text, sections in rows
    ]
    assert {row.tokens for row in results} == {"extra"}


def test_builds_sections_from_fields_and_text_structure(spark):
    # The token ' world' spans the separator and the second field.
    fields_df = spark.createDataFrame(
        [("Hello", "world", None)], "title string, body string, note string"
    )
    row = attribute_tokens(
        concat_fields(fields_df, ["title", "body", "note"], " ")
    ).first()
    assert row.section_tokens == [
        ("title", 0, 5, 1, 0),
        ("body", 6, 11, 1, 1),
        ("note", 12, 12, 0, 0),
    ]
    assert (row.n_tokens, row.unassigned_tokens) == (3, 1)
    document = add_sections(
        make_documents_df(spark, [(1, "Hi 😀. Go on.\nMore\nEnd")])
    ).first()
    assert document.sections == [("lead", 0, 6), ("body", 6, 18), ("last_line", 18, 21)]


def test_section_token_counts_sum_to_document_totals(
    spark, corpus_dir, corpus_rows, tokenizer
):
    totals = (
        queries.section_tokens(spark, corpus_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("tokens")
        .collect()
    )
    assert sorted(totals) == sorted(
        (doc_id, *[len(encode_with_eos(tokenizer, text)) - 1] * 2)
        for doc_id, text in corpus_rows
    )


def test_empty_input(spark):
    assert queries.packing_plan(make_documents_df(spark, [])).collect() == []
    assert attribute_tokens(add_sections(make_documents_df(spark, []))).collect() == []
