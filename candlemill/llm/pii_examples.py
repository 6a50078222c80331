"""Generate labelled examples by inserting synthetic PII and hard negatives into passages from an unlabelled corpus.

Hand-labelled PII is scarce, and storing it is itself a risk. All inserted values are randomly generated.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.frames import bounded_sample, text_or_empty
from candlemill.llm.pii_candidates import (
    KINDS,
    TextBuffer,
    iban_remainder,
    luhn_remainder,
)

DEFAULT_EXAMPLE_COUNT = 4_000
PASSAGE_CHARS = 400

_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
_VALUES_PER_EXAMPLE = 4

# Each template placeholder expands to a random character from its alphabet. W expands to a word, X to an IPv6 group.
_TEMPLATE_ALPHABETS = {
    "#": string.digits,
    "N": "123456789",
    "S": "12345",
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase,
}

# Values that can be identified as PII by format alone.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "W.W@W.com",
            "W##@W.W.org",
            "W @ W.net",
            "W [at] W [dot] com",
            "W.W(at)W.de",
            "W[at]W[dot]fr",
        ),
        *("W at W dot org", "W_W (at) W (dot) es", "W at W dot co dot uk"),
        *(
            "W AT W DOT com",
            "W [AT] W [DOT] org",
            "W{at}W{dot}net",
            "W[@]W[.]com",
            "W ( at ) W.de",
        ),
    ),
    "ip": (
        *("1##.N#.1##.N", "N#.2S#.N.1##", "N.N#.N#.N#", "1##.1##.1##.1##"),
        *(
            "2001:X:X:X:X:X:X:X",
            "2aHH:X::X:X",
            "fe80::X:X:X:X",
            "2001:X::N",
            "2###:X::X:X",
            "2###:X:X::X:X:X",
        ),
    ),
    "card": (
        *(
            "4###############",
            "5S##############",
            "6011############",
            "37#############",
        ),
        *("4### #### #### ####", "5S##-####-####-####", "4###.####.####.####"),
        *("34## ###### #####", "36##-######-####", "62## #### #### #### ###"),
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "1-8##-###-####",
            "+1 N## ### ####",
        ),
        *(
            "+44 N# #### ####",
            "+49 N## #######",
            "+34 N## ### ###",
            "+33 N ## ## ## ##",
            "+N##########",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N# #### ####",
            "0N##/#######",
            "0N# #######",
        ),
        *("(0N) #### ####", "(0N#) ### ####", "(0N###) ######"),
    ),
    "iban": (
        *(
            "DE00##################",
            "DE00 #### #### #### #### ##",
            "GB00 UUUU #### #### #### ##",
        ),
        *(
            "FR00 #### #### #### #### #### ###",
            "BE00 #### #### ####",
            "GB00UUUU##############",
        ),
    ),
    "ssn": ("S##-N#-N###",),
}
# Values that count as PII only after a matching cue word. Without one they are used as hard negatives.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N#########", "0N########", "N##-####", "N## ### ###", "N## ####"),
    "ssn": ("S########", "S## ## ####"),
}
# Hard negatives: dates, times, amounts, codes, hashes, measurements, tables and ordinary phrases.
_NEGATIVE_TEMPLATES = (
    *("20##-0N-1#", "1#.0N.19##", "0N/2#/20##", "19##-20##", "20##0N1#"),
    *("20##-1S-0N 1#:S#:S#", "0#:S#:S#", "1N########"),
    *(
        "N.###.###",
        "N# ### ###",
        "N.###.###.###",
        "N######.##",
        "N######",
        "N## - N###",
    ),
    *(
        "978-N-####-####-#",
        "978##########",
        "N-###-#####-#",
        "10.####/#######",
        "N####-####",
        "N###-##-###",
    ),
    *(
        "################",
        "#### #### #### ####",
        "###############",
        "#############",
        "############",
    ),
    *("UU-#######", "UU################", "UU## #### #### ####"),
    *("N.N#.N###.N##", "N.#.#.#.#.N#", "6##.N#.7##.N", "N#.#.N####.N###"),
    *(
        "H" * 24,
        "H" * 32,
        "H" * 40,
        "H" * 64,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "HH:HH:HH:HH:HH:HH",
    ),
    *("N#.######", "-N#.#####, N#.#####", "+N.#######"),
    *(
        "N# N# N# N# N# N#",
        "N## N## N## N##",
        "N N N N N N N N",
        "19## 19## 20## 20##",
        "N.## N.## N.## N.##",
    ),
    *("W at W dot W", "W::W", "W::bad", "W@N.#.#", "W @ N#.##"),
)
_CUES = {
    "email": ("email", "e-mail", "write to", "contact", "correo"),
    "ip": ("IP", "client", "host", "IP address", "IPv6"),
    "card": (
        "card",
        "card number",
        "Visa",
        "Kreditkarte",
        "carte",
        "tarjeta",
        "credit card no.",
    ),
    "phone": (
        "phone",
        "Tel.",
        "call",
        "call me at",
        "phone number is",
        "mobile",
        "fax",
        "Telefon",
        "portable",
    ),
    "iban": ("IBAN", "account", "Konto", "compte", "cuenta"),
    "ssn": ("SSN", "social security number", "my SSN is"),
    None: (
        "order",
        "invoice no.",
        "version",
        "ISBN",
        "serial number",
        "id",
        "total",
        "ref",
        "Rechnung",
        "pedido",
    ),
}
# Numbers that often follow a value without being part of it: a card's expiry, opening hours or a status code.
_SUFFIX_TEMPLATES = {
    "card": (" 0N/2#", " 1S/2# ###", " 0N/20##", " ###"),
    "phone": (" 24/7", " N-1N"),
    "ip": (" S0#",),
}
_CUE_SEPARATORS = (" ", " ", ": ", ": ", ":", "=", " #", ":\n")
_WRAPPERS = ("{}",) * 6 + (
    "{}.",
    "{},",
    "{};",
    "{}\n",
    "{}.\n",
    "({})",
    '"{}"',
    "<{}>",
    "{}**",
    "{}&",
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        if char == "X":
            return f"{rng.getrandbits(rng.choice((4, 8, 12, 16, 16))):x}"
        return rng.choice(_TEMPLATE_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]).encode() + b"0") % 10
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_segments(rng: random.Random) -> list[tuple[str | None, str]]:
    """Generate a random value and its context as ``(kind, text)`` segments, where non-PII segments have no kind."""
    draw = rng.random()
    if draw < 0.4:
        (kind,) = rng.choices(
            list(_UNAMBIGUOUS_TEMPLATES),
            [len(templates) + 3 for templates in _UNAMBIGUOUS_TEMPLATES.values()],
        )
        value = _with_check_digits(
            kind, _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
        )
        has_cue = rng.random() < 0.4
    elif draw < 0.6:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
        has_cue = True
        if rng.random() < 0.6:
            kind, has_cue = None, rng.random() < 0.4
    else:
        kind = None
        value = _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
        has_cue = rng.random() < 0.3
    cue = (
        rng.choice(_CUES[kind]) + rng.choice(_CUE_SEPARATORS)
        if has_cue
        else rng.choice(("",) * 7 + ("\n",))
    )
    prefix, suffix = rng.choice(_WRAPPERS).split("{}")
    if kind in _SUFFIX_TEMPLATES and rng.random() < 0.2:
        suffix = _fill_template(rng.choice(_SUFFIX_TEMPLATES[kind]), rng) + suffix
    return [(None, cue + prefix), (kind, value), (None, suffix + " ")]


def _build_example(
    passage: str, strict_spans: list[tuple[str, int, int]], rng: random.Random
) -> dict:
    """Insert synthetic values between a passage's words, and label the inserted PII and the existing strict matches."""
    word_boundaries = [
        match.end() for match in re.finditer(r"[^\W\d] (?=[^\W\d])", passage)
    ] or [0]
    text, spans, cursor = "", [], 0
    for boundary in [
        *sorted(rng.choices(word_boundaries, k=_VALUES_PER_EXAMPLE)),
        None,
    ]:
        chunk, shift = passage[cursor:boundary], len(text) - cursor
        spans += [
            (kind, start + shift, end + shift)
            for kind, start, end in strict_spans
            if 0 <= start - cursor < len(chunk)
        ]
        text, cursor = text + chunk, boundary
        # Sometimes insert two adjacent values, so the model learns where one ends and the next begins.
        for _ in range(0 if boundary is None else rng.choice((1, 1, 1, 1, 2))):
            for kind, segment in _generate_segments(rng):
                if kind is not None:
                    spans.append((kind, len(text), len(text) + len(segment)))
                text += segment
    return {"text": text, "spans": spans}


def _scrub_candidates(passages: pa.Array) -> pa.Array:
    buffer = TextBuffer(passages)
    chars = list(map(list, passages.to_pylist()))
    for row, start, end in zip(*buffer.in_texts(buffer.suspects())):
        chars[row][start:end] = [""] * (end - start)
    return pa.array(map("".join, chars), pa.string())


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate about ``num_examples`` rows of ``text`` and labelled PII ``spans`` for ``fit_pii``.

    Each row is built from up to ``PASSAGE_CHARS`` characters of a document sampled by hash. Passages are reused if the
    corpus is small, and blank if it is empty. In the original text only strict pattern matches are labelled, so numbers
    that are common in the corpus become negative examples. Any other likely PII is removed: left unlabelled, it would
    train the model to miss the PII that is most common in the corpus.
    """
    num_documents = documents.count()
    arrow_schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def inject_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = _scrub_candidates(batch["passage"])
            buffer = TextBuffer(passages)
            spans_by_row = [[] for _ in range(len(batch))]
            strict_spans = buffer.certain()
            for kind, row, start, end in zip(
                strict_spans[:, 0], *buffer.in_texts(strict_spans)
            ):
                spans_by_row[row].append((KINDS[kind].name, start, end))
            inputs = zip(
                passages.to_pylist(),
                spans_by_row,
                map(random.Random, batch["seed"].to_pylist()),
            )
            yield pa.RecordBatch.from_pylist(
                [_build_example(*args) for args in inputs], arrow_schema
            )

    texts_df = documents.select(
        F.xxhash64("doc_id", "text").alias("key"), text_or_empty("text").alias("text")
    )
    offset_expr = f"int(pmod(key, greatest(length(text) - {PASSAGE_CHARS}, 1)))"
    passages_df = texts_df.selectExpr(
        "key", f"substr(text, {offset_expr} + 1, {PASSAGE_CHARS}) AS passage"
    )
    sampled_df = bounded_sample(passages_df, F.col("key"), num_examples, num_documents)
    if not num_documents:
        sampled_df = documents.sparkSession.sql("SELECT 0L AS lot, '' AS passage")
    replicated_df = sampled_df.selectExpr(
        "*",
        f"explode(sequence(1, {math.ceil(num_examples / max(num_documents, 1))})) AS use",
    )
    return (
        replicated_df.selectExpr("passage", "xxhash64(lot, use) AS seed")
        .repartition("seed")
        .mapInArrow(inject_values, _EXAMPLE_SCHEMA)
    )
