"""Generate candidate PII spans for a batch of texts and extract their features.

Strict patterns match the unambiguous cases. Candidate generators produce many more spans, which may overlap: for
example every sequence of adjacent digit groups, since one run of digits may hold an address, a card number and a page
number side by side. Running time is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.boosting import LEVELS
from candlemill.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    build_byte_mask,
    flatten_texts,
    ranges,
)


class PiiKind(NamedTuple):
    """A kind of PII, with regexes for its usual format (``layout``) and the keywords that precede it (``cues``)."""

    name: str
    layout: str
    cues: str


_OCTET = "(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEXTETS = "[0-9a-f]{1,4}(:[0-9a-f]{1,4})"

# Spans are reported in this order. Cue words cover English, German, French and Spanish.
KINDS = (
    PiiKind(
        "email",
        r".*[^a-z](com|org|net|edu|gov|info|io|eu|uk|de|fr|es)",
        "e-?mail|mail|write|contact|kontakt|correo",
    ),
    PiiKind(
        "ip",
        rf"{_OCTET}(\.{_OCTET}){{3}}|{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}}",
        "ip(v[46])?|host|client|server|addr(ess)?|adresse",
    ),
    PiiKind(
        "card",
        "[3-6][0-9]{3}([0-9]*|([ .-][0-9]{4}){3}([ .-][0-9]{1,3})?|[ .-][0-9]{6}[ .-][0-9]{4,5})",
        "card|visa|mastercard|amex|(kredit)?karte|carte|tarjeta",
    ),
    PiiKind(
        "phone",
        r"(\+?1[ .-]?)?(\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]([ .][0-9]{2}){4}"
        r"|((\+[0-9]{2,3}[ -]|0)[0-9]{2,4}[ /-]|\(0[0-9]{1,4}\) ?)[0-9]{3,4}[ -]?[0-9]{3,4}",
        "(tele)?phone|tel|call|mobile?|cell|fax|telefono?|handy|portable",
    ),
    PiiKind(
        "iban",
        "[a-z]{2}[0-9]{2}([a-z0-9]*|( [a-z0-9]{4})*( [a-z0-9]{1,3})?)",
        "iban|account|konto|compte|cuenta",
    ),
    PiiKind("ssn", "[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}", "ssn|social security"),
)
EMAIL, IP, CARD, PHONE, IBAN, SSN = range(len(KINDS))
# Cue words indicating that the following number is not PII.
NON_PII_CUES = (
    "version|release|build|order|invoice|ticket|serial|item|sku|isbn|ean|doi|ref|id|total|price|pages?|section|"
    "bestellung|rechnung|commande|facture|pedido|factura"
)
NUM_FEATURES = 27

# Window sizes in bytes: the context on each side of a candidate, and its prefix used for byte class counts.
_CONTEXT = 32
_WIDTH = 48
_MAX_GROUPS = 7
_MAX_DIGITS = 19
_BYTES_PER_BATCH = 2**18
_CANDIDATES_PER_BATCH = 2**15

_DIGITS = string.digits.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_LOCAL_PART = (string.ascii_letters + string.digits + "._%+-").encode()
_IS_SEPARATOR = build_byte_mask(b" .-/()")
# Each digit's contribution to the Luhn sum at even and odd offsets from the end.
_LUHN_TERMS = np.array(
    [[0, 1, 2, 3, 4, 5, 6, 7, 8, 9], [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]], np.uint8
)

# For speed, each pattern starts with a byte that is rare in prose, and none backtracks into a failed run.
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_LONG_NUMBER = re.compile(rb"[0-9](?:[ -]?[0-9]){15,}+")
_INTERNATIONAL_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN_LABEL = rb"[A-Za-z0-9-]{1,63}+"
_OBFUSCATED_DOMAIN = (
    _DOMAIN_LABEL
    + rb"(?:(?i:\.| dot | ?[\[({] ?(?:dot|\.) ?[\])}] ?)"
    + _DOMAIN_LABEL
    + rb"){1,4}+"
)
_AT_SIGNS = (
    re.compile(rb"@ ?" + _OBFUSCATED_DOMAIN),
    *(
        re.compile(bracket + rb" ?(?i:at|@) ?[\])}] ?" + _OBFUSCATED_DOMAIN)
        for bracket in (rb"\[", rb"\(", rb"\{")
    ),
    *(
        re.compile(
            word + _DOMAIN_LABEL + rb"(?: (?i:dot) " + _DOMAIN_LABEL + rb"){1,4}+"
        )
        for word in (b" at ", b" AT ")
    ),
)
_IPV6_TAIL = re.compile(rb"(?::[0-9A-Fa-f]{0,4}+){1,7}:[0-9A-Fa-f]{1,4}")
_IBAN_TAIL = re.compile(rb"[0-9](?<=[A-Z]{2}[0-9])[0-9](?=((?: ?[A-Z0-9]){11,30}))")

# Byte classes, ordered from those that delimit a candidate to those that continue it.
_BYTE_CLASSES = (
    b" ",
    b",;!?\"'<>[]{}*|",
    b"(",
    b")",
    b":=#",
    b"+",
    b".",
    b"-",
    b"/",
    b"$%&@_",
    _LETTERS,
    _DIGITS,
)
# Maps each byte to its 1-based class index. Padding, newlines and other control bytes map to 0.
_BYTE_TO_CLASS = sum(
    build_byte_mask(members) * np.uint8(class_id)
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)


def luhn_remainder(digits: bytes) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            int(_LUHN_TERMS[position % 2, digit - ord("0")])
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _as_spans(spans: Iterable[tuple[int, int, int]]) -> np.ndarray:
    return np.fromiter(spans, np.dtype((np.int64, 3)))


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


class TextBuffer:
    """A batch of concatenated texts, zero-padded so that no span or context window crosses into another text.

    Spans are rows of three integers: the index into ``KINDS``, and the start and end byte offsets in the buffer.
    """

    def __init__(self, texts: pa.Array):
        padding = bytes(_WIDTH)
        self._data, offsets = flatten_texts(
            pc.binary_join_element_wise(padding, texts.cast(pa.binary()), padding, b"")
        )
        self._bytes = self._data.tobytes()
        self._origins = offsets[:-1] + _WIDTH

    def __len__(self) -> int:
        return len(self._bytes)

    def in_texts(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index and its start and end code point offsets within that text."""
        rows = np.searchsorted(self._origins, spans[:, 1], "right") - 1
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = np.column_stack([self._origins[rows], spans[:, 1:]])
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
        ).T
        return rows, starts - text_starts, ends - text_starts

    def certain(self) -> np.ndarray:
        """Return the leftmost non-overlapping matches of each strict pattern that also pass its validation."""
        return _as_spans(self._strict_matches())

    def _strict_matches(self) -> Iterator[tuple[int, int, int]]:
        text, min_start = self._bytes, 0
        for match in _DOMAIN.finditer(text):
            start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
            min_start = match.end() if start < match.start() else match.start()
            if start < match.start():
                yield EMAIL, start, match.end()
        for match in _DOTTED_QUAD.finditer(text):
            if all(
                int(b"0" + octet.lstrip(b"0")[:4]) <= 255
                for octet in match[0].split(b".")
            ):
                yield IP, *match.span()
        for match in _LONG_NUMBER.finditer(text):
            if len(
                digits := match[0].translate(None, b" -")
            ) <= _MAX_DIGITS and not luhn_remainder(digits):
                yield CARD, *match.span()
        for match in _INTERNATIONAL_PHONE.finditer(text):
            if 8 <= len(match[0].translate(None, b"+ ().-")) <= 15:
                yield PHONE, *match.span()

    def candidates(self) -> Iterator[np.ndarray]:
        """Yield all candidate spans in batches of bounded size."""
        regex_candidates = self._worded()
        while (
            len(spans := _as_spans(islice(regex_candidates, _CANDIDATES_PER_BATCH)))
            == _CANDIDATES_PER_BATCH
        ):
            yield spans
        for start in range(0, len(self), _BYTES_PER_BATCH):
            spans = np.concatenate(
                [spans, *self._numbers(start, start + _BYTES_PER_BATCH)]
            )
            while len(spans) > _CANDIDATES_PER_BATCH:
                yield spans[:_CANDIDATES_PER_BATCH]
                spans = spans[_CANDIDATES_PER_BATCH:]
        if len(spans):
            yield spans

    def suspects(self) -> np.ndarray:
        """Return candidates that overlap no strict match and have either a valid format and checksum or a cue word."""
        strict_spans = self.certain()
        is_covered = np.zeros(len(self), np.int64)
        is_covered[
            ranges(strict_spans[:, 1], strict_spans[:, 2] - strict_spans[:, 1])
        ] = 1
        covered_prefix_sums = sizes_to_offsets(is_covered)
        results = [strict_spans[:0]]
        for spans in self.candidates():
            kinds, starts, ends = spans.T
            *_, matches_layout, has_valid_checksum, _ = self._format(
                kinds, starts, ends
            )
            *_, has_cue, _ = self._context(kinds, starts, ends)
            is_likely_pii = (
                matches_layout & (has_valid_checksum | ~np.isin(kinds, (CARD, IBAN)))
                | has_cue
            )
            results.append(
                spans[
                    is_likely_pii
                    & (covered_prefix_sums[starts] == covered_prefix_sums[ends])
                ]
            )
        return np.concatenate(results)

    def _worded(self) -> Iterator[tuple[int, int, int]]:
        """Yield candidates for email addresses (including obfuscated ones), IPv6 addresses and IBANs."""
        text = self._bytes
        for match in (
            match for pattern in _AT_SIGNS for match in pattern.finditer(text)
        ):
            min_start = max(match.start() - 65, 0)
            prefix = text[min_start : match.start()].removesuffix(b" ")
            if len(stripped := prefix.rstrip(_LOCAL_PART)) < len(prefix):
                yield EMAIL, min_start + len(stripped), match.end()
        for match in _IPV6_TAIL.finditer(text):
            min_start = match.start() - 4
            yield IP, min_start + len(
                text[min_start : match.start()].rstrip(string.hexdigits.encode())
            ), match.end()
        for match in _IBAN_TAIL.finditer(text):
            ends = [
                offset
                for offset in range(match.end() + 11, match.end(1))
                if text[offset] == ord(" ")
            ]
            yield from ((IBAN, match.start() - 2, end) for end in [*ends, match.end(1)])

    def _numbers(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield every sequence of digit groups that begins in ``[start, end)`` and whose digit count fits a PII kind."""
        data, scan_start = self._data, max(start - 1, 0)
        is_digit = data[scan_start : end + 2 * _WIDTH] - ord("0") < 10
        group_starts, group_ends = (
            (
                np.flatnonzero(np.diff(is_digit, prepend=False, append=False))
                + scan_start
            )
            .reshape(-1, 2)
            .T
        )
        gaps = np.append(group_starts[1:] - group_ends[:-1], _WIDTH)[
            : len(group_starts)
        ]
        digit_offsets = sizes_to_offsets(group_ends - group_starts)
        can_extend = gaps <= 3
        for offset in range(3):
            can_extend &= (gaps <= offset) | _IS_SEPARATOR[data[group_ends + offset]]

        first_groups = np.flatnonzero((group_starts >= start) & (group_starts < end))
        for num_groups in range(1, _MAX_GROUPS + 1):
            last_groups = first_groups + num_groups - 1
            starts = group_starts[first_groups]
            ends = group_ends[last_groups]
            num_digits = digit_offsets[last_groups + 1] - digit_offsets[first_groups]
            prev_byte = data[starts - 1]
            first_separator = data[group_ends[first_groups]]
            has_phone_prefix = (prev_byte == ord("+")) | (prev_byte == ord("(")) & (
                first_separator == ord(")")
            ) & (num_groups > 1)
            candidate_rules = (
                (
                    IP,
                    starts,
                    (num_groups == 4)
                    & (num_digits <= 12)
                    & (first_separator == ord(".")),
                ),
                (
                    CARD,
                    starts,
                    (num_groups <= 5)
                    & (num_digits >= 13)
                    & (num_digits <= _MAX_DIGITS),
                ),
                (
                    PHONE,
                    starts - has_phone_prefix,
                    (num_digits >= 7) & (num_digits <= 15),
                ),
                (SSN, starts, (num_groups in (1, 3)) & (num_digits == 9)),
            )
            for kind, span_starts, mask in candidate_rules:
                yield np.column_stack([np.full(len(starts), kind), span_starts, ends])[
                    mask
                ]
            first_groups = first_groups[
                can_extend[last_groups] & (num_digits < _MAX_DIGITS)
            ]

    def features(self, spans: np.ndarray) -> np.ndarray:
        """Return ``NUM_FEATURES`` uint8 features per span, encoding its kind, format and context."""
        columns = [spans[:, 0], *self._format(*spans.T), *self._context(*spans.T)]
        return np.minimum(np.column_stack(columns), LEVELS - 1).astype(np.uint8)

    def _format(
        self, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        sizes = ends - starts
        positions = np.arange(_WIDTH)
        span_bytes = sliding_window_view(self._data, _WIDTH)[starts] * (
            positions < sizes[:, None]
        )
        classes = _BYTE_TO_CLASS[span_bytes]
        values = to_binary_array(
            self._data[ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        is_digit = classes == _BYTE_TO_CLASS[ord("0")]
        class_counts = [
            np.count_nonzero(classes == _BYTE_TO_CLASS[byte], axis=1)
            for byte in b"0a .-/:+()"
        ]
        first_group_size = is_digit.argmin(axis=1)
        last_group_size = (
            sliding_window_view(self._data, _CONTEXT)[ends - _CONTEXT, ::-1] - ord("0")
            < 10
        ).argmin(axis=1)

        matches_layout = np.zeros(len(kinds), bool)
        for kind_id, kind in enumerate(KINDS):
            matches_layout[kinds == kind_id] = _matches_regex(
                values.filter(kinds == kind_id), f"^({kind.layout})$"
            )
        has_valid_checksum = np.zeros(len(kinds), bool)
        is_card = kinds == CARD
        is_iban = kinds == IBAN
        parity = (class_counts[0][is_card, None] - is_digit[is_card].cumsum(axis=1)) % 2
        has_valid_checksum[is_card] = (
            _LUHN_TERMS[
                parity, (span_bytes[is_card] - ord("0")) * is_digit[is_card]
            ].sum(axis=1)
            % 10
            == 0
        )
        has_valid_checksum[is_iban] = [
            iban_remainder(value.decode()) == 1
            for value in values.filter(is_iban).to_pylist()
        ]
        has_year = _matches_regex(values, r"\b(19|20)[0-9]{2}\b")
        return [
            sizes,
            *class_counts,
            first_group_size,
            last_group_size,
            matches_layout,
            has_valid_checksum,
            has_year,
        ]

    def _context(
        self, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        before, after = (
            sliding_window_view(self._data, _CONTEXT)[offsets]
            for offsets in (starts - _CONTEXT, ends)
        )
        adjacent_classes = _BYTE_TO_CLASS[np.hstack([before[:, -2:], after[:, :2]])].T
        digit_counts = [
            np.count_nonzero(window - ord("0") < 10, axis=1)
            for window in (before, after)
        ]
        left_contexts = to_binary_array(
            before.ravel(), _CONTEXT * np.arange(len(before) + 1)
        )

        def match_cues(contexts: pa.Array, cues: str, max_distance: int) -> np.ndarray:
            return _matches_regex(
                contexts, rf"\b({cues})\b[^0-9@]{{0,{max_distance}}}$"
            )

        cue_flags = np.zeros((4, len(kinds)), bool)
        for index, max_distance in enumerate((4, 20)):
            cue_flags[index] = match_cues(left_contexts, NON_PII_CUES, max_distance)
            for kind_id, kind in enumerate(KINDS):
                cue_flags[index + 2, kinds == kind_id] = match_cues(
                    left_contexts.filter(kinds == kind_id), kind.cues, max_distance
                )
        return [*adjacent_classes, *digit_counts, *cue_flags]
