"""Detect and redact credentials, including those that are only recognizable when their parts occur together.

Strong patterns are credentials on their own. Weak patterns, such as a username, a URL or a random-looking token, are
usually harmless unless they appear next to the rest of a login. A weak candidate is reported only if an interval join
finds a complementary candidate nearby in the same paragraph. A URL with embedded credentials yields three candidates:
user, password and host. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small, materialize
from candlemill.llm.frames import text_or_empty, temp_column_name

# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[SECRET]"

# Spark locates a code point by scanning from the start of the string, so texts are first split into blocks this long.
_BLOCK_CHARS = 512


class Pattern(NamedTuple):
    """A detection rule for one kind of credential candidate.

    Attributes:
        role: 'secret', 'identifier' or 'endpoint'. A secret is complementary to either of the other roles.
        group: The capture group of ``regex`` to report; it must end where the match ends.
        least: Minimum length of the capture group. Shorter matches are dropped.
        needs: Prefilter substrings. Every match contains one, so texts with none of them are skipped.
        closer: The text that a lookahead in ``regex`` requires after the match.
    """

    kind: str
    role: str
    is_strong: bool
    regex: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()
    closer: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SCHEME = ("://",)
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
# A quoted value ends at its closing quote; an unquoted one at whitespace, or a comma or semicolon before the next key.
_WHOLE_VALUE = (
    r"""(?<=")[^"\n]+|(?<=')[^'\n]+|[^\s"',;]++(?:[,;]++(?!\w++[:=])[^\s"',;]++)*+"""
)
_AUTHORITY = r"""[^\s/"'<>]"""
_URL_USER = r"""[^\s/"'<>:@]"""


def _key_value_regex(key_regex: str, value_regex: str) -> str:
    return f"(?i)(?<![a-z0-9])({key_regex}){_ASSIGNMENT}({value_regex}+)"


# Spans with the same start are reported in this order.
PATTERNS = (
    Pattern(
        "assign",
        "secret",
        True,
        f"(?i)({_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        _ASSIGNMENT_OPERATORS,
    ),
    Pattern("access", "identifier", True, "AKIA[A-Z0-9]{16,}", needs=("AKIA",)),
    Pattern("hex", "secret", True, "[0-9a-f]{24,}"),
    Pattern(
        "user",
        "identifier",
        False,
        _key_value_regex(
            "user(?:_?name|_?id)?|login|account(?:_?name|_?s?id)?|client_?id|key_?id",
            "[a-z0-9@+_.-]",
        ),
        2,
        3,
        _ASSIGNMENT_OPERATORS,
    ),
    Pattern(
        "passphrase",
        "secret",
        False,
        f"(?i)({_SECRET_NAMES}|(?<![a-z0-9])(?:pwd|pass(?:phrase)?|pin|key)){_ASSIGNMENT}({_WHOLE_VALUE})",
        2,
        4,
        _ASSIGNMENT_OPERATORS,
    ),
    Pattern(
        "opaque",
        "secret",
        False,
        f"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*[0-9])(?={_TOKEN_CHAR}*[a-z])(?={_TOKEN_CHAR}*[A-Z]){_TOKEN_CHAR}+=*",
    ),
    Pattern(
        "url",
        "endpoint",
        False,
        rf"""(?i)\b[a-z][a-z0-9+]{{1,19}}://(?!{_URL_USER}*+:{_AUTHORITY}+@)[^\s"'<>]*[a-z0-9/]""",
        needs=_SCHEME,
    ),
    Pattern(
        "url_user",
        "identifier",
        False,
        f"(?<=://){_URL_USER}++(?=:{_AUTHORITY}+@)",
        needs=_SCHEME,
    ),
    Pattern(
        "url_password",
        "secret",
        False,
        f"://{_URL_USER}*+:({_AUTHORITY}+)(?=@)",
        1,
        needs=_SCHEME,
        closer="@",
    ),
    Pattern(
        "url_host",
        "endpoint",
        False,
        f"://{_URL_USER}*+:{_AUTHORITY}+@([\\w.:-]*\\w)",
        1,
        needs=_SCHEME,
    ),
    Pattern(
        "host",
        "endpoint",
        False,
        _key_value_regex("host(?:name)?|server|endpoint", "[a-z0-9.:/_-]"),
        2,
        4,
        _ASSIGNMENT_OPERATORS,
    ),
)
# A blank line ends a scope.
_PARAGRAPH_BREAK = Pattern("break", "break", False, r"\n[\x20\t\r]*\n")

_DOCUMENT_KEY = "doc_id, text_hash"


def _keys() -> list[Column]:
    """Return a composite key that identifies documents even when their ids are null or duplicated."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        F.xxhash64(text_or_empty("text")),
    ]


def _extract_matches(pattern: Pattern) -> Column:
    matches = F.regexp_extract_all("text", F.lit(pattern.regex), 0)
    if not pattern.needs:
        return matches
    return F.when(
        F.greatest(
            F.lit(False),
            *(F.col("text").contains(substring) for substring in pattern.needs),
        ),
        matches,
    )


def _match_offsets(rank: int, pattern: Pattern) -> Column:
    """Return each match's length, capture group length and end offset relative to the end of the previous match."""

    def build_offset_struct(match: Column, gap: Column) -> Column:
        match_with_suffix = F.concat(match, F.lit(pattern.closer))
        group_length = F.length(
            F.regexp_extract(match_with_suffix, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.role).alias("role"),
            F.lit(pattern.is_strong).alias("is_strong"),
            (group_length >= pattern.least).alias("is_long"),
            group_length.alias("size"),
            F.length(match).alias("match_size"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )

    num_matches = F.size(pattern.kind)
    gaps = F.slice(F.split("text", pattern.regex), 1, num_matches)
    return F.when(
        num_matches > 0, F.zip_with(pattern.kind, gaps, build_offset_struct)
    ).otherwise(F.array())


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return the leftmost non-overlapping matches of every pattern, with their ``start``, ``end`` and ``scope``.

    Spark SQL has no function that returns all match positions, so they are a running sum of match and gap lengths.
    """
    texts_df = documents.select(*_keys(), text_or_empty("text")).toDF(
        "doc_id", "text_hash", "text"
    )
    matches_df = texts_df.select(
        "*", *(_extract_matches(pattern).alias(pattern.kind) for pattern in PATTERNS)
    )
    has_weak = (
        F.greatest(
            *(F.size(pattern.kind) for pattern in PATTERNS if not pattern.is_strong)
        )
        > 0
    )
    offsets = F.concat(
        *(
            _match_offsets(rank, pattern)
            for rank, pattern in enumerate([*PATTERNS, _PARAGRAPH_BREAK])
        )
    )
    return (
        matches_df.withColumn(
            _PARAGRAPH_BREAK.kind, F.when(has_weak, _extract_matches(_PARAGRAPH_BREAK))
        )
        .select("doc_id", "text_hash", F.posexplode(offsets).alias("place", "step"))
        .select("doc_id", "text_hash", "place", "step.*")
        .distinct()
        .selectExpr(
            "*",
            f"sum(advance) OVER (PARTITION BY {_DOCUMENT_KEY}, rank ORDER BY place) AS end",
        )
        .filter("is_long")
        .selectExpr(
            *(
                "doc_id",
                "text_hash",
                "rank",
                "kind",
                "role",
                "is_strong",
                "end - size AS start",
                "end",
            ),
            "end - match_size AS match_start",
            f"count_if(role = 'break') OVER (PARTITION BY {_DOCUMENT_KEY} ORDER BY end) AS scope",
        )
        .filter("role != 'break'")
    )


def _filter_linked_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a non-overlapping complementary candidate within ``reach`` code points.

    A bare hex string does not confirm a URL, because links often appear next to commit hashes. A strong secret does
    confirm the rest of its own value when its pattern matched only a prefix.

    The interval join uses bins of ``reach + 1`` code points and only compares candidates in the same bin, so the cost
    stays linear even for a text made up entirely of credentials.
    """
    bin_size = reach + 1

    def assign_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) div {bin_size}, (end + {margin}) div {bin_size})"
        return df.selectExpr("*", f"explode({bins_expr}) AS stretch")

    weak_df = assign_bins(candidates_df.filter("NOT is_strong"), reach)
    evidence_df = assign_bins(candidates_df, 0)
    same_bin = " AND ".join(
        f"weak.{key} = part.{key}"
        for key in ("doc_id", "text_hash", "scope", "stretch")
    )
    is_complementary = f"""(weak.role = 'secret') != (part.role = 'secret') AND NOT (weak.kind = 'url' AND part.kind = 'hex')
        AND greatest(weak.start - part.end, part.start - weak.end) BETWEEN 0 AND {reach}"""
    extends_strong_match = "weak.kind = 'passphrase' AND part.is_strong AND weak.start = part.start AND weak.end > part.end"
    join_condition = f"{same_bin} AND ({is_complementary} OR {extends_strong_match})"
    return (
        weak_df.alias("weak")
        .join(evidence_df.alias("part"), F.expr(join_condition), "left_semi")
        .drop("stretch")
        .distinct()
    )


def find_secrets(
    documents: DataFrame, reach: int = MAX_LINK_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``is_strong``.

    Spans are sorted by start, then by their order in ``PATTERNS``; spans of different kinds may overlap. Null or empty
    text yields an empty array. Every row gets its own result, even if its id is null or duplicated. An existing
    ``secrets`` column is replaced and other columns are preserved. Long texts are scanned in full, in linear time.
    Empty input produces empty output.

    By default a span covers only the value to redact. With ``whole_matches``, a strong span covers the full regex
    match, so an assignment starts at its key. Either way, candidates are linked by the positions of their values.
    """
    candidates_df = materialize(_find_candidates(documents))
    strong_df = candidates_df.filter("is_strong").withColumn(
        "start", F.col("match_start" if whole_matches else "start")
    )
    detections_df = strong_df.unionByName(
        _filter_linked_candidates(candidates_df, reach)
    )
    sorted_spans_expr = (
        "sort_array(collect_list(struct(start, rank, kind, end, is_strong)))"
    )
    spans = F.expr(
        f"transform({sorted_spans_expr}, span -> struct(span.kind, span.start, span.end, span.is_strong))"
    )
    join_keys = dict(zip([temp_column_name("id"), temp_column_name("hash")], _keys()))
    secrets_df = (
        detections_df.groupBy("doc_id", "text_hash")
        .agg(spans)
        .toDF(*join_keys, "secrets")
    )
    return (
        documents.drop("secrets")
        .withColumns(join_keys)
        .join(
            broadcast_if_small(secrets_df, candidates_df.count()),
            list(join_keys),
            "left",
        )
        .withColumn("secrets", F.coalesce("secrets", F.array()))
        .drop(*join_keys)
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return code points ``[start, end)`` of a text split into blocks, reading only the blocks that cover the range."""
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined_blocks = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return joined_blocks.substr(
        (start % _BLOCK_CHARS + 1).cast("int"), (end - start).cast("int")
    )


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent spans with one placeholder. Text without spans is unchanged.

    In text with spans, invalid UTF-8 bytes become replacement characters, matching how span offsets were computed.
    """
    valid_text = F.make_valid_utf8(text)
    # With starts and ends sorted separately, the unredacted gaps lie between each end and the next start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(-1).cast("long"))
    gap_ends = F.array_append(
        F.sort_array(spans["start"]), (F.length(valid_text) + 1).cast("long")
    )

    def redact_blocks(blocks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            return F.when(
                start < end,
                _substring_from_blocks(blocks, F.greatest(start, F.lit(0)), end),
            )

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    # Bind the blocks to a lambda argument so they are computed once rather than once per span.
    blocks = F.regexp_extract_all(valid_text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return F.when(
        F.size(spans) > 0, F.transform(F.array(blocks), redact_blocks)[0]
    ).otherwise(text)
