"""Lenient parsing of raw text: malformed values become null."""

from __future__ import annotations

# Unicode whitespace, including no-break spaces, and the four ASCII separator characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double.

    A plain cast also accepts 'NaN', 'Infinity' and Java literals such as '1f'. Appending Java's double
    suffix 'd' rejects all of these except hexadecimal literals, and is much cheaper than a regex match.
    """
    return f"if(contains({text}, 'x') OR contains({text}, 'X'), NULL, try_cast(concat(trim({text}), 'd') AS DOUBLE))"


def parse_count(text: str) -> str:
    """Parse a count as a BIGINT, accepting the decimal form ('3.0') that some files use."""
    return f"try_cast({parse_number(text)} AS BIGINT)"


def parse_epoch(text: str) -> str:
    """Parse an epoch value in any unit as a BIGINT, without losing precision on large integers."""
    return f"coalesce(try_cast({text} AS BIGINT), {parse_count(text)})"


def parse_json(text: str, ddl: str) -> str:
    """Build a generator expression that parses JSON into one row with ``document`` and ``well_formed`` columns.

    Spark's parsers ignore trailing content, and ``from_json`` tolerates some syntax errors. The text is therefore
    validated as the first of two array elements, then parsed as the first of two object members. Trailing content
    that is valid in one context is invalid in the other, so only a single complete JSON value passes both.
    Fields of the wrong type are null. The generator ensures the text is parsed once, however many filters use it.
    """
    is_valid_element = f"json_array_length(concat('[', {text}, ',0]')) = 2"
    wrapped_json = f"""if({is_valid_element}, concat('{{"document":', {text}, ',"well_formed":true}}'), NULL)"""
    return f"inline(array(from_json({wrapped_json}, 'document {ddl}, well_formed BOOLEAN', {_STRICT_JSON})))"


def first_token(text: str) -> str:
    """Extract the first whitespace-delimited token; null if there is none."""
    return f"nullif(regexp_extract({text}, r'[^{WHITE_SPACE}]+', 0), '')"


def split_names(text: str) -> str:
    """Split a comma- or whitespace-separated list into an array of upper-case names."""
    return f"array_remove(split(upper({text}), r'[,{WHITE_SPACE}]+'), '')"
