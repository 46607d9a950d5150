"""Spark SQL expressions for strict CSV parsing and casting.

Each function takes and returns a SQL expression string. A table needs hundreds of these expressions,
and passing them to Spark as SQL takes one JVM call, whereas Column objects would take one each.

Spark's built-in casts are too lenient for ingestion: they turn ``12.345`` into 12.35 and ``2024`` into a
timestamp. Values are therefore validated against a regex first, and the cast only checks their range.
"""

from __future__ import annotations

from marketloom.model import SPARK_TYPES, FieldKind

# Possessive quantifiers keep matching linear and avoid stack overflows on long review comments.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _decimal_pattern(scale: int) -> str:
    return f"[+-]?(?=[.]?[0-9])[0-9]*+(?:[.][0-9]{{0,{scale}}}+0*+)?"


_PATTERNS = {
    FieldKind.INTEGER: "[+-]?[0-9]++",
    FieldKind.BIG_INTEGER: "[+-]?[0-9]++",
    FieldKind.MONEY: _decimal_pattern(scale=2),
    FieldKind.COORDINATE: _decimal_pattern(scale=20),
    FieldKind.TIMESTAMP: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?)?",
}


def strip_trailing_cr(record: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return (
        f"if(endswith({record}, '\\r'), left({record}, length({record}) - 1), {record})"
    )


def tokens(line: str) -> str:
    """Split a record into fields, preserving quotes. Yields null if a quote is misplaced or unclosed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_RECORD_PATTERN}' THEN regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)
    END"""


def unquote_field(token: str, keep_cr: bool = False) -> str:
    """Unquote and unescape a field. An unquoted empty field becomes null; ``""`` becomes the empty string."""
    unescaped = f"""replace(substring({token}, 2, length({token}) - 2), '""', '"')"""
    text = unescaped if keep_cr else rf"replace({unescaped}, '\r\n', '\n')"
    return f"""CASE
        WHEN startswith({token}, '"') THEN {text}
        WHEN {token} <> '' THEN {token}
    END"""


def cast_field(text: str, kind: FieldKind) -> str:
    """Cast a field to the type for ``kind``. Yields null if the text is null or invalid."""
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.STATE:
        return f"CASE WHEN length(rtrim({text})) <= 2 THEN rpad({text}, 2, ' ') END"
    matches_pattern = rf"{text} RLIKE r'\A *+{_PATTERNS[kind]} *+\z'"
    return f"CASE WHEN {matches_pattern} THEN try_cast(trim({text}) AS {SPARK_TYPES[kind]}) END"


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    reparse the record for every reference. It does not push down filters on a generator's output.
    """
    return f"explode(array({expression}))"
