"""Lenient parsers for raw input strings. Malformed values return null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept more than the input format allows (offsets, bare dates, "1d", hexadecimal),
# so validate with a regex first. Regex plus cast takes a third of the time of a datetime pattern.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DOUBLE_PATTERN = (
    r"\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*\z"
)


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and return null if the result is empty. Tabs are not trimmed."""
    return F.nullif(F.trim(text), F.lit(""))


def normalise_text(text: Column | str) -> Column:
    """Normalise whitespace and apply a collation that ignores case and Unicode form."""
    return F.collate(F.trim(F.regexp_replace(text, r"[\s\xA0]+", " ")), "UNICODE_CI")


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """The UTC time written ``2025-03-05 10:00:00`` or ``2025-03-05T10:00:00Z``.

    ``extra_formats`` are Spark datetime patterns without a zone, tried in order when neither
    standard layout fits. The session's time zone plays no part.
    """
    standard = F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.rpad(text, 20, "Z").try_cast("timestamp")
    )
    fallbacks = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in extra_formats
    ]
    return F.coalesce(standard, *fallbacks)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Decimals such as ``3.0`` return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or an optionally signed ``Infinity``."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def pushdown_barrier(column: Column) -> Column:
    """Wrap a top-level column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into each filter it pushes down, which would parse every
    row twice. It does not push a filter through the generator that produces its input.
    """
    return F.explode(F.array(column))
