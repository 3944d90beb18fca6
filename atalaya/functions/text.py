"""Text rules for raw feed fields: line endings, comma splitting, numbers, blank text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_SHAPE = r"^[+-]?[0-9]+$"
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(text: Column | str) -> Column:
    """Remove a single trailing carriage return (CRLF writers leave it after the split)."""
    text = _col(text)
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_commas(text: Column | str) -> Column:
    """All comma-separated fields, keeping empty ones; no quoting rules."""
    return F.split(_col(text), ",", -1)


def parse_long(text: Column | str) -> Column:
    """Long value of integer text; null for empty, non-integer or out-of-range text."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Double value of decimal number text; null for empty or non-numeric text."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def is_integer_text(text: Column | str) -> Column:
    return parse_long(text).isNotNull()


def is_number_text(text: Column | str) -> Column:
    return parse_double(text).isNotNull()


def has_visible_text(text: Column | str) -> Column:
    """True when the text is non-null and not blank after trimming Unicode white space."""
    text = _col(text)
    return F.coalesce(text.rlike(r"(?U)\S"), F.lit(False))


def norm_status(text: Column | str) -> Column:
    """Status compared case-insensitively after trimming blanks."""
    return F.lower(F.trim(_col(text)))
