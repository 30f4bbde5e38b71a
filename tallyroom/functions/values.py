"""Typed readings of the feed's attribute and element text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
# ISO-8601 local date-time, optional fraction, optional Z or +hh:mm / -hh:mm.
_ISO_LOCAL = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
              r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$")


def as_int(text: Column) -> Column:
    """Optionally signed digits fitting 32 bits, white space around allowed; else null."""
    digits = F.regexp_extract(text, _INT, 1)
    return F.when(text.rlike(_INT), digits.try_cast("int"))


def is_int(text: Column) -> Column:
    """True when the text reads as a 32-bit integer (null text gives false)."""
    return F.coalesce(as_int(text).isNotNull(), F.lit(False))


def as_decimal_5_2(text: Column) -> Column:
    """Decimal text rounded half up to 2 places; null when absent, malformed or too wide."""
    digits = F.regexp_extract(text, _DECIMAL, 1)
    return F.when(text.rlike(_DECIMAL), digits.try_cast("decimal(5,2)"))


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(_DECIMAL), F.lit(False))


def or_empty(text: Column) -> Column:
    """Absent text reads as ''."""
    return F.coalesce(text, F.lit(""))


def fold_code(text: Column) -> Column:
    """Party codes and names compare upper-cased without trailing spaces."""
    return F.upper(F.rtrim(F.coalesce(text, F.lit(""))))


def trim_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def feed_wall_clock(text: Column) -> Column:
    """Feed time text as a wall-clock timestamp; any offset is dropped, never applied."""
    trimmed = trim_ws(text)
    local = F.regexp_extract(trimmed, _ISO_LOCAL, 1)
    return F.when(trimmed.rlike(_ISO_LOCAL), local.try_cast("timestamp_ntz"))
