"""Strict number and date parsers that return null for invalid input instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_MIDNIGHT_SUFFIX_PATTERN = r"T00:00:00(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_number(value: Column) -> Column:
    """Parse a finite number in decimal or scientific notation.

    Spark's cast is too permissive for prices: it also accepts ``5990d``, ``inf`` and ``NaN``.
    """
    text = value.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def to_whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_iso_date(value: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    text = value.cast("string")
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_midnight_day(text: Column) -> Column:
    """Parse a date like ``parse_iso_date``, also accepting a midnight timestamp in any zone."""
    return parse_iso_date(F.regexp_replace(text, _MIDNIGHT_SUFFIX_PATTERN, ""))
