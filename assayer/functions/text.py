"""Strict parsing of fields in raw text lines.

Spark casts accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats, none of which is a valid
measurement, so fields are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

from assayer.functions.numeric import is_finite

PADDING = " \t\r"

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_PAD = r"[ \t\r]*+"
NUMBER_FIELD = (
    rf"{_PAD}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PAD}"
)
INTEGER_FIELD = rf"{_PAD}[+-]?+[0-9]++{_PAD}"


def trim_field(text: Column) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return btrim(text, lit(PADDING))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return text.rlike(rf"\A{pattern}\z")


def parse_number(field: Column) -> Column:
    """Parse a field as a finite double, or return null if it is not a plain decimal number."""
    value = field.try_cast("double")
    return when(is_full_match(field, NUMBER_FIELD) & is_finite(value), value)


def parse_integer(field: Column) -> Column:
    """Parse a field as an int, or return null if it is not an integer or would overflow."""
    return when(is_full_match(field, INTEGER_FIELD), field.try_cast("int"))
