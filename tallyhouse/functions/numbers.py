"""Strict number parsing.

Spark's casts accept strings such as ``12d``, ``0x1p3`` and ``inf`` as numbers, so each numeric
cast is guarded by a regex. Invalid input returns null instead of failing the job.
"""

from collections.abc import Iterable
from numbers import Number

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split, translate, try_divide, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
)

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"

# Characters stripped from prices before parsing: double quotes, the rupee sign and commas.
PRICE_FORMATTING_CHARS = '"₹,'


def parse_as(text: Column, data_type: DataType, padding: str = r"\s") -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed or out of range.

    ``padding`` is a regex matching a single character allowed before or after a number.
    """
    value = text.try_cast(data_type)

    def matches_pattern(pattern: str) -> Column:
        return text.rlike(rf"^{padding}*+{pattern}{padding}*+\z")

    if isinstance(data_type, IntegralType):
        return when(matches_pattern(INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(matches_pattern(DECIMAL_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(matches_pattern(NUMBER_PATTERN), value)
    return value


def parse_price(text: Column, decoration: str = PRICE_FORMATTING_CHARS) -> Column:
    """Parse a formatted price such as ``"₹1,299.00"`` as a double, or null if invalid."""
    return parse_as(translate(text.cast("string"), decoration, ""), DoubleType())


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def build_array_literal(values: Iterable[Number], data_type: DataType) -> Column:
    """Build a numeric array from one literal, so planning stays fast with thousands of values."""
    text = ",".join(map(str, values))
    return (split(lit(text), ",") if text else array()).cast(ArrayType(data_type))
