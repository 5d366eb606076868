"""Parsing and formatting for order and ship dates, which arrive as month/day/year strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    lit,
    month,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import column

MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse dates like ``03/07/2021`` or ``3/7/2021``; invalid dates or formats return null."""
    year = substring_index(text, "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_date = concat(year, lit("-"), month_and_day)
    return when(text.rlike(MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def as_date(df: DataFrame, name: str) -> Column:
    """Convert a column of month/day/year strings, dates or timestamps to a date column."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_date(column(name))
    return column(name).cast("date")


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return substring(date.cast("string"), 1, 7)


def to_month_index(date: Column) -> Column:
    """Convert a date to a sequential month index for computing month differences and ranges."""
    return F.year(date) * 12 + month(date) - 1


def format_month_index(month_index: Column) -> Column:
    """Format an index from :func:`to_month_index` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def positional_month(text: Column) -> Column:
    """Build the month key used by legacy reports: characters 7-10, a hyphen, then characters 1-2.

    The key is a valid month only for zero-padded dates; ``3/7/2021`` returns ``21-3/``.
    """
    return concat(substring(text, 7, 4), lit("-"), substring(text, 1, 2))
