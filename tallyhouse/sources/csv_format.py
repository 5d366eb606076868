"""The CSV dialect of all deliveries and exports, and the layouts of the retailer's files."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas

# Embedded quotes are doubled and backslashes are literal. With Spark's default escape character,
# a quoted field splits at the first comma after an embedded quote and all later columns shift.
DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Regexes for a well-formed field. Each also matches the field with its characters reversed.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED_FIELD}|[^",\n]*+)'

# Tokens that represent a missing value in delivered files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "nan")

# Maps Python's canonical codec names to Spark charset names.
_SPARK_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


@dataclass(frozen=True)
class CsvLayout:
    """The schema, encoding and missing-value tokens of a type of CSV file."""

    schema: StructType
    encoding: str = "utf-8"
    missing: Sequence[str] = MISSING_TOKENS

    def with_numbered_fields(self) -> CsvLayout:
        """Return a copy with positional field names, to avoid collisions with record columns."""
        fields = [
            StructField(f"field_{i}", field.dataType)
            for i, field in enumerate(self.schema)
        ]
        return replace(self, schema=StructType(fields))


LISTING_FILES = CsvLayout(schemas.LISTING)
SALES_FILES = CsvLayout(schemas.SALES_LINE, encoding="latin1")


def charset(encoding: str) -> str:
    """Return the Spark charset name for an encoding name or alias, such as ``latin1``."""
    codec_name = codecs.lookup(encoding).name
    if codec_name not in _SPARK_CHARSETS:
        raise ValueError(
            f"Unsupported encoding {encoding!r}; use UTF-8, Latin-1 or ASCII"
        )
    return _SPARK_CHARSETS[codec_name]


def record_pattern(n_fields: int) -> str:
    """Return a regex that matches a well-formed record with exactly ``n_fields`` fields."""
    return f"{FIELD}(?:,{FIELD}){{{n_fields - 1}}}+"


def null_if_missing(field: Column, missing: Sequence[str]) -> Column:
    """Replace values that match one of the ``missing`` tokens with null."""
    return when(~field.isin(list(missing)), field)
