"""Strict string parsers that return null for malformed input instead of failing the job."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    translate,
    when,
)
from pyspark.sql.types import DataType, DecimalType

_INTEGER = r"\A(-?[0-9]+)(?:\.0)?\z"
_DECIMAL = r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]{1,3})?\z"
_TIMESTAMP_SECONDS = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also convert a long s (U+017F) to S."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign. Accepts the trailing ``.0`` that exporters add to nullable integers."""
    return regexp_extract(text, _INTEGER, 1).try_cast(data_type)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal with an optional exponent, rounding to the scale of ``data_type``."""
    return when(text.rlike(_DECIMAL), text.try_cast(data_type))


def parse_timestamp(text: Column, fraction: bool = True) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, allowing up to six fractional digits if ``fraction`` is set."""
    pattern = _TIMESTAMP_SECONDS + (r"(?:\.[0-9]{1,6})?" if fraction else "")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def is_plain_record(record: Column) -> Column:
    """Check whether a CSV record has no quotes or line breaks, so that every comma is a delimiter."""
    return ~(record.contains('"') | record.contains("\r") | record.contains("\n"))


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes.

    Rejoining the fields with commas reproduces the input only if it is a single, correctly quoted record.
    ``from_csv`` cannot be used for this check because it repairs malformed quoting.
    """
    fields = regexp_extract_all(concat(lit(","), record), lit(_CSV_FIELD), 1)
    return when(is_plain_record(record), split(record, ",")).otherwise(fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_csv_record`` field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
