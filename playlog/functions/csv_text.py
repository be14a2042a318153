"""Strict parsing of CSV text stored in a column.

Spark's CSV reader tolerates unescaped quotes and validates records individually, but a malformed
extract must be rejected as a whole. These patterns accept only well-formed CSV. They use possessive
quantifiers, so they run in linear time and constant stack space on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

from playlog.functions.times import parse_date, parse_time
from playlog.schemas import DATE, INT, LONG, TIME

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_END_PATTERN = r"(?:\r?\n|\z)"


def after_header(content: Column) -> Column:
    """What follows the header record, or the first line if that is no proper record."""
    header_pattern = rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+{_RECORD_END_PATTERN}|[^\n]*+\n?)"
    return substr(content, length(regexp_extract(content, header_pattern, 0)) + 1)


def extract_leading_records(text: Column, num_fields: int) -> Column:
    """Extract records with their line endings, stopping before the first that is malformed
    or does not have ``num_fields`` fields. ``text`` is valid if the records cover all of it.
    """
    record_pattern = rf"\G(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+{_RECORD_END_PATTERN}"
    return regexp_extract_all(text, lit(record_pattern), 0)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into values. An empty field becomes null and ``""`` becomes ''."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field strictly as ``data_type``, returning null if it is invalid."""
    if data_type == TIME:
        return parse_time(text)
    if data_type == DATE:
        return parse_date(text)
    if data_type in (INT, LONG):
        return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_rounded_int(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer, rounding half away from zero; null if invalid."""
    rounded = text.try_cast("decimal(10,0)").try_cast(INT)
    return when(text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"), rounded)
