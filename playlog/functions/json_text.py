"""Strict JSON parsing and lossless JSON serialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from playlog.functions.times import format_time
from playlog.schemas import DATE, TEXT, TIME, extend_schema, record

_ENVELOPE_MARKER = "_playlog_envelope"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unread",
}


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``; null unless it is exactly one valid JSON object.

    ``from_json`` alone ignores content after the first value and cannot distinguish a syntax error
    from a type mismatch. The text is therefore parsed as the first element of an array whose second
    element must be a sentinel. Valid input is parsed once. Other input is parsed again: if its
    syntax is valid, only values with mismatched types become null.
    """
    envelope = concat(
        lit(f'{{"{_ENVELOPE_MARKER}":['),
        text,
        lit(f',{{"{_ENVELOPE_MARKER}":true}}]}}'),
    )

    def parse_envelope(payload_schema: StructType) -> Column:
        array_type = ArrayType(
            extend_schema(payload_schema, **{_ENVELOPE_MARKER: BooleanType()})
        )
        return from_json(
            envelope,
            record(**{_ENVELOPE_MARKER: array_type}, _unread=TEXT),
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["_unread"].isNull()
            & get(parsed[_ENVELOPE_MARKER], 1)[_ENVELOPE_MARKER]
        )

    typed = col("_typed")
    value = when(
        is_valid(typed), typed[_ENVELOPE_MARKER][0].dropFields(_ENVELOPE_MARKER)
    ).when(is_valid(parse_envelope(record())), _parse_lenient(text, schema))
    # A generator (explode) stops the optimizer from inlining the parse into every downstream filter.
    return (
        df.withColumn("_typed", explode(array(parse_envelope(schema))))
        .withColumn(name, explode(array(value)))
        .drop("_typed")
    )


def _parse_lenient(text: Column, schema: StructType) -> Column:
    """Parse struct arrays element by element, so one invalid element does not null the whole array."""
    array_types = {
        field.name: field.dataType
        for field in schema
        if _is_struct_array(field.dataType)
    }
    field_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        array_types, ArrayType(TEXT)
    )
    parsed = from_json(text, record(**field_types), _STRICT_JSON_OPTIONS)

    def parse_field(name: str) -> Column:
        if name not in array_types:
            return parsed[name]
        return transform(
            parsed[name], lambda raw: from_json(raw, array_types[name].elementType)
        )

    return struct(*[parse_field(name).alias(name) for name in schema.names])


def _is_struct_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def json_fields(schema: StructType) -> list[Column]:
    """Return the columns of ``schema``, with timestamps and dates formatted as strings for export."""

    def format_field(name: str, data_type: DataType) -> Column:
        if data_type == TIME:
            return format_time(col(name))
        return col(name).cast(TEXT) if data_type == DATE else col(name)

    return [
        format_field(field.name, field.dataType).alias(field.name) for field in schema
    ]


def to_json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
