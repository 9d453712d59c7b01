"""Strict JSON parsing and serialization.

Parsing has two steps. The text is first read with a *raw* schema of strings and variants, which
accepts any well-formed value, so a failure there is always a syntax error. Each raw value is then
converted to its declared type, and a type mismatch nulls only that field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    timestamp_micros,
    to_json,
    transform,
    try_multiply,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from landfall.functions.binding import with_value
from landfall.functions.dates import from_utc_timestamp_ntz

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SINK_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}
LOSSLESS_JSON_OPTIONS = SINK_JSON_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

_DATE = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_UP_TO_BRACE = rf'\G(?:{STRING_TOKEN}|[^"{{}}]++)*+[{{}}]'


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def first_character(text: Column) -> Column:
    """Return the first non-whitespace character, or an empty string for blank text."""
    return substring(ltrim(text, lit(" \t\r\n")), 1, 1)


def raw_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every non-string field changed to a variant."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType if _is_string_type(field.dataType) else VariantType(),
            )
            for field in schema
        ]
    )


def parse_objects(text: Column, element_type: DataType) -> Column:
    """Parse a JSON object or array of objects into an array; null for any other input.

    ``element_type`` is a raw schema or a map type with string or variant values.
    """
    first_char = first_character(text)
    wrapped_json = when(
        first_char == "{", concat(lit('{"items":['), text, lit("]}"))
    ).when(first_char == "[", concat(lit('{"items":'), text, lit("}")))
    # Spark only reports corrupt records when the root is a struct, hence the wrapper object.
    wrapper_schema = (
        StructType().add("items", ArrayType(element_type)).add("damage", StringType())
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}

    def get_items_if_valid(parsed: Column) -> Column:
        has_null = exists(parsed["items"], lambda item: item.isNull())
        return when(parsed["damage"].isNull() & ~has_null, parsed["items"])

    return with_value(
        from_json(wrapped_json, wrapper_schema, options), get_items_if_valid
    )


def split_json_array(array_text: Column) -> Column:
    """Split a well-formed JSON array of objects into one JSON string per object.

    Elements are extracted verbatim, however deeply nested, so numbers keep their full precision.
    The text is split after each brace outside a string literal, and an element ends where the
    opening and closing braces are balanced.
    """

    def extract_elements(chunks: Column) -> Column:
        close_positions = transform(
            chunks, lambda chunk, index: when(chunk.endswith("}"), index + 1)
        )
        ends = F.filter(
            array_compact(close_positions),
            lambda brace_count, i: brace_count == 2 * (i + 1),
        )

        def extract_element(ends: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            text = array_join(F.slice(chunks, start + 1, ends[index] - start), "")
            return ltrim(text, lit("[, \t\r\n"))

        return with_value(
            ends, lambda ends: transform(ends, lambda _, i: extract_element(ends, i))
        )

    return with_value(
        regexp_extract_all(array_text, lit(_UP_TO_BRACE), 0), extract_elements
    )


def convert_to_type(
    raw: Column, data_type: DataType, lenient_times: bool = False
) -> Column:
    """Convert a raw value to ``data_type``, returning null on a type mismatch."""
    if _is_string_type(data_type):
        return raw.cast("string")
    if isinstance(data_type, IntegralType):
        return parse_integer_literal(raw).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        is_number = schema_of_variant(raw).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
        return when(is_number, raw.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return (
            coalesce(parse_timestamp(raw), _parse_timestamp_lenient(raw))
            if lenient_times
            else parse_timestamp(raw)
        )
    if isinstance(data_type, StructType):
        converted_fields = (_convert_field(raw, field) for field in data_type)
        return when(is_present(raw), struct(*converted_fields))
    return raw.try_cast(data_type)


def is_present(raw: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return raw.isNotNull() & ~is_variant_null(raw)


def parse_integer_literal(raw: Column) -> Column:
    """Cast a variant to BIGINT if it is an integer literal: ``7``, but not ``7.0`` or ``"7"``."""
    return when(schema_of_variant(raw) == "BIGINT", raw.try_cast("bigint"))


def parse_timestamp(raw: Column) -> Column:
    """Parse a variant as a timestamp from ISO-8601 (UTC if no offset), a date or epoch seconds."""
    text = raw.cast("string")
    with_seconds = regexp_replace(text, f"^{_MINUTE}", "$0:00")
    # Check the most common format first, so most rows need one regex match and one parse.
    return (
        when(
            text.rlike(rf"^{_MINUTE}{_SECONDS}{_OFFSET}\z"), text.try_cast("timestamp")
        )
        .when(
            text.rlike(rf"^(?:{_MINUTE}(?:{_SECONDS})?|{_DATE})\z"),
            from_utc_timestamp_ntz(text.try_cast("timestamp_ntz")),
        )
        .when(text.rlike(rf"^{_MINUTE}{_OFFSET}\z"), with_seconds.try_cast("timestamp"))
        .otherwise(
            timestamp_micros(try_multiply(parse_integer_literal(raw), lit(10**6)))
        )
    )


def encode(*columns: str) -> Column:
    """Serialize columns as a sink JSON line: nulls omitted, UTC timestamps truncated to millis."""
    return to_json(struct(*columns), SINK_JSON_OPTIONS)


def _parse_timestamp_lenient(raw: Column) -> Column:
    wrapped_json = to_json(struct(raw.alias("at")))
    return from_json(wrapped_json, "at timestamp", {"timeZone": "UTC"})["at"]


def _convert_field(raw: Column, field: StructField) -> Column:
    raw_field = try_variant_get(raw, f'$["{field.name}"]', "variant")
    return convert_to_type(raw_field, field.dataType).alias(field.name)


def _is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)
