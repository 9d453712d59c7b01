"""Decode a column of JSON text into typed records. None of these operators cause a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from landfall.functions import json_text
from landfall.functions.labels import first_label
from landfall.schema import RECORD_SCHEMA


def parse_raw_records(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA, *, keep_text: bool = False
) -> DataFrame:
    """Explode ``line`` into one row per record, with its position ``pos`` and its ``raw`` fields.

    An object yields one record, an array of objects one per element and a blank line none. Any
    other line is malformed and yields one record with a null ``raw``. With ``keep_text``,
    ``raw_text`` holds the record's source text: the whole line, or just its array element.
    """
    line, objects = col("line"), col("_objects")
    passthrough_cols = _columns_except(lines, "line")
    parsed = lines.filter(~json_text.is_blank(line)).withColumn(
        "_objects", json_text.parse_objects(line, json_text.raw_schema(schema))
    )
    records = coalesce(objects, array(lit(None)))
    if not keep_text:
        return parsed.select(*passthrough_cols, posexplode(records).alias("pos", "raw"))
    is_array = objects.isNotNull() & (json_text.first_character(line) == "[")
    raw_texts = when(is_array, json_text.split_json_array(line)).otherwise(array(line))
    zipped = arrays_zip(records.alias("raw"), raw_texts.alias("raw_text"))
    return parsed.select(
        *passthrough_cols, posexplode(zipped).alias("pos", "_pair")
    ).select(*passthrough_cols, "pos", "_pair.*")


def cast_fields(
    raw: Column, schema: StructType = RECORD_SCHEMA, lenient_times: bool = False
) -> list[Column]:
    """Cast the fields of a raw record to the types declared in ``schema``."""
    return [
        json_text.convert_to_type(raw[f.name], f.dataType, lenient_times).alias(f.name)
        for f in schema
    ]


def decode_lines(lines: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Replace ``line`` with typed records, each with ``pos`` and a ``malformed`` flag.

    Keys are case-sensitive. A missing key or a type mismatch gives null and extra keys are
    dropped. Non-string values in a string field are serialized as compact JSON.
    """
    raw = col("raw")
    return parse_raw_records(lines, schema).select(
        *_columns_except(lines, "line"),
        "pos",
        *cast_fields(raw, schema),
        raw.isNull().alias("malformed"),
    )


def decode_object(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace ``column``, which should hold exactly one JSON object, with its typed fields.

    All rows are preserved. If the text is not a single object, ``is_object`` is false and the
    fields are null.
    """
    text, raw = col(column), col("_raw")
    passthrough_cols = _columns_except(df, column)
    objects = when(
        json_text.first_character(text) == "{",
        json_text.parse_objects(text, json_text.raw_schema(schema)),
    )
    single_object = transform(
        array(objects), lambda parsed: when(size(parsed) == 1, parsed[0])
    )
    # The generator blocks predicate pushdown, so downstream filters do not reparse the text.
    return df.select(*passthrough_cols, explode(single_object).alias("_raw")).select(
        *passthrough_cols, *cast_fields(raw, schema), raw.isNotNull().alias("is_object")
    )


def explode_object_fields(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per top-level key of each object, including undeclared keys.

    Adds ``field``, the variant ``content`` and ``json_type``: string, integer, float, boolean,
    object, array or null. Malformed lines are dropped.
    """
    line = col("line")
    passthrough_cols = _columns_except(lines, "line")

    def parse_entries(value_type: StringType | VariantType) -> Column:
        objects = json_text.parse_objects(line, MapType(StringType(), value_type))
        return flatten(transform(objects, lambda fields: map_entries(fields)))

    # The variant distinguishes strings from numbers, but only the text distinguishes a very large
    # integer from a float such as ``7.0``.
    zipped = arrays_zip(
        parse_entries(VariantType()).alias("_typed"),
        parse_entries(StringType()).alias("_text"),
    )
    content = col("_typed.value")
    text = col("_text.value")
    json_type = first_label(
        {
            "null": text.isNull(),
            "string": schema_of_variant(content) == "STRING",
            "integer": text.rlike(r"^-?\d+\z"),
            "object": text.startswith("{"),
            "array": text.startswith("["),
            "boolean": text.isin("true", "false"),
        },
        otherwise="float",
    )
    return lines.select(*passthrough_cols, inline(zipped)).select(
        *passthrough_cols,
        col("_typed.key").alias("field"),
        content.alias("content"),
        json_type.alias("json_type"),
    )


def _columns_except(df: DataFrame, column: str) -> list[str]:
    return [name for name in df.columns if name != column]
