"""Schema inference for JSON feeds that have no declared schema.

Spark's built-in inference loses data: it merges keys that differ only in case, drops keys that hold
empty objects, and ignores empty strings. This implementation uses a single aggregation over every
well-formed object.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    from_json,
    json_object_keys,
    schema_of_variant,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions import json_text
from landfall.functions.labels import first_label
from landfall.settings import DEFAULT_MAX_FILES_PER_TRIGGER
from landfall.sources.json_files import load_lines

# The Spark type for each inferred type name. Nested values stay variants, so that objects with
# dynamic keys do not grow the schema.
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "struct": MapType(StringType(), VariantType()),
    "array": ArrayType(VariantType()),
    "string": StringType(),
}
# The variant types compatible with each inferred type, narrowest first.
_VARIANT_KINDS = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
}


def infer_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer a schema from the top-level keys and values of all JSON objects in ``folder``.

    Integers map to BIGINT and widen to DOUBLE. Mixed types and all-null keys fall back to STRING,
    and timestamps are not inferred. Objects and arrays hold variants.
    """
    content = col("content")
    variant_schema = when(json_text.is_present(content), schema_of_variant(content))
    variant_type = substring_index(substring_index(variant_schema, "<", 1), "(", 1)
    objects = json_text.parse_objects(col("line"), MapType(StringType(), VariantType()))
    type_checks = {
        name: bool_and(col("kind").isin(types))
        for name, types in _VARIANT_KINDS.items()
    }
    field_types = (
        load_lines(spark.read, folder)
        .select(explode(objects).alias("fields"))
        .select(explode("fields").alias("field", "content"))
        .select("field", variant_type.alias("kind"))
        .groupBy("field")
        .agg(first_label(type_checks, otherwise="string"))
        .collect()
    )
    return StructType(
        [
            StructField(name, _SPARK_TYPES[type_name])
            for name, type_name in sorted(field_types)
        ]
    )


def read_inferred_stream(
    spark: SparkSession, folder: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the objects in ``folder`` with a schema inferred from the files present at startup.

    The fields are nested in one struct, ``record``, because a case-insensitive session cannot have
    both ``id`` and ``ID`` as columns. Malformed lines are dropped, and later values that do not
    match the inferred type become null.
    """
    schema = infer_schema(spark, folder)
    lines = load_lines(spark.readStream.option("maxFilesPerTrigger", max_files), folder)
    line = col("line")
    is_well_formed = json_text.parse_objects(line, StructType()).isNotNull()
    permissive_records = from_json(
        line, ArrayType(schema), json_text.STRICT_JSON_OPTIONS
    )
    # Lines that match the schema are parsed once. Only the rest need a separate syntax check.
    strict_records = json_text.parse_objects(line, schema)
    records = coalesce(strict_records, when(is_well_formed, permissive_records))
    return lines.select(explode(records).alias("record"))


def count_populated_fields(records: DataFrame) -> DataFrame:
    """Count the records that populate each ``field`` of ``record``, omitting unpopulated fields."""
    populated_keys = json_object_keys(to_json("record", json_text.SINK_JSON_OPTIONS))
    fields = records.select(explode(populated_keys).alias("field"))
    return fields.groupBy("field").agg(count("*").alias("filled_records"))


def describe_fields(schema: StructType, field_counts: DataFrame) -> DataFrame:
    """Return each inferred field with its type and count from :func:`count_populated_fields`."""
    type_names = {data_type: type_name for type_name, data_type in _SPARK_TYPES.items()}
    rows = [(field.name, type_names[field.dataType]) for field in schema]
    fields = field_counts.sparkSession.createDataFrame(
        rows, "field string, inferred_type string"
    )
    return fields.join(field_counts, "field", "left").fillna({"filled_records": 0})
