"""Split single-line JSON arrays, which cannot be read in parallel, into small JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    format_string,
    from_json,
    lit,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    split,
)
from pyspark.sql.types import StructType

from landfall.functions import json_text
from landfall.functions.numbers import floor_div
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import running_by_sequence, running_total
from landfall.sources.json_files import source_file_name
from landfall.sources.landing import encode_line, write_named_files
from landfall.storage.scratch import materialize

RECORDS_PER_CHUNK = 500

_CHUNK_NAME_FORMAT = "upload_%d_piece_%06d.json"
_CHUNK_NAME_PATTERN = r"^upload_(-?\d+)_piece_(\d+)\.json$"


def split_arrays(
    lines: DataFrame, folder: str, piece_records: int = RECORDS_PER_CHUNK
) -> int:
    """Write each upload's array elements, in order, to files of up to ``piece_records`` lines.

    Only complete arrays of objects are split. Elements keep their raw text, whether or not they
    match the schema. Returns the number of files written.
    """
    line = col("line")
    is_complete = size(json_text.parse_objects(line, StructType())) > 0
    arrays = materialize(
        lines.filter((json_text.first_character(line) == "[") & is_complete)
        .select(
            "upload_id", "line_no", json_text.split_json_array(line).alias("elements")
        )
        .withColumn("count", size("elements"))
    )
    # Sort only the element counts to compute offsets; the text is shuffled only by chunk.
    offsets = running_by_sequence(
        arrays.drop("elements"),
        ["upload_id"],
        ["line_no"],
        through=running_total(col("count")),
    ).select("upload_id", "line_no", (col("through") - col("count")).alias("before"))
    elements = lookup_join(arrays, offsets, ["upload_id", "line_no"]).select(
        "upload_id", "before", posexplode("elements").alias("pos", "element")
    )
    element_index = col("before") + col("pos")
    parts = elements.select(
        format_string(
            _CHUNK_NAME_FORMAT, "upload_id", floor_div(element_index, piece_records)
        ).alias("path"),
        element_index.alias("part_no"),
        encode_line(col("element")).alias("content"),
    )
    return write_named_files(parts, folder)


def summarize_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upload id, chunk number, record count, and first and last id of each chunk."""
    files = spark.read.text(folder, wholetext=True).select(
        source_file_name().alias("name"),
        split(rtrim("value", lit("\n")), "\n").alias("lines"),
    )

    def extract_id(position: int) -> Column:
        return from_json(element_at("lines", position), "id string")["id"]

    return files.select(
        regexp_extract("name", _CHUNK_NAME_PATTERN, 1)
        .cast("bigint")
        .alias("upload_id"),
        regexp_extract("name", _CHUNK_NAME_PATTERN, 2).cast("int").alias("piece_no"),
        size("lines").cast("bigint").alias("records"),
        extract_id(1).alias("first_id"),
        extract_id(-1).alias("last_id"),
    )
