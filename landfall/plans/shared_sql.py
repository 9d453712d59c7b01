"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

_DATE_PATTERN = r"(\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_DATA_FILE_PATTERN = "/year=([^/]+)/month=([^/]+)/day=([^/]+)/[^/]+$"


def parse_strict_json(text: str) -> str:
    """Parse ``text`` as JSON, or null. Rejects NaN and trailing commas, which DuckDB allows."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text})
        AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text}::JSON END"""


def extract_objects(document: str) -> str:
    """Convert a JSON object or array of objects to a list of objects; null for other JSON."""
    return f"""CASE json_type({document})
        WHEN 'OBJECT' THEN [{document}]
        WHEN 'ARRAY' THEN CASE
            WHEN list_filter(json_type({document}, '$[*]'), lambda kind: kind <> 'OBJECT') = []
            THEN json_extract({document}, '$[*]') END END"""


def extract_integer(document: str, path: str) -> str:
    """Extract the integer literal at ``path`` as BIGINT, or null."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{path}' AS BIGINT) END"""


def extract_double(document: str, path: str) -> str:
    """Extract the number at ``path`` as DOUBLE, or null."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({document} ->> '$.{path}' AS DOUBLE) END"""


def extract_timestamp(document: str, path: str) -> str:
    """Parse the ISO-8601 string, date or epoch seconds at ``path`` as a UTC TIMESTAMP, or null."""
    text = f"({document} ->> '$.{path}')"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)?)?')
        THEN try_cast(ltrim({text}, '+') AS TIMESTAMPTZ)::TIMESTAMP
        ELSE try(make_timestamp({extract_integer(document, path)} * 1000000)) END"""


def extract_record_fields(document: str) -> str:
    """Extract the four record schema columns from a JSON object."""
    return f"""{document} ->> '$.id' AS id, {document} ->> '$.name' AS name,
        try_cast({extract_integer(document, "value")} AS INTEGER) AS value,
        {extract_timestamp(document, "timestamp")} AS timestamp"""


def valid_timestamp_or_null(timestamp: str) -> str:
    """Return ``timestamp`` if its year is between 1 and 9999, otherwise null."""
    return f"CASE WHEN year({timestamp}) BETWEEN 1 AND 9999 THEN {timestamp} END"


def date_parts(timestamp: str) -> str:
    """Derive the ``year``, ``month`` and ``day`` columns from a timestamp."""
    formats = {"year": "%Y", "month": "%m", "day": "%d"}
    return ", ".join(
        f"strftime({valid_timestamp_or_null(timestamp)}, '{f}') AS {c}"
        for c, f in formats.items()
    )


def folder(uri: str) -> str:
    """Ensure ``uri`` has a trailing slash; null if it is null or empty."""
    return f"CASE WHEN ends_with({uri}, '/') THEN {uri} WHEN {uri} <> '' THEN {uri} || '/' END"


def parse_quantity(text: str, unit: str) -> str:
    """Parse the unsigned decimal number before ``unit`` as DOUBLE, or null."""
    number = rf"regexp_extract({text}, '^(\d+(\.\d+)?){unit}$', 1)"
    return f"nullif(try_cast({number} AS DOUBLE), 'infinity')"


def parse_digits(text: str) -> str:
    """Parse ``text`` as BIGINT; null if it is not all digits or overflows."""
    return rf"try_cast(regexp_extract({text}, '^\d+$') AS BIGINT)"


PARENT_FOLDER = "regexp_replace(path, '[^/]*$', '')"
IS_DATA_FILE = f"regexp_matches(path, '{_DATA_FILE_PATTERN}')"
PARTITION_VALUES = ", ".join(
    f"nullif(nullif(regexp_extract(path, '{_DATA_FILE_PATTERN}', {group}), ''),"
    f" '__HIVE_DEFAULT_PARTITION__') AS {name}"
    for group, name in enumerate(("year", "month", "day"), start=1)
)
PARTITION_DATE = r"""CASE WHEN year <> '0000' THEN try_cast(
    regexp_extract(year || '-' || month || '-' || day, '^\d{4}-\d\d-\d\d$') AS DATE) END"""
HAS_FAILED = "coalesce(exit_code NOT IN (0, 143), finished_at IS NOT NULL)"
RECORD_JSON = """'{' || concat_ws(',',
    '"id":' || to_json(id)::VARCHAR,
    '"name":' || to_json(name)::VARCHAR,
    '"value":' || value,
    '"timestamp":' || strftime(timestamp::TIMESTAMP, '"%Y-%m-%dT%H:%M:%S.%gZ"')) || '}'"""

# ``records``: one row per record in landed_lines.
RECORDS = rf"""
documents AS (
    SELECT *, {parse_strict_json("line")} AS document FROM landed_lines WHERE regexp_matches(line, '\S')),
listed AS (SELECT *, coalesce({extract_objects("document")}, [NULL]) AS objects FROM documents),
elements AS (
    SELECT upload_id, line_no, json_type(document) = 'ARRAY' AS in_array,
        (generate_subscripts(objects, 1) - 1)::INTEGER AS pos, unnest(objects) AS object
    FROM listed),
records AS (SELECT *, {extract_record_fields("object")} FROM elements)"""

# ``fields``: one row per top-level key of each record in ``records``.
FIELDS = rf"""{RECORDS},
fields AS (
    SELECT upload_id, entry.key AS field, entry.value::VARCHAR AS text,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(entry.type)
             WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
             ELSE 'float' END AS json_type
    FROM elements, json_each(object) AS entry)"""

# ``sink_records``: one row per committed line in sink_lines.
SINK_RECORDS = f"""
sink_documents AS (
    SELECT path, line_no, {parse_strict_json("line")} AS document, {PARTITION_VALUES}
    FROM sink_lines WHERE path IN (SELECT path FROM sink_commits)),
sink_fields AS (
    SELECT path, line_no, {extract_record_fields("document")},
        {extract_timestamp("document", "processed_at")} AS processed_at,
        document ->> '$.processing_status' AS processing_status, year, month, day
    FROM sink_documents),
sink_records AS (
    SELECT * REPLACE (
        {valid_timestamp_or_null("timestamp")} AS timestamp, {valid_timestamp_or_null("processed_at")} AS processed_at)
    FROM sink_fields)"""

# ``source_files``: each deployment joined to the files its job would read.
SOURCE_FILES = f"""
source_files AS (
    SELECT * FROM deployments JOIN store_objects ON {PARENT_FOLDER} = {folder("source_uri")}
    WHERE regexp_matches(path, '/[^/_.][^/]*$'))"""

# ``log_events``: one row per log header line; ``samples``: the MEMORY_USAGE events.
LOG_EVENTS = rf"""
log_lines AS (SELECT DISTINCT * FROM run_log_lines),
headers AS (
    SELECT *, regexp_extract(line,
        '(?s)^(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d) - ([^ ]+) - ([^ ]+) - ([^ ]+) - (.*)$',
        ['time', 'logger', 'file', 'level', 'message']) AS part
    FROM log_lines),
split_headers AS (
    SELECT *, try_strptime(part.time, '%Y-%m-%d %H:%M:%S') AS logged_at,
        string_split(part.message, ' | ') AS pieces,
        list_transform(list_filter(pieces[2:], lambda piece: contains(piece, '=')), lambda piece:
            {{'key': split_part(piece, '=', 1), 'value': substr(piece, strpos(piece, '=') + 1)}}
        ) AS pairs,
        list_transform(pairs, lambda pair: pair.key) AS pair_keys
    FROM headers),
log_events AS (
    SELECT attempt_id, line_no, logged_at, part.logger, part.file, part.level, pairs,
        nullif(regexp_extract(pieces[1], '^[A-Z0-9_]+$'), '') AS event,
        map_from_entries(
            list_filter(pairs, lambda pair, i: list_position(pair_keys, pair.key) = i)) AS fields
    FROM split_headers WHERE year(logged_at) >= 1),
samples AS (
    SELECT attempt_id, line_no, logged_at,
        {parse_quantity("fields['memory_rss']", "MB")} AS rss_mb,
        {parse_quantity("fields['sys_available']", "GB")} AS available_gb,
        {parse_quantity("fields['sys_used_pct']", "%")} AS used_pct
    FROM log_events WHERE event = 'MEMORY_USAGE')"""

# ``query_events``: listener events, with the payload as ``body`` if it is a JSON object;
# ``batches``: the progress events with at least one input row.
QUERY_EVENTS = f"""
payloads AS (SELECT DISTINCT *, {parse_strict_json("payload")} AS document FROM listener_events),
query_events AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body FROM payloads),
batches AS (
    SELECT attempt_id, event_no, body ->> '$.id' AS query_id,
        {extract_integer("body", "batchId")} AS batch_id,
        {extract_timestamp("body", "timestamp")} AS batch_start,
        {extract_integer("body", "durationMs.triggerExecution")} AS duration_ms,
        {extract_integer("body", "numInputRows")} AS input_rows
    FROM query_events WHERE kind = 'progress' AND input_rows > 0)"""
