"""Query plans for profiling the typed feed: lateness, skew, volume and resent files."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import shared_sql as sql
from landfall.reports import feed as reports
from landfall.reports import resends, sketches
from landfall.sources.tables import load_table
from landfall.storage.scratch import materialize


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per name and count late records that belong to an earlier date."""
    return reports.profile_lateness(_load_feed(spark, data_dir))


LATENESS_PROFILE_SQL = """
WITH delays AS (
    SELECT *, epoch_us(landed_at) - epoch_us(timestamp) AS delay
    FROM feed_records WHERE timestamp IS NOT NULL),
names AS (
    SELECT name, count(*) AS records, count(*) FILTER (delay < 0) AS early_records,
        count(*) FILTER (timestamp::DATE < landed_at::DATE) AS old_partition_records,
        list(delay ORDER BY delay) AS ascending
    FROM delays GROUP BY name)
SELECT * EXCLUDE (ascending),
    ascending[(records * 50 + 99) // 100] AS p50_us,
    ascending[(records * 95 + 99) // 100] AS p95_us,
    ascending[(records * 99 + 99) // 100] AS p99_us, ascending[records] AS max_us
FROM names
"""


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each candidate watermark delay would drop, per arrival date."""
    return reports.compute_watermark_loss(_load_feed(spark, data_dir))


WATERMARK_LOSS_SQL = f"""
WITH fronts AS (
    SELECT *, max(timestamp) OVER (
        ORDER BY landed_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM feed_records WHERE timestamp IS NOT NULL)
SELECT landed_at::DATE AS landed_date, delay_hours, count(*) AS records,
    count(*) FILTER (timestamp < front - to_hours(delay_hours)) AS dropped,
    dropped / records AS dropped_share
FROM (SELECT *, unnest({list(reports.WATERMARK_DELAY_HOURS)}) AS delay_hours FROM fronts)
GROUP BY 1, 2
"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the feed by year, month and day, with total and distinct record counts."""
    return reports.build_calendar_rollup(_load_feed(spark, data_dir))


CALENDAR_ROLLUP_SQL = f"""
SELECT CASE grouping(year, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year, month, day, count(*) AS records,
    count(DISTINCT row(id, name, value, timestamp)) AS distinct_records,
    count(DISTINCT id) AS distinct_ids, sum(value)::BIGINT AS value_sum,
    min(value) AS value_min, max(value) AS value_max
FROM (SELECT *, {sql.date_parts("timestamp")} FROM feed_records) GROUP BY ROLLUP (year, month, day)
"""


def top_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five names by record count in each date partition."""
    return reports.get_top_names_per_day(_load_feed(spark, data_dir))


TOP_NAMES_PER_DAY_SQL = """
WITH sizes AS (
    SELECT timestamp::DATE AS event_date, name, count(*) AS records FROM feed_records GROUP BY ALL),
shares AS (SELECT *, records / sum(records) OVER (PARTITION BY event_date) AS share FROM sizes)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY records DESC, name))::INTEGER AS name_rank,
    name, records, share
FROM shares WHERE name IS NOT NULL QUALIFY name_rank <= 5
"""


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs per day and trailing week from materialized daily sketches."""
    return sketches.distinct_ids(
        materialize(sketches.build_daily_id_sketches(_load_feed(spark, data_dir)))
    )


# Exact counts used to validate the estimates.
EXACT_DISTINCT_IDS_SQL = """
WITH ids AS (
    SELECT id, timestamp::DATE AS event_date FROM feed_records
    WHERE id IS NOT NULL AND timestamp IS NOT NULL)
SELECT event_date, count(*) AS records, count(DISTINCT id) AS day_ids,
    (SELECT count(DISTINCT id) FROM ids week
     WHERE week.event_date BETWEEN ids.event_date - 6 AND ids.event_date) AS week_ids
FROM ids GROUP BY event_date
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ``value`` for each name."""
    return sketches.estimate_value_quantiles(_load_feed(spark, data_dir))


def frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs, such as placeholder values or IDs repeated by retry storms."""
    return sketches.find_frequent_ids(_load_feed(spark, data_dir))


FREQUENT_IDS_SQL = """
SELECT id, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM feed_records WHERE id IS NOT NULL GROUP BY id QUALIFY estimated_records * 1000 >= total_records
"""


def resend_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files into connected components linked by shared records."""
    return resends.cluster_resent_files(_load_feed(spark, data_dir))


RESEND_FAMILIES_SQL = """
WITH RECURSIVE files AS (SELECT file_id, count(*) AS records FROM feed_records GROUP BY ALL),
links AS MATERIALIZED (
    SELECT DISTINCT a.file_id, b.file_id AS other
    FROM feed_records a JOIN feed_records b ON a.id = b.id AND a.timestamp = b.timestamp
        AND a.name IS NOT DISTINCT FROM b.name AND a.value IS NOT DISTINCT FROM b.value),
reach AS (
    SELECT file_id, file_id AS origin FROM files
    UNION
    SELECT other, origin FROM reach JOIN links USING (file_id) WHERE origin < other)
SELECT file_id, family_id, count(*) OVER family AS family_files,
    (sum(records) OVER family)::BIGINT AS family_records
FROM (SELECT file_id, min(origin) AS family_id FROM reach GROUP BY ALL) JOIN files USING (file_id)
WINDOW family AS (PARTITION BY family_id)
"""


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate file pairs by the Jaccard similarity of their ID sets."""
    return resends.find_near_duplicate_files(_load_feed(spark, data_dir))


NEAR_DUPLICATE_FILES_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, id FROM feed_records WHERE id IS NOT NULL))
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared_ids,
    shared_ids / (a.size + b.size - shared_ids) AS similarity
FROM members a JOIN members b ON a.id = b.id AND a.file_id < b.file_id
GROUP BY file_a, file_b, a.size, b.size HAVING similarity >= 0.8
"""


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_records")
