"""Jobs over keyed value files (``value_lines``) and the ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termforge.catalog.tables import table
from termforge.operators.stats import threshold_counts_per_key
from termforge.operators.filters import THRESHOLD, filter_above
from termforge.operators.medians import exact_median
from termforge.plans.jobs import threshold_job
from termforge.session import fresh_work_dir, spread
from termforge.sinks.files import write_table
from termforge.sources.keyed_values import keyed_values_from_events, keyed_values_quarantine, parse_keyed_values
from termforge.sources.stored import parse_kept_values

_SQL_PREFIX = r"""
WITH f AS (SELECT file_name, line_no, line, string_split(line, ' ') AS raw FROM value_lines),
g AS (SELECT file_name, line_no, line, list_filter(raw, lambda x: x <> '') AS fields FROM f),
p AS (SELECT file_name, line_no, line, fields[1] AS key, fields[-1] AS last_field, len(fields) AS n FROM g),
good AS (SELECT file_name, line_no, key, TRY_CAST(last_field AS BIGINT) AS value FROM p
         WHERE n >= 2 AND regexp_full_match(last_field, '[+-]?[0-9]+') AND TRY_CAST(last_field AS BIGINT) IS NOT NULL),
bad AS (SELECT file_name, line_no, line FROM p
        WHERE NOT (n >= 2 AND regexp_full_match(last_field, '[+-]?[0-9]+') AND TRY_CAST(last_field AS BIGINT) IS NOT NULL))
"""


def _value_lines(spark, tables_dir):
    return spread(table(spark, tables_dir, "value_lines"), "file_name", "line_no")


def parse_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, line_no, key, value) of well-formed keyed value lines; malformed lines quarantined."""
    lines = _value_lines(spark, tables_dir)
    write_table(keyed_values_quarantine(lines), fresh_work_dir(spark, "values-quarantine"))
    return parse_keyed_values(lines).select("file_name", "line_no", "key", "value")


READ_KEYED_VALUES_SQL = _SQL_PREFIX + "SELECT file_name, line_no, key, value FROM good"


def quarantine_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed value lines without a key and an integer last field, in their own table."""
    path = write_table(keyed_values_quarantine(_value_lines(spark, tables_dir)), fresh_work_dir(spark, "values-quarantine"))
    return spark.read.parquet(path).select("file_name", "line_no", "line")


KEYED_VALUES_QUARANTINE_SQL = _SQL_PREFIX + "SELECT file_name, line_no, line FROM bad"


def run_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every keyed value above 30 and write ``key<TAB>value`` lines; returns the written lines."""
    work = fresh_work_dir(spark, "threshold-job")
    threshold_job(_value_lines(spark, tables_dir), f"{work}/out", THRESHOLD, f"{work}/quarantine")
    return spark.read.text(f"{work}/out", lineSep="\n").withColumnRenamed("value", "line")


THRESHOLD_JOB_SQL = _SQL_PREFIX + "SELECT key || chr(9) || value AS line FROM good WHERE value > 30"


def read_kept_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the threshold job and import its stored output as (key, value)."""
    return parse_kept_values(run_threshold_job(spark, tables_dir))


READ_KEPT_VALUES_SQL = _SQL_PREFIX + "SELECT key, value FROM good WHERE value > 30"


def median_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, n_values, median): the exact median of every key's values."""
    return exact_median(parse_keyed_values(_value_lines(spark, tables_dir)))


MEDIAN_PER_KEY_SQL = _SQL_PREFIX + """,
s AS (SELECT key, list(value::HUGEINT ORDER BY value) AS v FROM good GROUP BY key)
SELECT key, len(v) AS n_values, (v[(len(v) + 1) // 2] + v[len(v) // 2 + 1])::DOUBLE / 2 AS median FROM s
"""


def value_counts_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: values read, values above 30 and the largest value."""
    return threshold_counts_per_key(parse_keyed_values(_value_lines(spark, tables_dir)), THRESHOLD)


THRESHOLD_COUNTS_PER_KEY_SQL = _SQL_PREFIX + """
SELECT key, count(*) AS n_values, count(*) FILTER (WHERE value > 30) AS n_above, max(value) AS max_value FROM good GROUP BY key
"""


def events_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed values (user_id, floor(value)) of the events table strictly above 30."""
    events = table(spark, tables_dir, "events").select("user_id", "value")
    return filter_above(keyed_values_from_events(events), THRESHOLD)


FILTER_ABOVE_SQL = """
SELECT user_id::VARCHAR AS key, floor(value)::BIGINT AS value FROM events
WHERE user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND isfinite(value)
  AND value >= -9223372036854775808.0 AND value < 9223372036854775808.0 AND floor(value) > 30
"""
