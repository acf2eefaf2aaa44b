"""Batch jobs over the change topics of the watched observation table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.functions.json_codec import decode_observations, to_values
from vitalflow.operators import changes as C
from vitalflow.operators import report as R
from vitalflow.operators.described_changes import schema_changes
from vitalflow.plans.observations import RATE_REPORT_SQL
from vitalflow.schemas import OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS
from vitalflow.sources.snapshots import changes_between, save_snapshot
from vitalflow.sources.table_store import write_folder
from vitalflow.sources.tables import read_table
from vitalflow.sources.topics import FileTopics, read_topic, write_topic_batch
from vitalflow.streaming.runs import new_job_dir

WATCHED_TABLE = "covid_data"
SCHEMA_CHANGE = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("old_type", T.StringType()),
    T.StructField("new_type", T.StringType()),
])


def table_changes(spark: SparkSession, tables_dir: str, images: str | None = "typed") -> DataFrame:
    """Decoded change events of every captured table (see ``changes.decode_changes``)."""
    messages = C.change_topics(read_table(spark, tables_dir, "messages"))
    return C.decode_changes(messages, images=images)


def route_changes_by_table(spark: SparkSession, tables_dir: str,
                           tables: Sequence[str] = (WATCHED_TABLE,),
                           prefix: str = "covid") -> DataFrame:
    """Changes of allow-listed tables, each with the topic it is routed to."""
    return C.route_changes(table_changes(spark, tables_dir, images=None), tables, prefix)


def current_state(spark: SparkSession, tables_dir: str, table: str = WATCHED_TABLE) -> DataFrame:
    """Current state of a captured table folded from its change log (lazy)."""
    changes = table_changes(spark, tables_dir).where(F.col("table") == F.lit(table))
    return C.apply_changes(changes)


def apply_change_log(spark: SparkSession, tables_dir: str, table: str = WATCHED_TABLE) -> DataFrame:
    """Current state of the watched table rebuilt from its change log, written as a
    table in a fresh job folder and read back."""
    out = f"{new_job_dir(spark, 'current_state')}/{table}"
    write_folder(current_state(spark, tables_dir, table), out)
    return spark.read.parquet(out)


def captured_schema_changes(spark: SparkSession, tables_dir: str, topic: str = "schema-changes.postgres") -> DataFrame:
    """Which columns of the captured tables appeared, vanished or changed their type.

    The events are published to ``topic`` of a fresh job folder and read back from it.
    """
    topics = FileTopics(f"{new_job_dir(spark, 'schema_changes')}/topics")
    write_topic_batch(to_values(schema_changes(read_table(spark, tables_dir, "table_changes"))), topics, topic)
    return decode_observations(read_topic(spark, topics, topic, stream=False), schema=SCHEMA_CHANGE)


def row_history_from_change_log(spark: SparkSession, tables_dir: str, table: str = WATCHED_TABLE) -> DataFrame:
    """Every version of the watched table's rows with the span of changes it held for,
    written as a table in a fresh job folder and read back."""
    out = f"{new_job_dir(spark, 'row_history')}/{table}"
    write_folder(C.row_versions(table_changes(spark, tables_dir).where(F.col("table") == F.lit(table))), out)
    return spark.read.parquet(out)


def verify_change_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on which the watched table and the state rebuilt from its change log disagree."""
    return C.disagreements(read_table(spark, tables_dir, WATCHED_TABLE), current_state(spark, tables_dir))


def change_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct set of row fields per captured table and where it first appears."""
    return C.schema_history(table_changes(spark, tables_dir, images="raw"))


def report_from_change_log(spark: SparkSession, tables_dir: str,
                           cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """The rate report over the current state rebuilt from the change log."""
    return R.rate_report(current_state(spark, tables_dir), cutoff)


def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net changes of the watched table from its earlier snapshot to its current one."""
    old = read_table(spark, tables_dir, "covid_data_prev")
    new = read_table(spark, tables_dir, "covid_data")
    return C.capture_changes(old, new)


def changes_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same changes from saved snapshots, of which only the months that differ are read.

    A daily job saves one snapshot a day and compares it with that of the day before.
    """
    job = new_job_dir(spark, "snapshots")
    for name in ("covid_data_prev", "covid_data"):
        save_snapshot(read_table(spark, tables_dir, name), f"{job}/{name}")
    return changes_between(spark, f"{job}/covid_data_prev", f"{job}/covid_data")


ROUTE_CHANGES_SQL = """
WITH messages_text AS (
  SELECT decode(value) AS v FROM messages
  WHERE starts_with(topic, 'covid.public.') AND value IS NOT NULL
), envelopes AS (
  SELECT CASE WHEN json_extract(v::JSON, '$.payload.op') IS NOT NULL
              THEN json_extract(v::JSON, '$.payload') ELSE v::JSON END AS e
  FROM messages_text WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
)
SELECT DISTINCT
       'covid.' || json_extract_string(e, '$.source.schema') || '.' || json_extract_string(e, '$.source.table') AS topic,
       json_extract_string(e, '$.source.table') AS "table",
       CAST(json_extract(e, '$.source.lsn') AS BIGINT) AS seq,
       json_extract_string(e, '$.op') AS op
FROM envelopes
WHERE json_extract_string(e, '$.source.table') = 'covid_data'
  AND json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd')
  AND json_extract(e, '$.source.lsn') IS NOT NULL
"""


def _image_column_sql(name: str) -> str:
    """DuckDB expression for one observation column of the JSON after image ``img``."""
    if name == "date":
        return "DATE '1970-01-01' + CAST(json_extract(img, '$.date') AS INTEGER) AS date"
    if name in OBSERVATION_TEXT_COLUMNS:
        return f"json_extract_string(img, '$.{name}') AS {name}"
    return f"TRY_CAST(json_extract_string(img, '$.{name}') AS DOUBLE) AS {name}"


# The current state: per (location, date) the greatest-lsn change of covid_data wins,
# deletes remove the key; the 56 columns are read from the winning after image.
APPLY_CHANGE_LOG_SQL = f"""
WITH messages_text AS (
  SELECT decode(value) AS v FROM messages
  WHERE starts_with(topic, 'covid.public.') AND value IS NOT NULL
), envelopes AS (
  SELECT CASE WHEN json_extract(v::JSON, '$.payload.op') IS NOT NULL
              THEN json_extract(v::JSON, '$.payload') ELSE v::JSON END AS e
  FROM messages_text WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
), changes AS (
  SELECT CAST(json_extract(e, '$.source.lsn') AS BIGINT) AS seq,
         json_extract_string(e, '$.op') AS op,
         json_extract(e, '$.after') AS img,
         CASE WHEN json_extract_string(e, '$.op') = 'd' THEN json_extract(e, '$.before')
              ELSE json_extract(e, '$.after') END AS key_image
  FROM envelopes
  WHERE json_extract_string(e, '$.source.table') = 'covid_data'
    AND json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd')
    AND json_extract(e, '$.source.lsn') IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY json_extract_string(key_image, '$.location'),
                   CAST(json_extract(key_image, '$.date') AS INTEGER)
      ORDER BY seq DESC) AS rn
  FROM changes
)
SELECT {", ".join(_image_column_sql(c) for c in OBSERVATION_COLUMNS)}, seq
FROM ranked
WHERE rn = 1 AND op <> 'd'
"""

REPORT_FROM_CHANGE_LOG_SQL = RATE_REPORT_SQL.replace(
    "FROM covid_data", f"FROM ({APPLY_CHANGE_LOG_SQL}) AS current_state")


# Each distinct sorted set of row-image field names per table, with the smallest lsn
# that has it and how many distinct lsns have it.
CHANGE_SCHEMA_HISTORY_SQL = """
WITH messages_text AS (
  SELECT decode(value) AS v FROM messages
  WHERE starts_with(topic, 'covid.public.') AND value IS NOT NULL
), envelopes AS (
  SELECT CASE WHEN json_extract(v::JSON, '$.payload.op') IS NOT NULL
              THEN json_extract(v::JSON, '$.payload') ELSE v::JSON END AS e
  FROM messages_text WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
), changes AS (
  SELECT json_extract_string(e, '$.source.table') AS "table",
         CAST(json_extract(e, '$.source.lsn') AS BIGINT) AS seq,
         COALESCE(CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN json_extract(e, '$.after') END,
                  CASE WHEN json_type(e, '$.before') = 'OBJECT' THEN json_extract(e, '$.before') END) AS image
  FROM envelopes
  WHERE json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd')
    AND json_extract(e, '$.source.lsn') IS NOT NULL
)
SELECT "table", list_sort(json_keys(image)) AS fields, MIN(seq) AS first_seq,
       COUNT(DISTINCT seq) AS changes
FROM changes
WHERE image IS NOT NULL
GROUP BY 1, 2
"""
