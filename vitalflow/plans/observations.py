"""Batch jobs over the observation table and the observation topic.

Each job takes a Spark session and the folder of input tables and returns a lazy
DataFrame. DuckDB SQL that states the same result sits beside a job where SQL can say it;
the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import json_codec as J
from vitalflow.operators import report as R
from vitalflow.schemas import OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS
from vitalflow.sources.table_store import FileTable, export_in_ranges, write_folder
from vitalflow.sources.table_store import read_table as read_store
from vitalflow.sources.tables import read_table, table_path
from vitalflow.streaming.runs import new_job_dir

OBSERVATION_TOPIC = "covid"


def rate_report(spark: SparkSession, tables_dir: str,
                cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """The rate report over every row of the observation table."""
    return R.rate_report(read_table(spark, tables_dir, "covid_data"), cutoff)


def monthly_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases, deaths, vaccinations and the mortality rate by country and month."""
    return R.country_months(read_table(spark, tables_dir, "covid_data"))


MONTHLY_COUNTRY_SUMMARY_SQL = """
WITH days AS (
  SELECT iso_code, location, date, MAX(CASE WHEN NOT isnan(new_cases) THEN new_cases END) AS c,
         MAX(CASE WHEN NOT isnan(new_deaths) THEN new_deaths END) AS d,
         MAX(CASE WHEN NOT isnan(new_vaccinations) THEN new_vaccinations END) AS v
  FROM covid_data
  WHERE date >= DATE '2020-03-01' AND iso_code IS NOT NULL AND location IS NOT NULL
  GROUP BY ALL
)
SELECT iso_code, CAST(date_trunc('month', date) AS DATE) AS month, SUM(c) AS new_cases,
       SUM(d) AS new_deaths, SUM(v) AS new_vaccinations,
       SUM(d) / NULLIF(SUM(c), 0) * 100 AS mortality_rate
FROM days GROUP BY ALL
"""


def report_with_quarantine(observations: DataFrame, out_dir: str,
                           cutoff: dt.date | str = R.REPORT_CUTOFF) -> tuple[str, str]:
    """Write the rate report of the usable rows to ``<out>/report`` and the unusable rows,
    with their reason, to ``<out>/quarantine``. Returns both folders.

    Rows dated before ``cutoff`` are in neither.
    """
    report, quarantined = f"{out_dir}/report", f"{out_dir}/quarantine"
    write_folder(R.rate_report(observations.where(R.unusable_reason().isNull()), cutoff), report)
    asked_for = F.col("date").isNull() | (F.col("date") >= F.lit(cutoff))
    unusable = observations.where(asked_for).withColumn("reason", R.unusable_reason()).where("reason IS NOT NULL")
    write_folder(unusable, quarantined)
    return report, quarantined


def report_rows_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's input rows that can't be used, each with a reason."""
    rows = read_table(spark, tables_dir, "covid_data_unchecked").select(*OBSERVATION_COLUMNS)
    _, quarantined = report_with_quarantine(rows, new_job_dir(spark, "checked_report"))
    return spark.read.parquet(quarantined)


REPORT_ROWS_QUARANTINED_SQL = r"""
SELECT * FROM (
  SELECT *, CASE WHEN date IS NULL THEN 'no_date'
                 WHEN location IS NULL OR regexp_full_match(location, '[\s\p{Z}]*') THEN 'no_location'
                 WHEN isnan(total_cases) OR isnan(total_deaths) OR isnan(total_vaccinations) THEN 'nan_total'
            END AS reason
  FROM covid_data_unchecked WHERE date IS NULL OR date >= DATE '2020-03-01') r
WHERE reason IS NOT NULL
"""


RATE_REPORT_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, new_deaths,
       (total_deaths / NULLIF(total_cases, 0)) * 100 AS mortality_rate,
       (total_deaths / NULLIF((median_age / 100) * (population - total_deaths), 0)) * 100
         AS death_percentage_median_age,
       (total_deaths / NULLIF((aged_65_older / 100) * (population - total_deaths), 0)) * 100
         AS death_percentage_aged_65_older,
       (total_deaths / NULLIF((aged_70_older / 100) * (population - total_deaths), 0)) * 100
         AS death_percentage_aged_70_older,
       total_vaccinations, people_vaccinated, new_vaccinations,
       (people_vaccinated / NULLIF(population - total_deaths, 0)) * 100 AS vaccination_rate,
       population
FROM covid_data
WHERE date >= DATE '2020-03-01'
"""


def cohort_sizes(spark: SparkSession, tables_dir: str,
                 cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """Living population and the three cohort sizes for each kept observation."""
    return R.cohort_sizes(read_table(spark, tables_dir, "covid_data"), cutoff)


COHORT_SIZES_SQL = """
SELECT location, date,
       population - total_deaths AS living,
       (median_age / 100) * (population - total_deaths) AS people_median_age,
       (aged_65_older / 100) * (population - total_deaths) AS people_aged_65_older,
       (aged_70_older / 100) * (population - total_deaths) AS people_aged_70_older
FROM covid_data
WHERE date >= DATE '2020-03-01'
"""


def observations_since_cutoff(spark: SparkSession, tables_dir: str,
                              cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """All 56 observation columns of the rows dated on or after ``cutoff``."""
    obs = read_table(spark, tables_dir, "covid_data").select(*OBSERVATION_COLUMNS)
    return R.since(obs, cutoff)


OBSERVATIONS_SINCE_CUTOFF_SQL = """
SELECT * FROM covid_data WHERE date >= DATE '2020-03-01'
"""


def encode_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation row serialized as the JSON message value the ingest publishes."""
    obs = read_table(spark, tables_dir, "covid_data").select(*OBSERVATION_COLUMNS)
    return J.to_values(obs)


def topic_records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """The stored records of one topic; the topic filter is pushed into the scan."""
    return read_table(spark, tables_dir, "messages").where(F.col("topic") == F.lit(topic))


def decode_topic_observations(spark: SparkSession, tables_dir: str,
                              topic: str = OBSERVATION_TOPIC) -> DataFrame:
    """Every message of the observation topic decoded into the 56 typed columns."""
    msgs = topic_records(spark, tables_dir, topic)
    return J.decode_observations(msgs, "value", keep=("partition", "offset"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str,
                            topic: str = OBSERVATION_TOPIC) -> DataFrame:
    """Messages of the observation topic whose value cannot be used, with the reason."""
    msgs = topic_records(spark, tables_dir, topic)
    text = J.decode_text("value")
    values = msgs.select("partition", "offset", text.alias("value"))
    return J.message_problems(values).where(F.col("reason").isNotNull())


def inspect_topic_text(spark: SparkSession, tables_dir: str,
                       topic: str = OBSERVATION_TOPIC) -> DataFrame:
    """Each message of one topic with its key and value as UTF-8 text."""
    msgs = topic_records(spark, tables_dir, topic)
    return msgs.select("partition", "offset",
                       J.decode_text("key").alias("key"), J.decode_text("value").alias("value"))


def _exported(spark: SparkSession, tables_dir: str, ranges: int, predicate: str | None = None) -> DataFrame:
    table = read_store(spark, FileTable(table_path(tables_dir, "covid_data")), predicate=predicate)
    return export_in_ranges(table.select(*OBSERVATION_COLUMNS), "date", ranges, f"{new_job_dir(spark, 'export')}/covid_data")


def export_table_parallel(spark: SparkSession, tables_dir: str, predicate: str | None = None,
                          num_partitions: int = 8) -> DataFrame:
    """The whole observation table, read once and exported in date ranges of even size; a
    predicate reaches the source."""
    return _exported(spark, tables_dir, num_partitions, predicate).select(*OBSERVATION_COLUMNS)


def export_table_in_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Export the observation table in date ranges of even size and list them as written."""
    exported = _exported(spark, tables_dir, ranges)
    return exported.groupBy("range_no").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("rows"))


EXPORT_RANGES_SQL = """
WITH days AS (SELECT date, COUNT(*) AS n FROM covid_data GROUP BY date),
placed AS (
  SELECT date, n, COALESCE(SUM(n) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b, SUM(n) OVER () AS total
  FROM days WHERE date IS NOT NULL
),
ranged AS (
  SELECT CAST(1 + 16 * b // total AS INTEGER) AS range_no, date, n FROM placed
  UNION ALL SELECT 0, date, n FROM days WHERE date IS NULL
)
SELECT range_no, MIN(date) AS first_date, MAX(date) AS last_date, CAST(SUM(n) AS BIGINT) AS rows FROM ranged GROUP BY range_no
"""


EXPORT_TABLE_SQL = """
SELECT * FROM covid_data
"""


INSPECT_TOPIC_TEXT_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM messages
WHERE topic = 'covid'
"""


def _decoded_column_sql(name: str) -> str:
    """DuckDB expression for one observation column of the JSON object ``j``: strings as
    they are, numbers only from JSON numbers or NaN/Infinity strings, dates only from
    yyyy-mm-dd strings."""
    path = f"'$.{name}'"
    if name in OBSERVATION_TEXT_COLUMNS:
        return f"json_extract_string(j, {path}) AS {name}"
    if name == "date":
        return (f"CASE WHEN json_type(j, {path}) = 'VARCHAR' AND "
                f"regexp_full_match(json_extract_string(j, {path}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(json_extract_string(j, {path}) AS DATE) END AS {name}")
    return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) "
            f"WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) IN "
            f"('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(j, {path}) AS DOUBLE) "
            f"END AS {name}")


# Every message of topic covid decoded by field name; a value that is not one JSON object
# gives NULL in every column.
DECODE_TOPIC_OBSERVATIONS_SQL = f"""
SELECT "partition", "offset", {", ".join(_decoded_column_sql(c) for c in OBSERVATION_COLUMNS)}
FROM (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM messages WHERE topic = 'covid'
) m
"""

# The rate report over the decoded messages of topic covid.
REPORT_OF_TOPIC_SQL = RATE_REPORT_SQL.replace(
    "FROM covid_data", f"FROM ({DECODE_TOPIC_OBSERVATIONS_SQL}) AS decoded")

# The report rows an incremental republish since 2024-01-01 publishes.
REPORT_OF_TOPIC_SINCE_2024_SQL = REPORT_OF_TOPIC_SQL.replace(
    "WHERE date >= DATE '2020-03-01'", "WHERE date >= DATE '2024-01-01'")


def _field_bad_sql(name: str) -> str:
    """DuckDB condition: the field of ``j`` is present, not null, and of a wrong JSON type."""
    path = f"'$.{name}'"
    kind = f"json_type(j, {path})"
    if name in OBSERVATION_TEXT_COLUMNS:
        return f"({kind} NOT IN ('VARCHAR', 'NULL'))"
    if name == "date":
        return (f"({kind} <> 'NULL' AND NOT ({kind} = 'VARCHAR' AND "
                f"regexp_full_match(json_extract_string(j, {path}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
                f"TRY_CAST(json_extract_string(j, {path}) AS DATE) IS NOT NULL))")
    return (f"({kind} NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') AND NOT ({kind} = 'VARCHAR' "
            f"AND json_extract_string(j, {path}) IN ('NaN', 'Infinity', '-Infinity')))")


# Messages of topic covid that cannot be used as an observation, with the reason.
QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT "partition", "offset", value, reason FROM (
  SELECT "partition", "offset", value,
         CASE WHEN j IS NULL THEN 'not_object'
              WHEN {" OR ".join(f"COALESCE({_field_bad_sql(c)}, FALSE)" for c in OBSERVATION_COLUMNS)}
                THEN 'bad_field'
              WHEN json_extract_string(j, '$.date') IS NULL THEN 'no_date'
         END AS reason
  FROM (
    SELECT "partition", "offset", decode(value) AS value,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                     AND json_type(decode(value)::JSON) = 'OBJECT'
                THEN decode(value)::JSON END AS j
    FROM messages WHERE topic = 'covid'
  ) m
) r
WHERE reason IS NOT NULL
"""
