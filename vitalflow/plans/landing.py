"""Batch jobs over the landing CSV files, held as one row per line.

``landing_lines`` has one row per line of every landing file (``file_name``, ``line_no``,
``line``, ``modified_at``). Line 1 of each file is its header; data lines are the later
lines that are not empty once a trailing carriage return is removed. Splitting and typing
follow ``vitalflow.functions.csv_cells``, the same rules the streaming ingest applies to
the files themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.functions import csv_cells as C
from vitalflow.functions.evaluation import once
from vitalflow.operators import report as R
from vitalflow.plans.observations import RATE_REPORT_SQL
from vitalflow.schemas import OBSERVATION, OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS
from vitalflow.sources.table_store import write_folder
from vitalflow.sources.tables import read_table
from vitalflow.streaming.runs import new_job_dir


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of each file, with the trailing carriage return removed."""
    return (
        lines.where(F.col("line_no") > F.lit(1))
        .withColumn("text", C.strip_line_end("line"))
        .where(F.col("text") != F.lit(""))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines bound by position to the 56 observation columns, typed."""
    kept = data_lines(lines).select("file_name", "line_no", "text")
    cells = once(kept, C.split_cells("text"), "cells")
    return C.type_observations(cells, keep=("file_name", "line_no"))


def parse_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every landing file as a typed observation row, by position."""
    return parse_lines(read_table(spark, tables_dir, "landing_lines"))


def _header_positions(lines: DataFrame) -> DataFrame:
    """One row per file with, per observation column, the 1-based
    position of the cell that header names for it (NULL when it names none)."""
    header = F.regexp_replace(C.strip_line_end("line"), f"^{C.BYTE_ORDER_MARK}", "")
    names = lines.where(F.col("line_no") == F.lit(1)).select(
        "file_name", F.split(header, ",", -1).alias("names"))
    positions = [F.nullif(F.array_position("names", F.lit(c)).cast("int"), F.lit(0)).alias(f"__pos_{c}")
                 for c in OBSERVATION_COLUMNS]
    return names.select("file_name", *positions)


def parse_lines_by_name(lines: DataFrame) -> DataFrame:
    """Data lines bound to observation columns by the names in their file's header."""
    cells = once(data_lines(lines).select("file_name", "line_no", "text"), C.split_cells("text"), "cells")
    joined = cells.drop("text").join(_header_positions(lines), "file_name", "left")
    bound = []
    for f in OBSERVATION.fields:
        cell = F.get("cells", F.col(f"__pos_{f.name}") - 1)
        bound.append(C.typed_cell(cell, f.dataType).alias(f.name))
    return joined.select("file_name", "line_no", *bound)


def parse_landing_csv_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line bound to the columns its file's header names."""
    return parse_lines_by_name(read_table(spark, tables_dir, "landing_lines"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the 56-column schema, with the reason.

    ``cell_count`` when a line has other than 56 cells; else ``bad_value`` when a
    non-empty cell does not convert to its column's type.
    """
    dl = data_lines(lines).select("file_name", "line_no", "line", "text")
    cells = once(dl, C.split_cells("text"), "cells")
    numbers = [F.get("cells", F.lit(i)) for i, f in enumerate(OBSERVATION.fields)
               if isinstance(f.dataType, T.DoubleType)]
    fits = C.numbers_fit(numbers) & C.cell_fits(F.get("cells", F.lit(OBSERVATION_COLUMNS.index("date"))), T.DateType())
    reason = (F.when(F.size("cells") != F.lit(len(OBSERVATION_COLUMNS)), F.lit("cell_count"))
              .when(~fits, F.lit("bad_value")))
    return cells.select("file_name", "line_no", "line", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def load_with_quarantine(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Load the landing lines into ``<out>/loaded`` and set the lines that do not fit the
    schema aside in ``<out>/quarantine``, next to them. Returns both folders."""
    loaded, quarantined = f"{out_dir}/loaded", f"{out_dir}/quarantine"
    write_folder(parse_lines(lines), loaded)
    write_folder(bad_lines(lines), quarantined)
    return loaded, quarantined


def quarantine_bad_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing data lines that do not fit the schema, with the reason.

    The lines are loaded and quarantined into a fresh job folder; the result is the
    quarantine folder as written.
    """
    lines = read_table(spark, tables_dir, "landing_lines")
    _, quarantined = load_with_quarantine(lines, new_job_dir(spark, "load_landing"))
    return spark.read.parquet(quarantined)


def rate_report_from_csv(spark: SparkSession, tables_dir: str,
                         cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """The rate report computed straight from the landing lines."""
    return R.rate_report(parse_landing_csv(spark, tables_dir), cutoff)


# DuckDB statements of the landing rules. Each data line gets a leading comma, so every
# cell match starts at a comma; a quoted cell loses its quotes and its doubled quotes.
_CELL_SQL = ("CASE WHEN starts_with(@c, '\"') THEN replace(CASE WHEN length(@c) > 1 AND ends_with(@c, '\"') "
             "THEN substr(@c, 2, length(@c) - 2) ELSE substr(@c, 2) END, '\"\"', '\"') ELSE @c END")
_DATA_CELLS_SQL = f"""
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?|[^,]*)'),
                        lambda m: {_CELL_SQL.replace("@c", "substr(m, 2)")}) AS cells
  FROM (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
        FROM landing_lines WHERE line_no > 1) l
  WHERE text <> ''
"""
_NUMBER_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _typed_cell_sql(i: int, name: str) -> str:
    cell = f"NULLIF(cells[{i}], '')"
    if name in OBSERVATION_TEXT_COLUMNS:
        return f"{cell} AS {name}"
    if name == "date":
        return (f"CASE WHEN regexp_full_match({cell}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({cell} AS DATE) END AS {name}")
    t = f"trim({cell}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, {_NUMBER_SQL}) OR {t} = 'NaN' "
            f"THEN CAST({t} AS DOUBLE) END AS {name}")


def _cell_bad_sql(i: int, name: str) -> str:
    cell = f"NULLIF(cells[{i}], '')"
    if name in OBSERVATION_TEXT_COLUMNS:
        return "FALSE"
    typed = _typed_cell_sql(i, name).rsplit(" AS ", 1)[0]
    return f"({cell} IS NOT NULL AND ({typed}) IS NULL)"


PARSE_LANDING_CSV_SQL = f"""
SELECT file_name, line_no,
       {", ".join(_typed_cell_sql(i + 1, c) for i, c in enumerate(OBSERVATION_COLUMNS))}
FROM ({_DATA_CELLS_SQL}) d
"""

QUARANTINE_BAD_CSV_ROWS_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line,
         CASE WHEN len(cells) <> {len(OBSERVATION_COLUMNS)} THEN 'cell_count'
              WHEN {" OR ".join(_cell_bad_sql(i + 1, c) for i, c in enumerate(OBSERVATION_COLUMNS))}
                THEN 'bad_value' END AS reason
  FROM ({_DATA_CELLS_SQL}) d
) r
WHERE reason IS NOT NULL
"""

RATE_REPORT_FROM_CSV_SQL = RATE_REPORT_SQL.replace(
    "FROM covid_data", f"FROM ({PARSE_LANDING_CSV_SQL}) AS parsed")

# What the ingest publishes: every data line's 56 columns.
INGESTED_OBSERVATIONS_SQL = f"""
SELECT {", ".join(OBSERVATION_COLUMNS)} FROM ({PARSE_LANDING_CSV_SQL}) p
"""


def _named_cell_sql(name: str) -> str:
    """A column of the header-bound parse: the cell at the position the header names."""
    return _typed_cell_sql(0, name).replace("cells[0]", f"cells[list_position(names, '{name}')]")


PARSE_LANDING_CSV_BY_NAME_SQL = f"""
WITH headers AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ',') AS names
  FROM landing_lines WHERE line_no = 1
)
SELECT d.file_name, d.line_no, {", ".join(_named_cell_sql(c) for c in OBSERVATION_COLUMNS)}
FROM ({_DATA_CELLS_SQL}) d LEFT JOIN headers h ON d.file_name = h.file_name
"""
