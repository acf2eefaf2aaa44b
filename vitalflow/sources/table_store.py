"""Tables the jobs append to and export from: Parquet folders, or JDBC databases.

Appending a micro-batch is idempotent by batch id, so a batch that is delivered again
after a failure adds nothing:

* ``FileTable`` writes each batch to its own folder ``<path>/<query>-<batch id>``. The
  rows are written to a hidden staging folder first and moved into place in one rename,
  so the folder is the record of the batch id: readers never see a half-written batch,
  and a batch whose folder exists already is not written again. Nothing is deleted.
* ``JdbcTable`` writes the batch, in parallel, to a staging table, then in one database
  transaction moves its rows into the target and records the (query, batch id) pair in a
  ledger table. A batch whose pair is already recorded is skipped. The rows never pass
  through the Spark driver: the database copies them with ``INSERT ... SELECT``.

Exports split a table into ranges of one column that hold about equally many rows, however
unevenly its values are filled. Every row, NULLs included, falls in exactly one range.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class FileTable:
    """A table kept as a folder of Parquet batch folders."""

    path: str


@dataclass(frozen=True)
class JdbcTable:
    """A table of a JDBC database. ``properties`` holds user, password and driver."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    write_partitions: int | None = None
    batch_size: int = 10_000

    @property
    def ledger(self) -> str:
        return f"{self.table}_batches"


Table = FileTable | JdbcTable


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def batch_folder(table: FileTable, query: str, batch_id: int) -> str:
    return f"{table.path.rstrip('/')}/{_safe(query)}-{batch_id:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> bool:
    """Write ``df`` as the Parquet folder ``path`` unless that folder exists already.

    The rows go to a hidden ``_staging`` folder beside ``path`` and are moved into place
    by one rename, so readers (which skip folders starting with ``_``) never see a
    partial folder, and a second write of the same path adds nothing. Returns whether
    this call wrote the folder.
    """
    spark = df.sparkSession
    target, fs = _fs(spark, path)
    if fs.exists(target):
        return False
    staging = f"{target.getParent().toString()}/_staging/{target.getName()}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    fs.mkdirs(target.getParent())
    moved_from, _ = _fs(spark, staging)
    if fs.rename(moved_from, target):
        return True
    if fs.exists(target):  # another attempt at the same write was faster
        return False
    raise OSError(f"could not move {staging} to {path}")


def append_batch(df: DataFrame, table: Table, query: str, batch_id: int) -> bool:
    """Append one micro-batch so that delivering it again adds nothing; returns whether it was written."""
    if isinstance(table, FileTable):
        return write_once(df, batch_folder(table, query, batch_id))
    return _jdbc_append_batch(df, table, query, batch_id)


def _jdbc_props(table: JdbcTable) -> dict[str, str]:
    props = dict(table.properties)
    props.setdefault("batchsize", str(table.batch_size))
    if table.write_partitions is not None:
        props.setdefault("numPartitions", str(table.write_partitions))
    return props


def _jdbc_connection(spark: SparkSession, table: JdbcTable):
    jvm = spark.sparkContext._jvm
    driver = table.properties.get("driver")
    if driver:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(driver)
    props = jvm.java.util.Properties()
    for k, v in table.properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(table.url, props)


def _jdbc_append_batch(df: DataFrame, table: JdbcTable, query: str, batch_id: int) -> bool:
    spark = df.sparkSession
    props = _jdbc_props(table)
    conn = _jdbc_connection(spark, table)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"CREATE TABLE {table.ledger} (query_id VARCHAR(200) NOT NULL, "
                               f"batch_id BIGINT NOT NULL, PRIMARY KEY (query_id, batch_id))")
        except Exception:  # the ledger exists already
            pass
        check = conn.prepareStatement(
            f"SELECT COUNT(*) FROM {table.ledger} WHERE query_id = ? AND batch_id = ?")
        check.setString(1, query)
        check.setLong(2, batch_id)
        rs = check.executeQuery()
        rs.next()
        if rs.getLong(1) > 0:
            return False
        staging = f"{table.table}_stage_{_safe(query)}_{batch_id}"
        df.write.jdbc(table.url, staging, mode="overwrite", properties=props)
        df.limit(0).write.jdbc(table.url, table.table, mode="append", properties=props)
        conn.setAutoCommit(False)
        stmt.executeUpdate(f"INSERT INTO {table.table} SELECT * FROM {staging}")
        mark = conn.prepareStatement(f"INSERT INTO {table.ledger} (query_id, batch_id) VALUES (?, ?)")
        mark.setString(1, query)
        mark.setLong(2, batch_id)
        mark.executeUpdate()
        conn.commit()
        conn.setAutoCommit(True)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        return True
    finally:
        conn.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, and those above it, unless it exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def even_ranges(counts: Iterable[tuple[Any, int]], ranges: int) -> dict[int, Any]:
    """The last value of each range, by the range's number, from 1.

    ``counts`` has each value with its rows. A value belongs to the range that its first row falls
    in when all rows are dealt out evenly, so a range holds less than its share and the rows of
    its last value. Numbers without values are left out; NULLs count for nothing.
    """
    known = sorted((v, n) for v, n in counts if v is not None)
    total, before, last = sum(n for _, n in known), 0, {}
    for value, rows in known:
        last[1 + ranges * before // total] = value
        before += rows
    return last


def range_predicates(column: str, last: dict[int, Any]) -> list[str]:
    """SQL predicates for the ranges of ``even_ranges``, and one for NULLs. The first and the last
    range are open, so that values added since the count are read as well."""
    ends = [_literal(last[number]) for number in sorted(last)][:-1]
    edges = [None, *ends, None]
    sides = [[f"{column} > {low}"] * (low is not None) + [f"{column} <= {high}"] * (high is not None) for low, high in zip(edges, edges[1:])]
    return [f"{column} IS NULL", *(" AND ".join(side) or f"{column} IS NOT NULL" for side in sides)]


def range_number(column: str, last: dict[int, Any]) -> Column:
    """The number of each row's range; 0 for NULLs."""
    number = F.lit(max(last, default=1))
    for n in sorted(last, reverse=True)[1:]:
        number = F.when(F.col(column) <= F.lit(last[n]), n).otherwise(number)
    return F.when(F.col(column).isNull(), 0).otherwise(number)


def export_in_ranges(table: DataFrame, column: str, ranges: int, out_dir: str) -> DataFrame:
    """Write each range of ``table`` to its own folder ``range_no=<n>`` and read all back.

    The driver gets one row per distinct value of ``column``, so take one with few, such as days.
    """
    counts = [tuple(r) for r in table.groupBy(column).count().collect()]
    write_folder(table.withColumn("range_no", range_number(column, even_ranges(counts, ranges))), out_dir, partition_by="range_no")
    schema = T.StructType([*table.schema, T.StructField("range_no", T.IntegerType())])
    return table.sparkSession.read.schema(schema).parquet(out_dir)


def read_table(spark: SparkSession, table: Table, schema: T.StructType | None = None,
               predicate: str | None = None, split_column: str | None = None,
               num_partitions: int = 1) -> DataFrame:
    """Scan a whole table once, optionally with a row predicate pushed into the source.

    A JDBC read with ``split_column`` runs as ``num_partitions`` parallel range queries of about
    equally many rows, and one for NULLs; one query counts the rows of each value before. A file table is read in parallel by
    file splits, and the predicate reaches the Parquet reader as a pushed filter.
    """
    if isinstance(table, FileTable):
        if schema is not None and not path_exists(spark, table.path):
            return spark.createDataFrame([], schema)
        reader = spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(table.path)
        return df.where(predicate) if predicate else df
    props = dict(table.properties)
    if split_column is None or num_partitions <= 1:
        source = table.table if not predicate else \
            f"(SELECT * FROM {table.table} WHERE {predicate}) t"
        return spark.read.jdbc(table.url, source, properties=props)
    kept = f" WHERE {predicate}" if predicate else ""
    counts = spark.read.jdbc(
        table.url,
        f"(SELECT {split_column} AS v, COUNT(*) AS n FROM {table.table}{kept} GROUP BY {split_column}) c",
        properties=props).collect()
    preds = range_predicates(split_column, even_ranges([(r["v"], r["n"]) for r in counts], num_partitions))
    if predicate:
        preds = [f"({p}) AND ({predicate})" for p in preds]
    return spark.read.jdbc(table.url, table.table, predicates=preds, properties=props)



def write_folder(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a frame as a new Parquet folder (an existing one is an error); with
    ``partition_by`` one sub-folder per value (``<column>=<value>``)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
