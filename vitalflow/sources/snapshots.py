"""Snapshots of a table, kept with a digest for each range of keys.

``path`` holds ``columns`` (an empty table with the snapshot's schema), ``rows`` (a folder for each
range) and ``digests``. Digests are written last, so a snapshot that was cut short can't be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators.changes import OBSERVATION_KEY, capture_changes
from vitalflow.operators.digests import differing_parts, part_digests

#: The range of an observation: its month.
MONTHS = "coalesce(date_format(date, 'yyyy-MM'), 'none')"


def save_snapshot(rows: DataFrame, path: str, ranges: str = MONTHS) -> None:
    """Writes ``rows`` to ``path``, which must not hold a snapshot yet.

    ``ranges`` is an SQL expression over the key that names each row's range, never NULL. Each
    range becomes a folder, so it should have few values. Large ranges are written by several tasks.
    """
    placed = rows.withColumn("key_range", F.expr(ranges).cast("string"))
    placed.limit(0).write.parquet(f"{path}/columns")
    placed.hint("rebalance", F.col("key_range")).write.partitionBy("key_range").parquet(f"{path}/rows")
    saved = read_snapshot(rows.sparkSession, path)
    part_digests(saved, F.col("key_range"), rows.columns).coalesce(1).write.parquet(f"{path}/digests")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a snapshot, with ``key_range``."""
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")


def changes_between(spark: SparkSession, old: str, new: str, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Net row-level changes from one saved snapshot to another (see ``changes.capture_changes``).

    Only ranges whose digests differ are read. Their names come to the driver, which lists
    their folders anyway. Both snapshots need the same columns and ranges.
    """
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    changed = [r["part"] for r in differing_parts(*digests).collect()]
    before, after = (read_snapshot(spark, path).where(F.col("key_range").isin(changed)) for path in (old, new))
    if set(before.columns) != set(after.columns):
        raise ValueError(f"snapshots differ in columns: {sorted(set(before.columns) ^ set(after.columns))}")
    return capture_changes(before, after, key, [c for c in after.columns if c != "key_range"])
