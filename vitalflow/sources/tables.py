"""Reading the input tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reads are
lazy, so the filters and projections of a job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))
