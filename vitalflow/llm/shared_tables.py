"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalflow.streaming.runs import shared_root

#: Tables that stages of a pipeline have made in this process, and whether one is being built.
_of_stages: list[str] = []
_in_stage = False


@contextmanager
def stage(docs: DataFrame) -> Iterator[None]:
    """A stage of a pipeline, which takes ``docs`` as the one before wrote them.

    What earlier stages left is removed: their intermediate tables, unless ``docs`` is still read
    from one, and shuffle files, which Spark deletes once nothing refers to them.
    """
    global _in_stage
    spark = docs.sparkSession
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    read = docs.inputFiles() if _of_stages else []
    for path in [p for p in _of_stages if not any(p.rsplit("/", 1)[1] in f for f in read)]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _of_stages.remove(path)
    _in_stage = True
    try:
        yield
    finally:
        _in_stage = False


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared one, and read back.

    The copy cuts the lineage, survives lost executors, is computed once however often it
    is read, and gives Spark its true size when it picks a join. The folder outlives the
    call, because the returned DataFrame is lazy; the shared folder's owner expires it, or
    the next ``stage``.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    if _in_stage:
        _of_stages.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
