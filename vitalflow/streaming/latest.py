"""Tables with one current row per key, kept in the state of a streaming query.

A streaming aggregation keeps, per key, the row with the greatest order. Spark stores its state
under the query's checkpoint: each micro-batch adds only the keys it touches, a failed batch leaves
the last committed version in place, and a restart goes on from it. Spark's state reader returns
the rows. A key's rows are merged before the shuffle, so a frequent key doesn't reach one task whole.

The number of state partitions is ``spark.sql.shuffle.partitions`` at the first start and stays.
For tables beyond executor memory set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from vitalflow.streaming.runs import committed_batches


def keep_latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], checkpoint: str) -> DataStreamWriter:
    """A stream writer that keeps, per ``keys``, the one of ``rows`` with the greatest ``order``.

    Deletions must be rows too, so that an older row that arrives later doesn't revive a key.
    The caller picks the trigger and starts it.
    """
    kept = [c for c in rows.columns if c not in keys and c not in order]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*kept), F.struct(*order)).alias("latest"))
    return latest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)


def read_latest(spark: SparkSession, checkpoint: str, schema: T.StructType | str) -> DataFrame:
    """The rows kept by ``keep_latest`` under ``checkpoint`` as of its last committed batch.

    ``schema`` has the columns that were given to it; without a batch there are no rows.
    """
    empty = spark.createDataFrame([], schema)
    if not committed_batches(spark, checkpoint):
        return empty
    state = spark.read.format("statestore").load(checkpoint)
    kept, order = (f"value.{f.name}.*" for f in state.schema["value"].dataType.fields)
    return state.select("key.*", kept, order).select(*empty.columns)
