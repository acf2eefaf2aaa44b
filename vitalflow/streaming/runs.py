"""Run control for streaming queries: where their state lives, and draining them.

Every streaming query gets a stable checkpoint folder under a job folder, so a restart of
the same job resumes where the last run committed instead of reading its input again.
Job folders sit under the session's ``spark.checkpoint.dir``, the folder a cluster shares
between driver and executors.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that the driver and all "
            "executors share"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/vitalflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def checkpoint_for(job_dir: str, query_name: str) -> str:
    """The stable checkpoint folder of one named query of a job."""
    return f"{job_dir}/checkpoints/{query_name}"


def committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """The numbers of the micro-batches that a query has committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = (s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else ()
    return sorted(int(n) for n in names if n.isdigit())


def batch_source(batch: DataFrame, job: str) -> str:
    """Names whose micro-batch this is: ``job`` and the id that the query keeps in its checkpoint.

    Batch numbers start at 0 in every new checkpoint, so a number alone doesn't tell the
    batches of two runs apart. Call it inside ``foreachBatch``.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("no streaming query runs here")
    return f"{job}_{query}"


_LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
_RENAMING_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_logs(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams started and drained inside write the logs of a local checkpoint folder faster.

    Spark writes three log files for every micro-batch. On a local disk its usual writer starts
    ten processes for each, eight of them to look for symbolic links; the one set here starts
    two. Both write a temporary file and rename it. On other file systems, where only the
    usual writer's renames are atomic, and if the session names a writer, nothing changes.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if not local or spark.conf.get(_LOG_WRITER, None):
        yield
        return
    spark.conf.set(_LOG_WRITER, _RENAMING_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(_LOG_WRITER)


class DrainTimeout(RuntimeError):
    """A streaming query did not drain its input within the allowed time."""


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; a timeout is an error.

    The query is stopped before the error is raised, so no stream is left running.
    """
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else \
        query.awaitTermination()
    if finished is False:
        query.stop()
        raise DrainTimeout(f"query {query.name or query.id} did not drain in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error
    return query
