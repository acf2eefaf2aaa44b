"""The data path as four streaming and batch jobs, and the whole chain.

::

    landing CSV files --ingest--> topic covid --transform--> report table
        --republish--> topic covid_new_rate --inspect--> console

* **ingest** watches the landing folder, admits one file per micro-batch, oldest
  modification time first, binds cells by position to the 56 observation columns and
  publishes each row as a JSON message with a NULL key.
* **transform** reads topic ``covid`` from the earliest offset, decodes the
  observations, computes the rate report and appends each micro-batch to the report
  table exactly once.
* **republish** scans the report table (optionally past a date, with the predicate
  pushed into the scan) and publishes every row as a JSON message.
* **inspect** reads a topic from the earliest offset and prints each micro-batch's key
  and value as text, without truncation.

Each streaming job has a stable checkpoint per query under its job folder, so a restart
resumes after the last committed micro-batch, and by default it drains what is
available and stops; a drain that does not finish in time is an error.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import csv_cells as C
from vitalflow.functions import json_codec as J
from vitalflow.functions.evaluation import once
from vitalflow.operators import report as R
from vitalflow.schemas import REPORT, REPORT_COLUMNS, REPORT_INPUT
from vitalflow.sources import table_store as S
from vitalflow.sources.topics import FileTopics, Topics, read_topic, write_topic_batch, write_topic_stream
from vitalflow.sources.tables import table_path
from vitalflow.streaming.runs import batch_source, checkpoint_for, drain, new_job_dir, quick_local_logs

OBSERVATION_TOPIC = "covid"
REPORT_TOPIC = "covid_new_rate"
REPORT_TABLE_QUERY = "transform"
# Landing files may arrive long after files with later names; never age them out.
LANDING_MAX_FILE_AGE = "36500d"


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines without the first of each file. A task reads its parts of files one after another."""
    before = None
    for batch in batches:
        kept = []
        for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            kept.append(start > 0 or (file, start) == before)
            before = file, start
        yield pa.RecordBatch.from_arrays([batch.column("line").filter(pa.array(kept, pa.bool_()))], ["line"])


def read_landing_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder's data lines as a stream of ``cells``, one file per batch.

    All lines but each file's first are data, also those of nothing but spaces; empty ones
    aren't. Large files are read in parts by several tasks.
    """
    lines = (
        spark.readStream.format("text").option("lineSep", "\n")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("latestFirst", "false")
        .option("maxFileAge", LANDING_MAX_FILE_AGE)
        .load(landing_dir)
    )
    placed = lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    text = placed.mapInArrow(_without_headers, "line string").select(C.strip_line_end("line").alias("text")).where(F.col("text") != F.lit(""))
    return once(text, C.split_cells("text"), "cells")


def ingest(spark: SparkSession, landing_dir: str, topics: Topics, job_dir: str,
           continuous: bool = False, max_files_per_trigger: int = 1,
           timeout_s: float | None = None):
    """Publish every landing data line to topic ``covid`` as one JSON message."""
    rows = C.type_observations(read_landing_stream(spark, landing_dir, max_files_per_trigger))
    values = J.to_values(rows)
    checkpoint = checkpoint_for(job_dir, "ingest")
    writer = write_topic_stream(values, topics, OBSERVATION_TOPIC, checkpoint)
    if continuous:
        return writer.start()
    with quick_local_logs(spark, checkpoint):
        return drain(writer.trigger(availableNow=True).start(), timeout_s)


def report_input(messages: DataFrame) -> DataFrame:
    """The columns that the report reads, decoded from observation messages."""
    text = messages.select(J.decode_text("key").alias("key"), J.decode_text("value").alias("value"))
    return J.decode_observations(text, "value", schema=REPORT_INPUT)


def report_stream(spark: SparkSession, topics: Topics, max_per_trigger: int | None = None,
                  cutoff: dt.date | str = R.REPORT_CUTOFF) -> DataFrame:
    """The rate report over topic ``covid`` read as a stream from the earliest offset.

    Key and value bytes are read as UTF-8 text; the key is not used. Only the 13 columns
    the report reads are decoded from the value.
    """
    messages = read_topic(spark, topics, OBSERVATION_TOPIC, stream=True,
                          max_per_trigger=max_per_trigger)
    return R.rate_report(report_input(messages), cutoff)


def transform(spark: SparkSession, topics: Topics, table: S.Table, job_dir: str,
              max_per_trigger: int | None = None, timeout_s: float | None = None,
              continuous: bool = False):
    """Append the rate report of topic ``covid`` to the report table, batch by batch."""
    report = report_stream(spark, topics, max_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        S.append_batch(batch, table, batch_source(batch, REPORT_TABLE_QUERY), batch_id)

    writer = (report.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint_for(job_dir, "transform")))
    if continuous:
        return writer.start()
    return drain(writer.trigger(availableNow=True).start(), timeout_s)


def read_report_table(spark: SparkSession, table: S.Table, since: dt.date | str | None = None,
                      split_column: str | None = "date", num_partitions: int = 8) -> DataFrame:
    """The report table with its own schema; ``since`` keeps rows dated on or after it."""
    predicate = None
    if since is not None:
        day = dt.date.fromisoformat(since) if isinstance(since, str) else since
        predicate = f"date >= DATE '{day.isoformat()}'"
    df = S.read_table(spark, table, schema=REPORT, predicate=predicate,
                      split_column=split_column, num_partitions=num_partitions)
    return df.select(*REPORT_COLUMNS)


def republish(spark: SparkSession, table: S.Table, topics: Topics,
              since: dt.date | str | None = None, sequence: int | None = None) -> None:
    """Publish the report table (or its rows past ``since``) to topic ``covid_new_rate``."""
    rows = read_report_table(spark, table, since)
    write_topic_batch(J.to_values(rows), topics, REPORT_TOPIC, sequence=sequence)


def republish_table(spark: SparkSession, table: S.Table, topics: Topics, topic: str,
                    predicate: str | None = None, split_column: str | None = None,
                    num_partitions: int = 1) -> None:
    """Publish a whole table, or its rows that meet ``predicate``, to ``topic``.

    Every row becomes one JSON message with the table's own columns and a NULL key.
    """
    rows = S.read_table(spark, table, predicate=predicate, split_column=split_column, num_partitions=num_partitions)
    write_topic_batch(J.to_values(rows), topics, topic)


def republish_tables(spark: SparkSession, tables_dir: str,
                     tables: Sequence[str] = ("covid_data", "messages", "stored_docs")) -> DataFrame:
    """Publish each table to the topic of its name; returns the published topics and values."""
    topics = FileTopics(f"{new_job_dir(spark, 'republish_tables')}/topics")
    for name in tables:
        republish_table(spark, S.FileTable(table_path(tables_dir, name)), topics, name)
    return read_topic(spark, topics, list(tables), stream=False).select("topic", J.decode_text("value").alias("value"))


def topic_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes of topic records as UTF-8 text."""
    return messages.select("partition", "offset",
                           J.decode_text("key").alias("key"), J.decode_text("value").alias("value"))


def inspect(spark: SparkSession, topics: Topics, job_dir: str, topic: str = REPORT_TOPIC,
            output: S.FileTable | None = None, num_rows: int = 20,
            timeout_s: float | None = None):
    """Print each micro-batch of a topic's key and value as text, untruncated.

    With ``output`` every batch is also kept as a file table, so the printed rows can be
    read back whole.
    """
    text = topic_text(read_topic(spark, topics, topic, stream=True))

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.show(num_rows, truncate=False)
        if output is not None:
            S.append_batch(batch, output, batch_source(batch, f"inspect_{topic}"), batch_id)

    writer = (text.writeStream.outputMode("append").foreachBatch(show)
              .option("checkpointLocation", checkpoint_for(job_dir, f"inspect_{topic}")))
    return drain(writer.trigger(availableNow=True).start(), timeout_s)


def console_preview(spark: SparkSession, topics: Topics, job_dir: str, topic: str = REPORT_TOPIC,
                    num_rows: int = 20, timeout_s: float | None = None):
    """Print each micro-batch of a topic: its size and its first decoded keys and values, untruncated.

    Executors decode and count every message; only the rows to print come to the driver.
    Spark's console sink prints as many rows, but collects the whole micro-batch for that.
    """
    text = topic_text(read_topic(spark, topics, topic, stream=True)).select("key", "value")

    def show(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        print(f"Batch {batch_id}: {seen.get['rows']} rows")
        batch.show(num_rows, truncate=False)

    writer = (text.writeStream.outputMode("append").foreachBatch(show)
              .option("checkpointLocation", checkpoint_for(job_dir, f"console_{topic}")))
    return drain(writer.trigger(availableNow=True).start(), timeout_s)


def decode_report_values(text: DataFrame) -> DataFrame:
    """JSON report messages decoded by name into the 15 report columns."""
    return J.decode_observations(text, "value", schema=REPORT)


def run_chain(spark: SparkSession, landing_dir: str, topics: Topics, table: S.Table,
              job_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Ingest, transform, republish and inspect, in that order, each drained first.

    Returns the final topic's values decoded into the 15 report columns.
    """
    ingest(spark, landing_dir, topics, job_dir, timeout_s=timeout_s)
    transform(spark, topics, table, job_dir, timeout_s=timeout_s)
    republish(spark, table, topics)
    printed = S.FileTable(f"{job_dir}/inspected")
    inspect(spark, topics, job_dir, REPORT_TOPIC, output=printed, timeout_s=timeout_s)
    return decode_report_values(S.read_table(spark, printed))


class RowsLost(RuntimeError):
    """Rows were lost, added or altered on their way through the chain."""


def _watched(rows: DataFrame, *more: Column) -> tuple[DataFrame, Observation]:
    """``rows``, and their number and a digest that doesn't depend on their order, once they've been written."""
    seen = Observation()
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    return rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(digest, F.lit(0)).alias("digest"), *more), seen


def _audited_stream(rows: DataFrame, convert: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, int], bool],
                    checkpoint: str, timeout_s: float | None, left_out: Column | None = None,
                    decode: Callable[[DataFrame], DataFrame] | None = None) -> Counter:
    """Drain a stream and count what came in, was left out and went on."""
    total = Counter()

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        came, came_in = _watched(batch)
        decoded, kept_out = _watched(decode(came) if decode else came, F.count_if(F.lit(False) if left_out is None else left_out).alias("left_out"))
        went, gone_out = _watched(convert(decoded))
        if not write(went, batch_id):  # delivered again: it's only counted
            went.write.format("noop").mode("overwrite").save()
        total.update({"rows_in": came_in.get["rows"], "digest_in": came_in.get["digest"], "left_out": kept_out.get["left_out"],
                      "rows_out": gone_out.get["rows"], "digest_out": gone_out.get["digest"]})

    drain(rows.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), timeout_s)
    return total


def _check_hops(hops: dict[str, Counter]) -> None:
    before = None
    for name, hop in hops.items():
        if hop["rows_in"] != hop["left_out"] + hop["rows_out"]:
            raise RowsLost(f"{name} took in {hop['rows_in']} rows, left out {hop['left_out']} and gave out {hop['rows_out']}")
        if before and (hop["rows_in"], hop["digest_in"]) != (hops[before]["rows_out"], hops[before]["digest_out"]):
            raise RowsLost(f"{before} gave out {hops[before]['rows_out']} rows, but {name} took in {hop['rows_in']} or others")
        before = name


def run_chain_audited(spark: SparkSession, landing_dir: str, topics: Topics, table: S.Table, job_dir: str,
                      max_files_per_trigger: int = 32, timeout_s: float | None = None) -> DataFrame:
    """``run_chain`` in a new job folder, with an account of every row: ``hop``, ``rows_in``, ``left_out``, ``rows_out``.

    Rows are counted and digested while they're written and read, without a further pass. If a
    hop doesn't take in exactly what the one before gave out, ``RowsLost`` names both.
    """
    publish = lambda topic: lambda rows, batch_id: write_topic_batch(rows, topics, topic, sequence=batch_id)
    values = lambda name: read_topic(spark, topics, name, stream=True).select("value")
    text = lambda rows: rows.select(J.decode_text("value").alias("value"))
    undated = F.col("date").isNull() | (F.col("date") < F.lit(R.REPORT_CUTOFF))
    hops = {}
    hops["ingest"] = _audited_stream(read_landing_stream(spark, landing_dir, max_files_per_trigger), lambda lines: J.to_values(C.type_observations(lines)),
                                     publish(OBSERVATION_TOPIC), checkpoint_for(job_dir, "ingest"), timeout_s)
    hops["transform"] = _audited_stream(
        text(values(OBSERVATION_TOPIC)), R.rate_report, lambda rows, batch_id: S.append_batch(rows, table, REPORT_TABLE_QUERY, batch_id),
        checkpoint_for(job_dir, "transform"), timeout_s, undated, lambda rows: J.decode_observations(rows, schema=REPORT_INPUT))
    stored, came_in = _watched(read_report_table(spark, table))
    sent, gone_out = _watched(J.to_values(stored))
    write_topic_batch(sent, topics, REPORT_TOPIC)
    hops["republish"] = Counter(rows_in=came_in.get["rows"], digest_in=came_in.get["digest"], rows_out=gone_out.get["rows"], digest_out=gone_out.get["digest"])
    printed = S.FileTable(f"{job_dir}/inspected")
    hops["inspect"] = _audited_stream(text(values(REPORT_TOPIC)), decode_report_values, lambda rows, batch_id: S.append_batch(rows, printed, "inspect", batch_id),
                                      checkpoint_for(job_dir, f"inspect_{REPORT_TOPIC}"), timeout_s)
    _check_hops(hops)
    rows = [(name, hop["rows_in"], hop["left_out"], hop["rows_out"]) for name, hop in hops.items()]
    return spark.createDataFrame(rows, "hop string, rows_in long, left_out long, rows_out long")


def published_observations(spark: SparkSession, topics: Topics) -> DataFrame:
    """Topic ``covid`` as published, decoded by name into the 56 observation columns."""
    return J.decode_observations(read_topic(spark, topics, OBSERVATION_TOPIC, stream=False), "value")


def published_report(spark: SparkSession, topics: Topics) -> DataFrame:
    """Topic ``covid_new_rate`` as published, decoded into the 15 report columns."""
    return decode_report_values(read_topic(spark, topics, REPORT_TOPIC, stream=False))

