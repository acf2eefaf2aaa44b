"""Topic sources and sinks: Kafka, or folders of Parquet records with the same columns.

A topic record has the columns of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). Jobs only see DataFrames of
these records, so the two stores are interchangeable:

* ``KafkaTopics`` reads and writes through Spark's ``kafka`` format. It needs the
  ``spark-sql-kafka-0-10`` package on the classpath.
* ``FileTopics`` keeps each topic as a folder ``<root>/<topic>/`` of Parquet segments.
  A stream reads new segment files as they appear; ``max_per_trigger`` caps the files
  per micro-batch. Publishing a micro-batch writes one segment named after its batch id,
  moved into place whole; a replayed batch finds its segment there and adds nothing.

File-backed offsets are unique per (topic, partition) and grow with the publishing
sequence: ``partition`` is the Spark partition that wrote the row and ``offset`` is the
sequence number shifted left by 33 bits plus the row's position in that partition. A
file topic has one writer: a stream numbers its segments by batch id, a batch publish
takes the next free number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitalflow.schemas import TOPIC_COLUMNS, TOPIC_RECORD
from vitalflow.sources.table_store import make_folder, path_exists, write_once
from vitalflow.streaming.runs import batch_source

_ROW_BITS = 33


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet folders under ``root``."""

    root: str

    def path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"


@dataclass(frozen=True)
class KafkaTopics:
    """Topics of a Kafka cluster."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def with_options(self, reader_or_writer):
        out = reader_or_writer.option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.options.items():
            out = out.option(k, v)
        return out


Topics = FileTopics | KafkaTopics


def read_topic(spark: SparkSession, topics: Topics, topic: str | list[str], *,
               stream: bool = True, starting_offsets: str = "earliest",
               max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one or more topics and yield their records.

    A streaming query with no checkpoint starts at ``starting_offsets``; with a checkpoint
    it resumes after the last committed offsets. ``max_per_trigger`` caps one micro-batch
    (offsets for Kafka, segment files for file topics).
    """
    names = [topic] if isinstance(topic, str) else list(topic)
    if isinstance(topics, KafkaTopics):
        reader = spark.readStream if stream else spark.read
        reader = topics.with_options(reader.format("kafka")).option("subscribe", ",".join(names))
        reader = reader.option("startingOffsets", starting_offsets)
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        if stream and max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    if starting_offsets != "earliest":
        raise ValueError("file topics are read from the earliest segment")
    frames = []
    for name in names:
        reader = spark.readStream if stream else spark.read
        reader = reader.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
        if stream and max_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        frames.append(reader.parquet(topics.path(name)).where(F.col("topic") == F.lit(name)))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def to_records(df: DataFrame, topic: str, sequence: int) -> DataFrame:
    """Turn a frame with ``value`` (and optionally ``key``) into file-topic records.

    The columns are SQL text, which Spark takes in one call: a stream does this for every
    micro-batch, and building them one by one takes longer than converting a small file.
    """
    key = "key" if "key" in df.columns else "NULL"
    return df.selectExpr(
        f"CAST({key} AS BINARY) AS key",
        "CAST(value AS BINARY) AS value",
        f"CAST(X'{topic.encode().hex()}' AS STRING) AS topic",  # any name, quotes included
        "spark_partition_id() AS partition",
        f"{sequence}L * {1 << _ROW_BITS}L + (monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}L) AS offset",
        "current_timestamp() AS timestamp",
        "0 AS timestampType",
    )


def _segment_path(topics: FileTopics, topic: str, sequence: int, source: str | None = None) -> str:
    return f"{topics.path(topic)}/seq-{sequence:012d}" + (f"-{source}" if source else "")


def _mark_path(topics: FileTopics, topic: str, sequence: int) -> str:
    """The empty folder that marks a segment number as taken; readers skip it."""
    return f"{topics.path(topic)}/_numbers/{sequence:012d}"


def _segments(spark: SparkSession, topics: FileTopics, topic: str) -> list[str]:
    """The names of a file topic's segments, each ``seq-`` and its number, then its source."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(topics.path(topic))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(path))
    return [n for n in names if n.startswith("seq-") and n[4:16].isdigit()]


def _taken(spark: SparkSession, topics: FileTopics, topic: str, sequence: int) -> bool:
    """Whether a file topic has a segment with this number, whatever its source.

    It looks for the number's mark, so it takes no longer in a topic of many segments. Records
    kept as they are have none, but their segments are named by the number alone.
    """
    return any(path_exists(spark, path) for path in (_mark_path(topics, topic, sequence), _segment_path(topics, topic, sequence)))


def next_sequence(spark: SparkSession, topics: FileTopics, topic: str) -> int:
    """One more than the highest segment number of a file topic (0 for a new topic)."""
    return max((int(n[4:16]) for n in _segments(spark, topics, topic)), default=-1) + 1


def write_topic_batch(df: DataFrame, topics: Topics, topic: str,
                      sequence: int | None = None, source: str | None = None) -> bool:
    """Publish a bounded frame of ``value`` (and optional ``key``) rows to ``topic``.

    For file topics ``sequence`` names the segment; by default it is the next free
    segment number, so later publishes get larger offsets and never replace earlier ones.
    A ``source`` names what is published, such as one micro-batch of one query; a file
    topic takes it once. With both given, the topic's other segments aren't looked at.
    Returns whether the rows were written.
    """
    if isinstance(topics, KafkaTopics):
        cols = [c for c in ("key", "value") if c in df.columns]
        topics.with_options(df.select(*cols).write.format("kafka")).option("topic", topic).save()
        return True
    if source and sequence is None and any(n[17:] == source for n in _segments(df.sparkSession, topics, topic)):
        return False
    seq = next_sequence(df.sparkSession, topics, topic) if sequence is None else sequence
    make_folder(df.sparkSession, _mark_path(topics, topic, seq))
    return write_once(to_records(df, topic, seq), _segment_path(topics, topic, seq, source))


def write_topic_stream(df: DataFrame, topics: Topics, topic: str,
                       checkpoint: str) -> DataStreamWriter:
    """A stream writer that publishes ``value`` (and optional ``key``) rows to ``topic``.

    The caller picks the trigger and starts it. Kafka delivery is at least once; a file
    topic keeps the first complete segment of a micro-batch and ignores replays.
    """
    if isinstance(topics, KafkaTopics):
        cols = [c for c in ("key", "value") if c in df.columns]
        writer = topics.with_options(df.select(*cols).writeStream.format("kafka"))
        return writer.option("topic", topic).option("checkpointLocation", checkpoint)

    # The source and segment number of the next micro-batch. Only a run's first one has to bring
    # the names of all segments here, unless a batch publish takes the number in between.
    expected: dict[str, int] = {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        query = batch_source(batch, "stream")
        source = f"{query}_{batch_id}"
        sequence = expected.pop(source, None)
        if sequence is not None and _taken(batch.sparkSession, topics, topic, sequence):
            sequence = None
        if write_topic_batch(batch, topics, topic, sequence, source):
            written = next_sequence(batch.sparkSession, topics, topic) - 1 if sequence is None else sequence
            expected[f"{query}_{batch_id + 1}"] = written + 1

    return df.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)


def store_records(records: DataFrame, topics: FileTopics, topic: str,
                  segment: str = "seq-000000000000") -> None:
    """Keep already-formed topic records (all seven columns) as one segment of ``topic``."""
    rows = records.select(*TOPIC_COLUMNS).where(F.col("topic") == F.lit(topic))
    write_once(rows, f"{topics.path(topic)}/{segment}")
