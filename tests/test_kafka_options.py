"""Options the Kafka paths hand to Spark's kafka format, recorded by stand-ins.

The Kafka connector is not on the test classpath, so a made-up reader records the options
instead of loading, and the batch writer's methods are patched to record them.
"""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from vitalflow.sources.topics import KafkaTopics, read_topic, write_topic_batch


class _Reader:
    def __init__(self):
        self.fmt, self.options = None, {}

    def format(self, f):
        self.fmt = f
        return self

    def option(self, k, v):
        self.options[k] = v
        return self

    def load(self):
        return self


class _Session:
    def __init__(self):
        self.readStream, self.read = _Reader(), _Reader()


def test_stream_subscription_options():
    spark = _Session()
    topics = KafkaTopics("broker:9092", {"kafka.security.protocol": "SSL"})
    reader = read_topic(spark, topics, ["covid", "covid_new_rate"], stream=True, max_per_trigger=500)
    assert reader is spark.readStream and reader.fmt == "kafka"
    assert reader.options == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL",
        "subscribe": "covid,covid_new_rate", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500"}


def test_batch_read_is_bounded():
    spark = _Session()
    reader = read_topic(spark, KafkaTopics("b:1"), "covid", stream=False)
    assert reader is spark.read
    assert reader.options["endingOffsets"] == "latest"
    assert "maxOffsetsPerTrigger" not in reader.options


def test_batch_publish_sends_value_with_no_key(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, f: seen.setdefault("format", f) and self)
    monkeypatch.setattr(DataFrameWriter, "option",
                        lambda self, k, v: seen.setdefault("options", {}).update({k: v}) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: seen.setdefault("saved", self._df.columns))
    df = spark.createDataFrame([("{}",)], "value string")
    write_topic_batch(df, KafkaTopics("broker:9092"), "covid_new_rate")
    assert seen["format"] == "kafka" and seen["saved"] == ["value"]
    assert seen["options"] == {"kafka.bootstrap.servers": "broker:9092", "topic": "covid_new_rate"}
