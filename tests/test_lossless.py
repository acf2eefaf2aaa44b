"""Nothing is lost when jobs share a table or topic, and values are read strictly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitalflow.functions import json_codec as J
from vitalflow.operators.changes import decode_changes
from vitalflow.plans import pipeline as P
from vitalflow.sources import table_store as S
from vitalflow.sources.topics import FileTopics, read_topic, write_topic_batch, write_topic_stream
from vitalflow.streaming.runs import drain


def publish(spark, topics, place: str) -> None:
    row = f'{{"location":"{place}","date":"2021-01-01","population":10.0,"total_deaths":1.0}}'
    write_topic_batch(spark.createDataFrame([(row,)], "value string"), topics, P.OBSERVATION_TOPIC)


def test_two_jobs_on_one_table_keep_all_rows(spark, tmp_path):
    table = S.FileTable(f"{tmp_path}/report")
    for job, places in (("one", "ab"), ("two", "cde")):
        topics = FileTopics(f"{tmp_path}/{job}/topics")
        for place in places:
            publish(spark, topics, place)
        for _ in range(2):  # the second run finds nothing new
            P.transform(spark, topics, table, f"{tmp_path}/{job}", max_per_trigger=1)
    assert sorted(r["location"] for r in P.read_report_table(spark, table).collect()) == list("abcde")


def test_stream_and_batch_publishes_share_a_topic(spark, tmp_path):
    source, target = FileTopics(f"{tmp_path}/from"), FileTopics(f"{tmp_path}/to")

    def stream() -> None:
        values = read_topic(spark, source, "t").select("value")
        drain(write_topic_stream(values, target, "t", f"{tmp_path}/ckpt").trigger(availableNow=True).start())

    for value in "ab":
        write_topic_batch(spark.createDataFrame([(value,)], "value string"), source, "t")
        stream()
        write_topic_batch(spark.createDataFrame([(value.upper(),)], "value string"), target, "t")
    rows = read_topic(spark, target, "t", stream=False).orderBy("offset").collect()
    assert [bytes(r["value"]).decode() for r in rows] == ["a", "A", "b", "B"]


def test_failed_move_is_an_error(spark, tmp_path, monkeypatch):
    class Stuck:
        """A file system whose renames fail."""

        def __init__(self, fs):
            self._fs = fs

        def rename(self, *_):
            return False

        def __getattr__(self, name):
            return getattr(self._fs, name)

    find = S._fs
    monkeypatch.setattr(S, "_fs", lambda spark, path: (find(spark, path)[0], Stuck(find(spark, path)[1])))
    with pytest.raises(OSError):
        S.write_once(spark.range(3), f"{tmp_path}/rows")


@pytest.mark.parametrize("after", ["", " ", " x", "{}", ",{}", "]", "] {}"])
def test_only_a_single_object_is_read(spark, after):
    """The change is made up; ``after`` is what follows it in the message."""
    change = '{"op":"c","source":{"table":"covid_data","lsn":1},"after":{"location":"a"}}' + after
    row = '{"location":"a}]"}' + after
    df = spark.createDataFrame([("t", 0, 0, change, row)], "topic string, partition int, offset long, value string, row string")
    whole = not after.strip()
    assert decode_changes(df).count() == whole
    assert J.decode_observations(df, "row").first()["location"] == ("a}]" if whole else None)


def test_values_are_parsed_once(spark):
    df = spark.createDataFrame([("t", 0, 0, "{}")], "topic string, partition int, offset long, value string")
    plan = decode_changes(df).where(F.col("table") == "covid_data")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
