"""Streaming jobs: batch boundaries, replays, restarts and late changes.

Topic records and CSV files here are made up for the tests, small and with odd cases.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from vitalflow.plans import pipeline as P
from vitalflow.schemas import OBSERVATION_COLUMNS, TOPIC_RECORD
from vitalflow.sources import table_store as S
from vitalflow.sources import topics as T
from vitalflow.sources.topics import FileTopics, read_topic, store_records, write_topic_batch, write_topic_stream
from vitalflow.streaming.runs import drain, new_job_dir

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _records(spark, topic, values, start=0, keys=None):
    rows = [((keys[i].encode() if keys and keys[i] is not None else None),
             (v.encode() if v is not None else None), topic, 0, start + i,
             EPOCH + dt.timedelta(seconds=start + i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_file_topic_round_trip(spark):
    job = new_job_dir(spark, "test-topic")
    topics = FileTopics(f"{job}/topics")
    df = spark.createDataFrame([("a",), ("b",), (None,)], "value string").repartition(2)
    write_topic_batch(df, topics, "t")
    write_topic_batch(df, topics, "t")
    write_topic_batch(df, topics, "t", sequence=1)
    got = read_topic(spark, topics, "t", stream=False)
    assert got.count() == 6
    assert got.select("partition", "offset").distinct().count() == 6
    assert sorted(r[0] for r in got.select(F.col("value").cast("string")).collect() if r[0]) == \
        ["a", "a", "b", "b"]


def _observation(location, date, total_cases=100.0, total_deaths=5.0):
    return json.dumps({"location": location, "date": date, "total_cases": total_cases,
                       "total_deaths": total_deaths, "population": 1000.0, "median_age": 30.0,
                       "aged_65_older": 10.0, "aged_70_older": 0.0})


def test_transform_result_does_not_depend_on_batches_or_replays(spark):
    values = [_observation("A", f"2021-01-{d:02d}") for d in range(1, 13)] + \
        [_observation("A", "2021-01-01"), "not json", None, "", _observation("B", "2020-02-01")]
    results = []
    for per_trigger in (None, 1):
        job = new_job_dir(spark, "test-transform")
        topics, table = FileTopics(f"{job}/topics"), S.FileTable(f"{job}/report")
        for seg in range(4):
            part = values[seg::4]
            store_records(_records(spark, "covid", part, start=seg * 100), topics, "covid",
                          segment=f"seq-{seg:012d}")
        P.transform(spark, topics, table, job, max_per_trigger=per_trigger)
        P.transform(spark, topics, table, job, max_per_trigger=per_trigger)
        results.append(P.read_report_table(spark, table).collect())
    assert len(results[0]) == 13
    assert_same_rows(results[0], results[1])


def test_replayed_batch_adds_nothing(spark):
    job = new_job_dir(spark, "test-append")
    table = S.FileTable(f"{job}/t")
    rows = spark.createDataFrame([("x", 1), ("x", 1)], "a string, b int")
    S.append_batch(rows, table, "q", 0)
    S.append_batch(rows, table, "q", 0)
    S.append_batch(rows, table, "q", 1)
    assert S.read_table(spark, table).count() == 4


def test_preview_collects_only_what_it_prints(spark, capsys):
    """The topic has 4 MB; tasks may send 1 MB to the driver."""
    job = new_job_dir(spark, "test-preview")
    topics, conf = FileTopics(f"{job}/topics"), spark.sparkContext._jsc.sc().conf()
    long = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{k}")).cast("string"), 256) for k in range(16)])
    write_topic_batch(spark.range(0, 4000, 1, 4).select(long.alias("value")), topics, "t")
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        P.console_preview(spark, topics, job, "t", num_rows=3)
    finally:
        conf.set("spark.driver.maxResultSize", before)
    printed = capsys.readouterr().out
    assert "Batch 0: 4000 rows" in printed
    assert sum(len(cell.strip()) == 1024 for cell in printed.split("|")) == 3


def _change(op, seq, location, date_days, total_cases=None, wrapped=False):
    image = {c: None for c in OBSERVATION_COLUMNS}
    image.update({"location": location, "date": date_days, "total_cases": total_cases,
                  "excess_mortality_cumulative": 1.0})
    env = {"before": image if op == "d" else None, "after": None if op == "d" else image,
           "source": {"schema": "public", "table": "covid_data", "lsn": seq}, "op": op}
    return json.dumps({"schema": {}, "payload": env} if wrapped else env)


def _write_csv(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (mtime, mtime))


def test_ingest_restart_publishes_each_file_once(spark):
    job = new_job_dir(spark, "test-ingest")
    landing = os.path.join(job.removeprefix("file:"), "landing")
    os.makedirs(landing)
    topics = FileTopics(f"{job}/topics")
    header = ",".join(OBSERVATION_COLUMNS)
    row = 'X1,Asia,"Here, ""there""",2021-01-02,5, 6 ,n/a'
    _write_csv(landing, "b.csv", ["\ufeff" + header + "\r", row + "\r", "\r"], 2_000_000)
    _write_csv(landing, "a.csv", [header, row, "X2,Asia,Y,31/12/2021"], 1_000_000)
    P.ingest(spark, landing, topics, job)
    P.ingest(spark, landing, topics, job)
    _write_csv(landing, "a_resend.csv", [header, row], 3_000_000)
    P.ingest(spark, landing, topics, job)
    got = P.published_observations(spark, topics).collect()
    assert len(got) == 4
    here = [r for r in got if r.iso_code == "X1"]
    assert {(r.location, r.total_cases, r.new_cases, r.total_deaths) for r in here} == \
        {('Here, "there"', 5.0, 6.0, None)}
    assert [r.date for r in got if r.iso_code == "X2"] == [None]


def test_ingest_writes_local_logs_quickly_unless_told_otherwise(spark, monkeypatch):
    """A checkpoint that one writer began is carried on by the other; no file is read again."""
    job, setting, used = new_job_dir(spark, "test-logs"), "spark.sql.streaming.checkpointFileManagerClass", []
    landing, topics, write = os.path.join(job.removeprefix("file:"), "landing"), FileTopics(f"{job}/topics"), write_topic_batch
    os.makedirs(landing)

    def noted(rows, *where):
        used.append(rows.sparkSession.conf.get(setting).rsplit(".", 1)[1])
        return write(rows, *where)

    monkeypatch.setattr(T, "write_topic_batch", noted)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.checkpointing.FileContextBasedCheckpointFileManager")
    try:
        for run, name in enumerate(("a", "b")):
            _write_csv(landing, f"{name}.csv", ["iso_code", name], 1_000_000 + run)
            P.ingest(spark, landing, topics, job)
            spark.conf.unset(setting)
    finally:
        spark.conf.unset(setting)
    assert used == ["FileContextBasedCheckpointFileManager", "FileSystemBasedCheckpointFileManager"]
    assert sorted(r.iso_code for r in P.published_observations(spark, topics).collect()) == ["a", "b"]


def test_topic_names_may_hold_quotes(spark):
    topics = FileTopics(f"{new_job_dir(spark, 'test-names')}/topics")
    write_topic_batch(spark.createDataFrame([("1", "a")], "key string, value string"), topics, "it's")
    assert [(r.topic, bytes(r.key), bytes(r.value)) for r in read_topic(spark, topics, "it's", stream=False).collect()] == [("it's", b"1", b"a")]


def test_publishing_looks_through_the_topic_once_a_run(spark, monkeypatch):
    job = new_job_dir(spark, "test-segments")
    topics, out, listed = FileTopics(f"{job}/in"), FileTopics(f"{job}/out"), []
    listing = T._segments
    monkeypatch.setattr(T, "_segments", lambda *of: listed.append(of) or listing(*of))
    for run in range(2):
        for i in range(run * 6, run * 6 + 6):
            store_records(_records(spark, "t", [str(i)]), topics, "t", segment=f"seq-{i:012d}")
        listed.clear()
        values = read_topic(spark, topics, "t", max_per_trigger=1).select("value")
        drain(write_topic_stream(values, out, "t", f"{job}/checkpoint").trigger(availableNow=True).start())
        assert len(listed) <= 3
    got = read_topic(spark, out, "t", stream=False).collect()
    assert sorted(int(r["value"]) for r in got) == list(range(12))
    assert len({(r["partition"], r["offset"]) for r in got}) == 12


def test_a_taken_number_is_found_without_listing_the_topic(spark):
    topics, rows = FileTopics(f"{new_job_dir(spark, 'test-taken')}/topics"), spark.createDataFrame([("a",)], "value string")
    write_topic_batch(rows, topics, "t", source="one")
    store_records(_records(spark, "t", ["b"]), topics, "t", segment=f"seq-{1:012d}")
    write_topic_batch(rows, topics, "t")
    assert [T._taken(spark, topics, "t", n) for n in range(4)] == [True, True, True, False]
    assert os.path.isdir(f"{topics.path('t').removeprefix('file:')}/_numbers/{2:012d}")
    assert read_topic(spark, topics, "t", stream=False).count() == 3


def test_batch_publish_between_micro_batches_keeps_offsets_apart(spark, monkeypatch):
    job = new_job_dir(spark, "test-between")
    topics, out, write = FileTopics(f"{job}/in"), FileTopics(f"{job}/out"), write_topic_batch
    for i in range(3):
        store_records(_records(spark, "t", [str(i)]).coalesce(1), topics, "t", segment=f"seq-{i:012d}")

    def followed_by_another(rows, *where):
        done = write(rows, *where)
        write(spark.createDataFrame([("9",)], "value string").coalesce(1), out, "t")
        return done

    monkeypatch.setattr(T, "write_topic_batch", followed_by_another)
    values = read_topic(spark, topics, "t", max_per_trigger=1).select("value")
    drain(write_topic_stream(values, out, "t", f"{job}/checkpoint").trigger(availableNow=True).start())
    got = read_topic(spark, out, "t", stream=False).collect()
    assert sorted(int(r["value"]) for r in got) == [0, 1, 2, 9, 9, 9]
    assert len({(r["partition"], r["offset"]) for r in got}) == 6


def test_lines_are_data_whatever_they_hold(spark):
    """Only a file's first line is left out; files are read in parts of a few bytes."""
    job = new_job_dir(spark, "test-lines")
    landing = os.path.join(job.removeprefix("file:"), "landing")
    os.makedirs(landing)
    header = ",".join(OBSERVATION_COLUMNS)
    files = {"a.csv": ["   ", "", "\t\r", 'X1,"a,b"', "\r", header, "X2"], "b.csv": [], "c.csv": ["", "X3,x", " "] + [f"X,{i}" for i in range(500)]}
    for i, (name, lines) in enumerate(files.items()):
        _write_csv(landing, name, [header, *lines], 1_000_000 + i)
    wanted = sorted(line.removesuffix("\r") for lines in files.values() for line in lines if line.removesuffix("\r"))
    for size in ("128m", "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            topics = FileTopics(f"{job}/topics-{size}")
            cells = P.read_landing_stream(spark, landing, max_files_per_trigger=2).select(F.array_join("cells", ",", "").alias("value"))
            drain(write_topic_stream(cells, topics, "t", f"{job}/checkpoint-{size}").trigger(availableNow=True).start())
            got = [r[0].decode() for r in read_topic(spark, topics, "t", stream=False).select("value").collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(got) == [line.replace('"', "") for line in wanted]


def _chain(spark):
    job = new_job_dir(spark, "test-audit")
    landing = os.path.join(job.removeprefix("file:"), "landing")
    os.makedirs(landing)
    rows = [f"X1,Asia,P{i},2021-01-{i:02d},{i}" for i in range(1, 6)] + ["X1,Asia,old,2019-01-01,1", "X1,Asia,undated,,1", "  "]
    _write_csv(landing, "a.csv", [",".join(OBSERVATION_COLUMNS), *rows, rows[0]], 1_000_000)
    _write_csv(landing, "b.csv", [",".join(OBSERVATION_COLUMNS), rows[0]], 2_000_000)
    return landing, FileTopics(f"{job}/topics"), S.FileTable(f"{job}/report"), job


def test_audit_accounts_for_every_row(spark):
    got = {r["hop"]: tuple(r)[1:] for r in P.run_chain_audited(spark, *_chain(spark)).collect()}
    assert got == {"ingest": (10, 0, 10), "transform": (10, 3, 7), "republish": (7, 0, 7), "inspect": (7, 0, 7)}


@pytest.mark.parametrize("change", [lambda rows: rows.limit(1), lambda rows: rows.withColumn("value", F.replace("value", F.lit("P2"), F.lit("P3")))])
def test_audit_names_the_hop_that_changes_rows(spark, monkeypatch, change):
    write = P.write_topic_batch

    def tampered(rows, topics, topic, **more):
        if topic != P.OBSERVATION_TOPIC:
            return write(rows, topics, topic, **more)
        kept = spark.createDataFrame(rows.collect(), rows.schema)
        return write(change(kept), topics, topic, **more)

    monkeypatch.setattr(P, "write_topic_batch", tampered)
    with pytest.raises(P.RowsLost, match="ingest gave out .* transform took in"):
        P.run_chain_audited(spark, *_chain(spark))


def test_ranges_are_even_and_take_every_row_once():
    draw = random.Random(3)
    for _ in range(60):
        days = [dt.date(2020, 1, 1) + dt.timedelta(days=int(draw.expovariate(0.02))) for _ in range(draw.randrange(400))]
        counts, ranges = Counter(days), draw.randrange(1, 20)
        last = S.even_ranges([*counts.items(), (None, 5)], ranges)
        con = duckdb.connect()
        con.execute("CREATE TABLE t AS SELECT unnest(?::DATE[]) AS d", [[*days, None, None]])
        held = [con.execute(f"SELECT COUNT(*) FROM t WHERE {p}").fetchone()[0] for p in S.range_predicates("d", last)]
        assert sum(held) == len(days) + 2 and held[0] == 2
        for n, end in zip(held[1:], [last[k] for k in sorted(last)]):
            assert n < len(days) / ranges + counts[end]


def _event(eid, op, doc, t):
    ev = {"_id": {"_data": eid}, "operationType": op, "clusterTime": {"$timestamp": {"t": t, "i": 1}},
          "ns": {"db": "test", "coll": "source"}, "documentKey": {"_id": doc}}
    if op in ("insert", "replace"):
        ev["fullDocument"] = {"_id": doc, "v": t}
    return json.dumps(ev)
