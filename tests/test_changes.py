"""Change-log decoding, routing, folding and schema history against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows
from vitalflow.operators import changes as C
from vitalflow.plans import changes as P
from vitalflow.schemas import OBSERVATION, OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS


def _envelopes(tables_dir):
    for r in pq.read_table(f"{tables_dir}/messages.parquet").to_pylist():
        if not r["topic"].startswith("covid.public.") or r["value"] is None:
            continue
        try:
            env = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(env, dict):
            continue
        if isinstance(env.get("payload"), dict):
            env = env["payload"]
        src = env.get("source") or {}
        if env.get("op") not in ("r", "c", "u", "d") or not isinstance(src.get("lsn"), int):
            continue
        yield env, src


def _typed(image):
    out = []
    for c in OBSERVATION_COLUMNS:
        v = image.get(c)
        if c == "date":
            v = None if v is None else dt.date(1970, 1, 1) + dt.timedelta(days=v)
        elif c not in OBSERVATION_TEXT_COLUMNS and v is not None:
            v = float(v)
        out.append(v)
    return out


def _state(tables_dir):
    best = {}
    for env, src in _envelopes(tables_dir):
        if src.get("table") != "covid_data":
            continue
        image = env["before"] if env["op"] == "d" else env["after"]
        key = (image.get("location"), image.get("date"))
        if key not in best or src["lsn"] > best[key][0]:
            best[key] = (src["lsn"], env)
    return [(*_typed(env["after"]), seq) for seq, env in best.values() if env["op"] != "d"]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_apply_change_log_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = P.apply_change_log(spark, tables)
    assert got.columns == [*OBSERVATION_COLUMNS, "seq"]
    assert_same_rows(got.collect(), _state(tables))


def test_route_and_history_match_python(spark, sf_mid):
    envs = list(_envelopes(sf_mid))
    routed = {(s["table"], s["lsn"]): (f"covid.{s['schema']}.{s['table']}", s["table"], s["lsn"], e["op"])
              for e, s in envs if s.get("table") == "covid_data"}
    assert_same_rows(P.route_changes_by_table(spark, sf_mid).collect(), routed.values())
    history = {}
    for e, s in envs:
        image = e.get("after") if e.get("after") is not None else e.get("before")
        if image is None:
            continue
        k = (s["table"], tuple(sorted(image)))
        first, seqs = history.get(k, (s["lsn"], set()))
        history[k] = (min(first, s["lsn"]), seqs | {s["lsn"]})
    expected = [(t, list(f), first, len(seqs)) for (t, f), (first, seqs) in history.items()]
    assert_same_rows(P.change_schema_history(spark, sf_mid).collect(), expected)


def test_report_from_change_log_is_report_of_state(spark, sf_mid):
    state = P.apply_change_log(spark, sf_mid)
    report = P.report_from_change_log(spark, sf_mid)
    assert report.count() == state.where("date >= DATE'2020-03-01'").count()
    assert report.select("location", "date").distinct().count() == report.count()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_captured_changes_rebuild_the_new_snapshot(spark, request, folder):
    from pyspark.sql import functions as F

    from vitalflow.operators import changes as C
    from vitalflow.sources.tables import read_table

    tables = request.getfixturevalue(folder)
    old = read_table(spark, tables, "covid_data_prev")
    new = read_table(spark, tables, "covid_data")
    captured = C.capture_changes(old, new)
    assert {r.op for r in captured.select("op").distinct().collect()} == {"c", "u", "d"}

    def rows(df, row, copies):
        return df.where(F.col(row).isNotNull()).select(F.col(row).alias("row"), copies.alias("copies"))

    whole = F.struct(*OBSERVATION_COLUMNS)
    left_over = (
        rows(old.select(whole.alias("row")), "row", F.lit(1))
        .union(rows(captured, "before", -F.col("copies")))
        .union(rows(captured, "after", F.col("copies")))
        .union(rows(new.select(whole.alias("row")), "row", F.lit(-1)))
        .groupBy("row").agg(F.sum("copies").alias("copies")).where("copies <> 0"))
    assert left_over.count() == 0
    assert C.capture_changes(new, new).count() == 0


def test_captured_changes_of_keys_with_several_rows(spark):
    """Rows made up for the test: a replaced row, a second row beside one, and a copy that went."""
    from vitalflow.operators import changes as C

    schema = "k string, v int"
    old = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("c", 1), (None, 1), ("d", 1)], schema)
    new = spark.createDataFrame([("a", 2), ("b", 1), ("b", 2), ("c", 1), (None, 3), ("d", 1)], schema)
    found = C.capture_changes(old, new, key=["k"], columns=["k", "v"]).collect()
    image = lambda row: row and row["v"]
    assert {(r["k"], r["op"], image(r["before"]), image(r["after"]), r["copies"]) for r in found} == {
        ("a", "u", 1, 2, 1), ("b", "c", None, 2, 1), ("c", "d", 1, None, 1), (None, "u", 1, 3, 1)}


def test_row_history_and_replica_check(spark, sf_mid):
    history = P.row_history_from_change_log(spark, sf_mid)
    current = history.where("valid_to IS NULL").drop("valid_to", "committed_at").withColumnRenamed("valid_from", "seq")
    state = P.apply_change_log(spark, sf_mid)
    assert_same_rows(current.collect(), state.select(*current.columns).collect())
    assert history.where("valid_to <= valid_from OR committed_at IS NULL").isEmpty()


def test_disagreements_name_keys_and_columns(spark):
    """Made-up rows: equal ones, a repeated row of which one copy differs, and lone keys."""
    def rows(*found):
        cells = [dict.fromkeys(OBSERVATION_COLUMNS) | dict(zip(("location", "population", "tests_units"), r)) for r in found]
        return spark.createDataFrame([tuple(c[n] for n in OBSERVATION_COLUMNS) for c in cells], OBSERVATION)

    table = rows(("same", float("nan"), None), ("two", 1.0, "a"), ("two", 2.0, "b"), (None, 0.0, None), ("gone", 1.0, None))
    state = rows(("same", float("nan"), None), ("two", 1.0, "a"), (None, -0.0, None), ("new", 1.0, None))
    found = {r.location: (r.status, r.fields) for r in C.disagreements(table, state).collect()}
    assert found == {"two": ("different", ["tests_units", "population"]), "gone": ("missing", None), "new": ("extra", None)}
