"""Saved snapshots, their digests, and the changes between them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from vitalflow.operators.changes import capture_changes
from vitalflow.operators.digests import part_digests
from vitalflow.plans import changes as P
from vitalflow.sources.snapshots import changes_between, read_snapshot, save_snapshot

SCHEMA = "location string, date date, cases double, deaths double"
DAYS = [dt.date(2024, month, day) for month in (1, 2, 3) for day in (1, 2)]


def digest(spark, rows):
    return part_digests(spark.createDataFrame(rows, SCHEMA), F.lit(0), ["location", "date", "cases", "deaths"]).first()


def test_digests_ignore_order_only(spark):
    """Made-up rows: a value that moves to the next column, or a row in place of another's copy, shows."""
    a, b = ("x", DAYS[0], 5.0, None), ("x", DAYS[0], None, 5.0)
    assert digest(spark, [a, b, b]) == digest(spark, [b, a, b])
    assert len({digest(spark, rows)["digest"] for rows in ([a], [b], [a, a, b], [a, b, b], [a, a], [b, b])}) == 6


def test_digests_see_nulls_in_nested_values(spark):
    rows = spark.createDataFrame([(0, (1, None)), (1, (None, 1))], "part int, v struct<a: int, b: int>")
    assert len({r["digest"] for r in part_digests(rows, F.col("part"), ["v"]).collect()}) == 2


def test_only_months_that_differ_are_read(spark, tmp_path):
    old = [("x", day, 1.0, None) for day in DAYS] + [("x", None, 1.0, 1.0)]
    new = [(*row[:2], 2.0, None) if row[1] == DAYS[2] else row for row in old]
    for name, rows in (("old", old), ("new", new)):
        save_snapshot(spark.createDataFrame(rows, SCHEMA), str(tmp_path / name))
        # A file made unreadable for the test: reading it would fail.
        for month in ("2024-01", "2024-03", "none"):
            for file in Path(tmp_path, name, "rows", f"key_range={month}").glob("*.parquet"):
                file.write_bytes(b"unreadable")
    found = changes_between(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()
    assert [(r["date"], r["op"], r["before"]["cases"], r["after"]["cases"]) for r in found] == [(DAYS[2], "u", 1.0, 2.0)]
    assert changes_between(spark, str(tmp_path / "old"), str(tmp_path / "old")).isEmpty()


def test_an_empty_snapshot_turns_all_rows_into_creates(spark, tmp_path):
    rows = spark.createDataFrame([("x", day, 1.0, None) for day in DAYS], SCHEMA)
    save_snapshot(rows.limit(0), str(tmp_path / "old"))
    save_snapshot(rows, str(tmp_path / "new"))
    assert read_snapshot(spark, str(tmp_path / "old")).isEmpty()
    found = changes_between(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert [r["op"] for r in found.collect()] == ["c"] * len(DAYS)


def test_snapshots_with_other_columns_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([("x", DAYS[0], 1.0, None)], SCHEMA)
    save_snapshot(rows, str(tmp_path / "old"))
    save_snapshot(rows.drop("deaths"), str(tmp_path / "new"))
    with pytest.raises(ValueError, match="deaths"):
        changes_between(spark, str(tmp_path / "old"), str(tmp_path / "new"))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_saved_snapshots_give_the_changes_of_the_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    # As JSON, because NaN in an image doesn't equal itself in Python.
    rows = lambda changes: changes.select("location", "date", "op", F.to_json("before"), F.to_json("after"), "copies").collect()
    assert_same_rows(rows(P.changes_between_snapshots(spark, tables)), rows(P.capture_changes(spark, tables)))


def test_equal_snapshots_shuffle_no_rows(spark, sf_mid):
    """Once the digests agree, Spark drops all that would follow, the shuffle of rows included."""
    table = spark.read.parquet(f"{sf_mid}/covid_data.parquet")
    changes = capture_changes(table, table)
    assert changes.collect() == []
    final = changes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "EmptyRelation" in final and "Exchange hashpartitioning(row" not in final
