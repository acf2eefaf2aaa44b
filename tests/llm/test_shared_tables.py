"""Intermediate tables and when they go."""

from __future__ import annotations

import os

from vitalflow.llm import shared_tables


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_a_stage_removes_what_earlier_ones_left(spark):
    outside = shared_tables.written(spark.range(3), "outside")
    with shared_tables.stage(outside):
        read, unread = (shared_tables.written(spark.range(n), "inside") for n in (4, 5))
    with shared_tables.stage(read.where("id > 0")):
        pass
    assert [os.path.exists(f) for f in map(folder, (outside, read))] == [True, True]
    assert not os.path.exists(folder(unread))
    assert read.count() == 4
