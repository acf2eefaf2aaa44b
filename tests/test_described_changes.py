"""Change messages that carry their schemas, against a plain-Python reading of them.

The messages are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import glob
import json
import os
import random
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import types as T

from vitalflow.operators import described_changes as DC
from vitalflow.schemas import TOPIC_RECORD

DATE, MICROS, DECIMAL = "io.x.time.Date", "io.x.time.MicroTimestamp", "org.x.data.Decimal"


def field(name, kind, logical=None, scale=None):
    out = {"field": name, "type": kind, "optional": True}
    return out | ({"name": logical} if logical else {}) | ({"parameters": {"scale": str(scale)}} if scale is not None else {})


def unscaled(n: int) -> str:
    return base64.b64encode(n.to_bytes(n.bit_length() // 8 + 1, "big", signed=True)).decode()


def change(table, seq, op, fields, row, key=("id",)):
    value = {"schema": {"fields": [{"field": "before", "fields": fields}, {"field": "after", "fields": fields}, {"field": "op", "type": "string"}]},
             "payload": {"before": row, "after": None if op == "d" else row, "source": {"table": table, "lsn": seq}, "op": op}}
    named = {"schema": {"fields": [f for f in fields if f["field"] in key]}, "payload": {k: row[k] for k in key}}
    return json.dumps(named), json.dumps(value)


def records(spark, pairs, topic="t", start=0):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k and k.encode(), None if v is None else v.encode(), topic, 0, start + i, at, 0) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def plain(message: str) -> dict | None:
    """The new row of a change, read without Spark."""
    parsed = json.loads(message)
    row, fields = parsed["payload"]["after"], parsed["schema"]["fields"][1]["fields"]

    def value(f):
        v, kind = row.get(f["field"]), f.get("name", "").rpartition(".")[2]
        if v is None:
            return None
        if kind == "Date":
            return str(dt.date(1970, 1, 1) + dt.timedelta(days=v))
        if kind == "MicroTimestamp":
            return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v)).isoformat(timespec="microseconds")
        if kind == "Decimal":
            with localcontext(prec=50):
                return format(Decimal(int.from_bytes(base64.b64decode(v), "big", signed=True)).scaleb(-int(f["parameters"]["scale"])), "f")
        return v
    return row and {f["field"]: value(f) for f in fields}


FIELDS = [field("id", "int64"), field("na\"me", "string"), field("price", "bytes", DECIMAL, 2), field("big", "bytes", DECIMAL, 0),
          field("at", "int64", MICROS), field("day", "int32", DATE), field("ok", "boolean"), field("share", "double")]


def made_up_row(draw: random.Random) -> dict:
    letters = "aB\"\\/\n\t é漢\U0001f600\u2028"
    row = {"id": draw.randint(-(2**63), 2**63 - 1), "na\"me": "".join(draw.choices(letters, k=draw.randrange(9))),
           "price": unscaled(draw.randint(-(10 ** draw.randrange(15)), 10**14)), "big": unscaled(draw.randint(-(10 ** draw.randrange(38)), 10**38 - 1)),
           "at": draw.randint(-(10**16), 10**17), "day": draw.randint(-200_000, 900_000), "ok": draw.random() < 0.5,
           "share": draw.choice([0.1, -0.0, 1e300, 5e-324, 123456789.123, draw.random(), -draw.random() * 1e17, 7.0])}
    return {k: None if k != "id" and draw.random() < 0.2 else v for k, v in row.items()}


def test_rows_match_a_plain_reading(spark):
    draw = random.Random(8)
    pairs = [change("t", i, "u", FIELDS, made_up_row(draw)) for i in range(400)]
    got = DC.decode_tables(records(spark, pairs)).orderBy("seq").collect()
    for r, (_, value) in zip(got, pairs, strict=True):
        assert r["reason"] is None, value
        assert json.loads(r["row"]) == plain(value)
        assert r["row_key"] == [str(json.loads(value)["payload"]["after"]["id"])]


def test_rows_of_the_tables_match_a_plain_reading(spark, odd_dir):
    decoded = DC.decode_tables(spark.read.parquet(os.path.join(odd_dir, "table_changes.parquet"))).where("reason IS NULL").collect()
    assert decoded
    for r in decoded:
        assert (r["row"] and json.loads(r["row"])) == plain(r["value"])


def test_unusable_messages_have_a_reason(spark):
    good = change("t", 1, "c", [field("id", "int64")], {"id": 1})
    no_schema = json.dumps(json.loads(good[1]) | {"schema": None})
    no_payload = json.dumps(json.loads(good[1]) | {"payload": None})
    cases = [
        (good, None), ((good[0], None), "left out"), ((good[0], good[1][:-9]), "unreadable"), ((good[0], "[1]"), "unreadable"), ((good[0], ""), "unreadable"),
        ((good[0], no_schema), "no_schema"), ((good[0], no_payload), "unreadable"), ((None, good[1]), "no_key"), (("{}", good[1]), "no_key"),
        (change("t", 1, "c", [field("id", "int64"), field("g", "struct", "io.x.Geometry")], {"id": 1, "g": None}), "unknown_type"),
        (change("t", 1, "c", [field("id", "int16")], {"id": 40_000}), "bad_value"),
        (change("t", 1, "c", [field("id", "int64"), field("s", "string")], {"id": 1, "s": 5}), "bad_value"),
        (change("t", 1, "c", [field("id", "int64"), field("d", "bytes", DECIMAL, 1)], {"id": 1, "d": unscaled(10**40)}), "bad_value"),
    ]
    got = DC.decode_tables(records(spark, [pair for pair, _ in cases])).collect()
    assert {r["offset"]: r["reason"] for r in got} == {i: reason for i, (_, reason) in enumerate(cases) if reason != "left out"}


@pytest.mark.parametrize("kinds, wanted", [
    (["int16", "int64"], T.LongType()), (["int32", "double"], T.DoubleType()), (["int64", "double"], T.StringType()),
    (["Decimal(2)", "Decimal(4)", "int32"], T.DecimalType(38, 4)), (["Date"], T.DateType()), (["Date", "string"], T.StringType()),
])
def test_common_type(kinds, wanted):
    assert DC.common_type(kinds) == wanted
