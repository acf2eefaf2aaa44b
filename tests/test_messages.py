"""JSON encoding, decoding and message checks."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.oracle import assert_same_rows
from vitalflow.functions import json_codec as J
from vitalflow.plans import observations as P
from vitalflow.schemas import OBSERVATION, OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS

TOY = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.DateType()),
                    T.StructField("x", T.DoubleType())])
# Made-up message values, each with the reason it cannot be used (None when it can).
CASES = [
    ('{"k":"a","d":"2021-01-02","x":1}', None),
    ('{"k":"a","d":"2021-01-02","x":"bad"}', "bad_field"),
    ('{"k":"a","d":"2021-01-02","x":"1.5"}', "bad_field"),
    ('{"k":"a","d":"nope","x":1}', "bad_field"),
    ('{"k":7,"d":"2021-01-02"}', "bad_field"),
    ('{"x":"NaN","d":"2021-01-02"}', None),
    ('{"K":"a","z":1}', "no_date"),
    ('{"schema":{},"payload":{"k":"a"}}', "no_date"),
    ('{"k":"a"', "not_object"),
    ("not json", "not_object"),
    ('[{"k":"a"}]', "not_object"),
    ("", "not_object"),
    (None, "not_object"),
    ('{"k":{"a":1},"d":"2021-01-02"}', "bad_field"),
    ('{"k":null,"d":"2021-01-02","x":null}', None),
    ('{"d":"2021-02-30"}', "bad_field"),
    ('{"x":true,"d":"2021-01-02"}', "bad_field"),
]


def test_message_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = [r.reason for r in J.message_problems(df, "value", TOY, "d").collect()]
    assert got == [reason for _, reason in CASES]


def test_decode_binds_by_name_and_types(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    rows = J.decode_observations(df, "value", schema=TOY).collect()
    assert rows[0] == (("a", dt.date(2021, 1, 2), 1.0))
    assert rows[2].x is None and rows[3].d is None
    assert str(rows[5].x) == "nan"
    assert all(v is None for v in rows[6])


def test_encoding_round_trips_exactly(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/covid_data.parquet").select(*OBSERVATION_COLUMNS)
    encoded = P.encode_rows_json(spark, odd_dir)
    values = [json.loads(r.value) for r in encoded.collect()]
    assert all(v is not None for d in values for v in d.values())
    back = encoded.select(J.decode_json("value").alias("o")).select("o.*")
    assert_same_rows(back.collect(), src.collect())


def _py_decode(raw):
    try:
        obj = json.loads(raw.decode("utf-8")) if raw is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(OBSERVATION_COLUMNS)
    out = []
    for f in OBSERVATION.fields:
        v = obj.get(f.name)
        if f.name in OBSERVATION_TEXT_COLUMNS:
            out.append(v if isinstance(v, str) else None)
        elif f.name == "date":
            try:
                out.append(dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None)
            except ValueError:
                out.append(None)
        elif isinstance(v, bool):
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif v in ("NaN", "Infinity", "-Infinity"):
            out.append(float(v.replace("Infinity", "inf")))
        else:
            out.append(None)
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_decode_topic_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = [(r["partition"], r["offset"], *_py_decode(r["value"]))
                for r in pq.read_table(f"{tables}/messages.parquet").to_pylist() if r["topic"] == "covid"]
    assert_same_rows(P.decode_topic_observations(spark, tables).collect(), expected)


def test_text_columns_take_strings_only(spark):
    """Made-up messages whose text fields hold other JSON types, or are followed by more text."""
    values = ['{"location":true,"date":"2024-01-01"}', '{"location":"x","date":"2024-01-02"}', '{"location":"y"} x', '{"location":"]}"}']
    rows = J.decode_observations(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.location for r in rows] == [None, "x", None, "]}"]
    assert str(rows[0].date) == "2024-01-01"
