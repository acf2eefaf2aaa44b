"""Round-trip properties over generated rows: CSV lines and JSON messages."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from vitalflow.functions import json_codec as J
from vitalflow.schemas import OBSERVATION, OBSERVATION_COLUMNS

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12) | \
    st.sampled_from(["", ",", '"', '""', 'a,"b"', " lead", "trail ", "é/ñ — ü"])


def _line(cells):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    return buf.getvalue()


FLOATS = st.floats(allow_nan=True, allow_infinity=True, width=64) | st.none()
DATES = st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)) | st.none()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(TEXT, st.none()), DATES, st.lists(FLOATS, min_size=51, max_size=51)),
                     min_size=1, max_size=20))
def test_json_messages_decode_back(spark, rows):
    data = []
    for text, day, floats in rows:
        it = iter(floats)
        data.append(tuple(day if f.name == "date" else text if f.name in ("iso_code", "continent", "location",
                                                                            "tests_units") else next(it)
                          for f in OBSERVATION.fields))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(data)],
                               "__i int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                        for f in OBSERVATION.fields))
    values = df.select("__i", J.encode_json(df, OBSERVATION_COLUMNS).alias("value"))
    back = J.decode_observations(values, "value", keep=("__i",))
    got = [tuple(r[c] for c in OBSERVATION_COLUMNS) for r in back.orderBy("__i").collect()]
    assert len(got) == len(data)
    for want, have in zip(data, got):
        assert all(_same(a, b) for a, b in zip(want, have)), (want, have)
