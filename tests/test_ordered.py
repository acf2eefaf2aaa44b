"""Work that follows a global order, with one key spread over several tasks."""

from __future__ import annotations

import copy
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.test_described_changes import change, field, records
from vitalflow.operators import described_changes as DC
from vitalflow.operators import ordered


@pytest.fixture
def many_shares(spark):
    """Small shares stay apart, as large ones would."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_preceding_rows_match_a_plain_pass(spark, many_shares):
    draw = random.Random(2)
    rows = [(draw.choice(["hot", "hot", None, f"k{draw.randrange(40)}"]), i, draw.choice([None, f"v{i}"])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, n int, v string").repartition(5)
    for order, falling in ((["n"], False), ([F.desc("n")], True)):
        last, wanted = {}, {}
        for k, n, v in sorted(rows, key=lambda r: r[1], reverse=falling):
            wanted[n] = last.get(k)
            last[k] = v
        assert {r["n"]: r["before"] for r in ordered.with_preceding(df, ["k"], order, "v", "before").collect()} == wanted
    shares = ordered.in_even_shares(df, ["k", "n"]).where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert shares > 2
    assert ordered.with_preceding(df.where("n < 0"), ["k"], ["n"], "v", "before").count() == 0


def made_up_events(n: int) -> list[dict]:
    """Events of one collection; document ``hot`` gets a third of them, and few resets."""
    draw, events = random.Random(n), []
    for i in range(n):
        doc_id = draw.choice(["hot", f"d{draw.randrange(9)}", f"d{draw.randrange(200)}"])
        kind = "update" if doc_id == "hot" and i > 5 and i != n // 2 else draw.choice(["insert", "update", "update", "replace", "delete"])
        kind = "insert" if doc_id == "hot" and kind != "update" else kind
        event = {"_id": {"_data": f"e{i}"}, "operationType": kind, "clusterTime": {"$timestamp": {"t": i // 3, "i": i % 3}}, "documentKey": {"_id": doc_id}}
        if kind in ("insert", "replace"):
            event["fullDocument"] = {"_id": doc_id, "v": i, "meta": {"a": i}}
        if kind == "update":
            event["updateDescription"] = {"updatedFields": {draw.choice(["v", "meta.a", "meta.b.c", "new"]): draw.choice([i, None, {"x": i}])},
                                          "removedFields": draw.choice([[], ["w"], ["meta.b"]])}
        events.append(event)
    return events


def plain_documents(events: list[dict]) -> dict[str, dict | None]:
    docs, after = {}, {}
    for e in events:
        key = e["documentKey"]["_id"]
        if e["operationType"] in ("insert", "replace"):
            docs[key] = copy.deepcopy(e["fullDocument"])
        elif e["operationType"] == "delete":
            docs.pop(key, None)
        elif key in docs:
            for path, value in e["updateDescription"]["updatedFields"].items():
                node, (*parents, last) = docs[key], path.split(".")
                for name in parents:
                    node = node.setdefault(name, {})
                node[last] = value
            for path in e["updateDescription"]["removedFields"]:
                node, (*parents, last) = docs[key], path.split(".")
                for name in parents:
                    node = node.get(name, {})
                if isinstance(node, dict):
                    node.pop(last, None)
        after[e["_id"]["_data"]] = copy.deepcopy(docs.get(key))
    return after


def plain_schema_changes(values: list[str]) -> set[tuple]:
    changes = {}
    for v in values:
        m = json.loads(v)
        fields = next(f for f in m["schema"]["fields"] if f["field"] == "after")["fields"]
        kinds = {}
        for f in fields:
            kind = f.get("name", f["type"]).rpartition(".")[2]
            kinds[f["field"]] = f"Decimal({f['parameters']['scale']})" if kind == "Decimal" else kind
        changes[m["payload"]["source"]["table"], m["payload"]["source"]["lsn"]] = kinds
    found, before = set(), {}
    for (table, seq), kinds in sorted(changes.items()):
        old = before.get(table, {})
        found |= {(table, seq, f, old.get(f), kinds.get(f)) for f in old.keys() | kinds.keys() if old.get(f) != kinds.get(f)}
        before[table] = kinds
    return found


def test_schema_changes_match_a_plain_pass(spark, many_shares, odd_dir):
    a, b, geo = field("id", "int64"), field("n", "int32"), field("g", "struct", "io.x.Geometry")
    sets = [[a], [a, b], [b, a], [a, b, geo], [a, field("n", "int64")], [a, b], [a]]
    values = [change(t, i, "c", sets[(i // 20) % len(sets)], {"id": i})[1] for i in range(300) for t in ("t", "u")]
    messages = records(spark, [(None, v) for v in [*values, *values[:9], "junk"]]).repartition(3)
    assert {tuple(r) for r in DC.schema_changes(messages).collect()} == plain_schema_changes(values)
    stored = spark.read.parquet(os.path.join(odd_dir, "table_changes.parquet"))
    usable = [r["value"] for r in DC.read_envelopes(stored).where("columns IS NOT NULL AND table IS NOT NULL AND seq IS NOT NULL").select("value").collect()]
    assert {tuple(r) for r in DC.schema_changes(stored).collect()} == plain_schema_changes(usable)
