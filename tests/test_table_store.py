"""The JDBC append's transaction flow, against a recording stand-in for the database.

No database runs here: the connection below is a made-up object that records the SQL it
is given and keeps the ledger of written batch ids in memory.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from vitalflow.plans.pipeline import republish_table
from vitalflow.sources import table_store as S
from vitalflow.sources.topics import FileTopics, read_topic


class _ResultSet:
    def __init__(self, n):
        self.n = n

    def next(self):
        return True

    def getLong(self, i):
        return self.n


class _Prepared:
    def __init__(self, conn, sql):
        self.conn, self.sql, self.args = conn, sql, {}

    def setString(self, i, v):
        self.args[i] = v

    def setLong(self, i, v):
        self.args[i] = v

    def executeQuery(self):
        return _ResultSet(1 if (self.args[1], self.args[2]) in self.conn.ledger else 0)

    def executeUpdate(self):
        self.conn.log.append(("prepared", self.sql))
        if self.sql.startswith("INSERT INTO") and "batches" in self.sql:
            self.conn.pending.add((self.args[1], self.args[2]))
        return 1


class _Statement:
    def __init__(self, conn):
        self.conn = conn

    def executeUpdate(self, sql):
        self.conn.log.append(("sql", sql))
        if sql.startswith("CREATE TABLE") and self.conn.ledger_exists:
            raise RuntimeError("exists")
        if sql.startswith("CREATE TABLE"):
            self.conn.ledger_exists = True
        return 0


class _Connection:
    def __init__(self):
        self.log, self.ledger, self.pending, self.ledger_exists = [], set(), set(), False

    def createStatement(self):
        return _Statement(self)

    def prepareStatement(self, sql):
        return _Prepared(self, sql)

    def setAutoCommit(self, flag):
        self.log.append(("autocommit", flag))

    def commit(self):
        self.ledger |= self.pending
        self.pending = set()
        self.log.append(("commit", None))

    def close(self):
        pass


@pytest.fixture
def fake_db(monkeypatch):
    conn = _Connection()
    writes = []
    monkeypatch.setattr(S, "_jdbc_connection", lambda spark, table: conn)
    monkeypatch.setattr(DataFrameWriter, "jdbc",
                        lambda self, url, table, mode=None, properties=None: writes.append((table, mode)))
    return conn, writes


def test_jdbc_batch_is_moved_and_recorded_in_one_transaction(spark, fake_db):
    conn, writes = fake_db
    table = S.JdbcTable("jdbc:fake:db", "covid_new_rate", {"user": "u"})
    rows = spark.createDataFrame([("a", 1)], "location string, n int")
    S.append_batch(rows, table, "transform", 7)
    assert writes == [("covid_new_rate_stage_transform_7", "overwrite"), ("covid_new_rate", "append")]
    kinds = [k for k, _ in conn.log]
    moved = kinds.index("autocommit")
    assert conn.log[moved] == ("autocommit", False)
    assert conn.log[moved + 1] == ("sql", "INSERT INTO covid_new_rate SELECT * FROM covid_new_rate_stage_transform_7")
    assert conn.log[moved + 2][1].startswith("INSERT INTO covid_new_rate_batches")
    assert conn.log[moved + 3] == ("commit", None)
    assert conn.ledger == {("transform", 7)}
    S.append_batch(rows, table, "transform", 7)
    assert len(writes) == 2
    S.append_batch(rows, table, "transform", 8)
    assert conn.ledger == {("transform", 7), ("transform", 8)}


def test_bounds_become_sql_literals():
    cases = [(Decimal("3"), "c <= 3"), (dt.datetime(2024, 1, 2), "c <= TIMESTAMP '2024-01-02 00:00:00'"), (dt.date(2024, 1, 2), "c <= DATE '2024-01-02'")]
    for end, first in cases:
        assert S.range_predicates("c", {1: end, 2: end}) == ["c IS NULL", first, first.replace("<=", ">")]
    assert S.range_predicates("c", {1: 5}) == ["c IS NULL", "c IS NOT NULL"]
    assert S.range_predicates("c", {}) == ["c IS NULL", "c IS NOT NULL"]


def test_any_table_is_republished_with_its_own_columns(spark, tmp_path):
    row = (b"\xff\x00", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), 7, float("nan"), None)
    table = S.FileTable(f"{tmp_path}/t")
    schema = "b binary, t timestamp, n long, d double, missing string"
    spark.createDataFrame([row, row], schema).write.parquet(table.path)
    topics = FileTopics(f"{tmp_path}/topics")
    republish_table(spark, table, topics, "t", predicate="n = 7")
    records = read_topic(spark, topics, "t", stream=False).selectExpr("key", "from_json(string(value), 'b binary, t timestamp, n long, d double, missing string') AS r")
    found = records.select("key", "r.*").collect()
    assert len(found) == 2 and found[0].key is None
    assert (bytes(found[0].b), found[0].t, found[0].n, found[0].missing) == (row[0], row[1], 7, None) and math.isnan(found[0].d)
