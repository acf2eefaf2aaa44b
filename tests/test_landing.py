"""Parsing the landing CSV lines: position and header binding, bad lines, the report."""

from __future__ import annotations

import pytest

from tests import landing_rules as rules
from tests.oracle import assert_same_rows
from vitalflow.plans import landing as L
from vitalflow.plans import pipeline as P
from vitalflow.schemas import OBSERVATION_COLUMNS
from vitalflow.sources.topics import FileTopics


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_positional_parse_matches_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = L.parse_landing_csv(spark, tables)
    assert got.columns == ["file_name", "line_no", *OBSERVATION_COLUMNS]
    assert_same_rows(got.collect(), rules.parse_by_position(tables))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_bad_lines_match_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(L.quarantine_bad_csv_rows(spark, tables).collect(), rules.bad_lines(tables))


def test_header_binding_follows_header(spark):
    rows = [
        ("a.csv", 1, "\ufeffiso_code,location,date,extra,total_cases\r"),
        ("a.csv", 2, 'X1,"Here, there",2021-01-02,9,5\r'),
        ("a.csv", 3, "\r"),
        ("b.csv", 1, "iso_code,continent,location,date,total_cases"),
        ("b.csv", 2, 'X2,Asia,"say ""hi""",2021-01-03, 7 '),
        ("b.csv", 3, "X3,Asia,short"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): r for r in L.parse_lines_by_name(lines).collect()}
    assert set(got) == {("a.csv", 2), ("b.csv", 2), ("b.csv", 3)}
    a = got[("a.csv", 2)]
    assert (a.iso_code, a.location, str(a.date), a.total_cases, a.continent) == \
        ("X1", "Here, there", "2021-01-02", 5.0, None)
    b = got[("b.csv", 2)]
    assert (b.location, b.total_cases) == ('say "hi"', 7.0)
    assert got[("b.csv", 3)].date is None
    positional = {(r.file_name, r.line_no): r for r in L.parse_lines(lines).collect()}
    assert positional[("a.csv", 2)].continent == "Here, there"


def test_report_from_csv_keeps_cutoff(spark, sf_mid):
    report = L.rate_report_from_csv(spark, sf_mid)
    parsed = L.parse_landing_csv(spark, sf_mid)
    assert report.count() == parsed.where("date >= DATE'2020-03-01'").count()


ODD_LINES = [
    'A1,ab"c,d"e,"say ""hi""",2021-01-02',
    "A2,lone\rreturn,x,2021-01-03\r",
    'A3,"","unclosed, with comma',
    'A4,"long ' + "x" * 50_000 + '",y,2021-01-04',
]


def test_stream_and_batch_split_lines_alike(spark, tmp_path):
    """Made-up lines with quotes inside cells, an unclosed quote and a lone carriage return."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes("\n".join(["iso_code,continent,location,date", *ODD_LINES, "\r", ""]).encode())
    lines = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(["header", *ODD_LINES, "\r", ""], 1)],
                                  "file_name string, line_no int, line string")
    topics = FileTopics(f"{tmp_path}/topics")
    P.ingest(spark, f"{tmp_path}/landing", topics, str(tmp_path / "job"))
    streamed = P.published_observations(spark, topics).collect()
    parsed = L.parse_lines(lines).drop("file_name", "line_no").collect()
    assert_same_rows(streamed, parsed)
    expected = [tuple(c or None for c in (rules.split(t.removesuffix("\r")) + [None] * 4)[:3]) for t in ODD_LINES]
    assert sorted(r[:3] for r in map(tuple, parsed)) == sorted(expected)
