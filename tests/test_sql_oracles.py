"""Queries compared with the DuckDB SQL that states their result."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from vitalflow.plans import changes, observations


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_of_topic_matches_sql(spark, request, folder):
    from vitalflow.operators.report import rate_report

    tables = request.getfixturevalue(folder)
    decoded = observations.decode_topic_observations(spark, tables).drop("partition", "offset")
    assert_same_rows(rate_report(decoded).collect(), duckdb_rows(observations.REPORT_OF_TOPIC_SQL, tables))
    later = rate_report(decoded, "2024-01-01")
    assert_same_rows(later.collect(), duckdb_rows(observations.REPORT_OF_TOPIC_SINCE_2024_SQL, tables))
