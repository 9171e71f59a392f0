"""Check reports that have a SQL equivalent against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from chemledger.llm import queries
from tests.helpers import assert_rows_equal, data_dir


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.near_duplicate_report, queries.NEAR_DUPLICATE_REPORT_SQL),
        (queries.boilerplate_report, queries.BOILERPLATE_REPORT_SQL),
        (queries.contamination_report, queries.CONTAMINATION_REPORT_SQL),
        (queries.search_report, queries.SEARCH_REPORT_SQL),
    ],
    ids=["near_duplicates", "boilerplate", "contamination", "search"],
)
def test_report_matches_reference_sql(spark, report, statement):
    input_dir = data_dir("sf0.01")
    result_df = report(spark, input_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
