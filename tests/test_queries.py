"""Compare each built-in query with its DuckDB reference SQL and check its physical plan."""

from __future__ import annotations

import inspect

import pytest

from chemledger.queries.catalog import all_queries
from chemledger.session import setting
from tests.helpers import assert_matches_sql, data_dir, get_physical_plan

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture
def foreign_time_zone(spark):
    with setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        yield


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_the_sample_campaign(spark, name):
    folder = data_dir("sf0.01")
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, folder, SQL_STATEMENTS[name])
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(
    spark, odd_dir, tiny_ranges, foreign_time_zone, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, empty_dir, SQL_STATEMENTS[name])
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "pairwise_repulsion",
        "repulsion_steps",
        "geometry_checks",
        "shape_descriptors",
        "infer_bonds",
        "pair_distance_distribution",
        "molecule_fragments",
        "all_pair_correlations",
        "repeat_agreement",
        "clipped_property_stats",
        "property_outliers",
        "turnaround_percentiles",
        "collect_results",
        "export_completed",
        "list_properties",
    ],
)
def test_matches_sql_when_groups_exceed_task_row_limit(
    spark, odd_dir, tiny_groups, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    ["screen_live_store", "rebuild_store", "append_new_results", "record_submissions"],
)
def test_matches_sql_when_store_has_many_key_ranges(
    spark, odd_dir, tiny_key_ranges, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


def test_screen_by_property_sorts_results_and_pushes_down_filters(spark, odd_dir):
    hits_df = QUERIES["screen_by_property"](spark, odd_dir, "ΔG/'x'", 0.5)
    values = [row[-1] for row in hits_df.collect()]
    non_nan = [value for value in values if value == value]
    assert (
        non_nan == sorted(non_nan, reverse=True) == values[len(values) - len(non_nan) :]
    )
    assert min(non_nan) > 0.5
    assert "PushedFilters: [IsNotNull(property_name)" in get_physical_plan(hits_df)
    assert "inchi" not in get_physical_plan(hits_df)
