from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from chemledger.operators import (
    correlation,
    history,
    outliers,
    screening,
    statistics,
    summaries,
)
from chemledger.plans import analyze
from chemledger.queries.molecules import DIVERSE_CANDIDATES_SQL, diverse_candidates
from chemledger.scaling import groups
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.sources.ledger import Ledger
from chemledger.sources.tables import (
    MissingStoreError,
    register_existing_tables,
    read_table,
)
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    create_df,
    write_parquet,
)


def values(spark, property_name, numbers):
    return create_df(
        spark,
        PROPERTIES,
        [(i, property_name, number) for i, number in enumerate(numbers)],
    )


def test_stats_count_all_rows_but_aggregate_only_finite_values(spark):
    stats_df = statistics.property_stats(
        values(spark, "a", [1.0, 2.0, 3.0, None, NAN, INF])
    )
    assert_rows_equal(stats_df, [("a", 6, 3, 1.0, 3.0, 2.0, 1.0)])


@pytest.mark.parametrize("numbers", [[float(n) for n in range(31)], [5.0] * 3])
def test_histogram_matches_numpy(spark, numbers):
    counts, edges = np.histogram(numbers, 30)
    expected = [("a", i, edges[i], edges[i + 1], counts[i]) for i in range(30)]
    assert_rows_equal(
        statistics.property_histogram(values(spark, "a", numbers)), expected
    )


def test_status_percentages_round_half_to_even(spark):
    statuses = ["A"] + ["B"] * 3 + [None] * 12
    shares_df = summaries.status_shares(
        create_df(spark, "status string", [(s,) for s in statuses])
    )
    assert_rows_equal(
        shares_df.select("status", "percent"),
        [("A", 6.2), ("B", 18.8), (None, 75.0)],
        0,
    )


def test_property_names_are_sorted_by_code_point(spark):
    properties_df = create_df(
        spark, PROPERTIES, [(1, name) for name in ("b", "Δ", "B", "b", "a ")]
    )
    assert summaries.property_names(properties_df).collect() == [
        ("B",),
        ("a ",),
        ("b",),
        ("Δ",),
    ]


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_clipping_stops_after_ten_iterations(spark, monkeypatch, task_rows):
    monkeypatch.setattr(groups, "TASK_GROUP_ROWS", task_rows)
    numbers = [0.0, 1.0] * 20 + [10.0**power for power in range(2, 16)]
    stats_df = outliers.clipped_property_stats(values(spark, "a", numbers))
    retained_values = numbers[:-10]
    assert_rows_equal(
        stats_df,
        [
            (
                "a",
                None,
                54,
                44,
                10,
                np.mean(retained_values),
                np.std(retained_values, ddof=1),
            )
        ],
    )


def test_rejects_too_few_properties_and_column_name_collisions(spark, root):
    properties_df = values(spark, "a", [1.0])
    for names in (["a/b", "a_b"], ["calculation_id"], []):
        with pytest.raises(ValueError):
            correlation.property_matrix(properties_df, names)
    with pytest.raises(ValueError), Ledger(spark, root).commit() as commit:
        analyze.write_correlations(commit, properties_df, ["a"])


def test_correlates_properties_with_colliding_column_names(spark, root):
    series = {"band_gap": [1, 2, 3], "Band_Gap": [3, 2, 1], "band/gap": [1, 3, 2]}
    rows = [
        (i, name, float(value))
        for name in series
        for i, value in enumerate(series[name])
    ]
    with Ledger(spark, root).commit() as commit:
        correlations_table = analyze.write_correlations(
            commit, create_df(spark, PROPERTIES, rows), list(series)
        )
    expected = [("band_gap", "Band_Gap", -1), ("band_gap", "band/gap", 0.5)]
    expected.append(("Band_Gap", "band/gap", -0.5))
    assert_rows_equal(
        commit.written(correlations_table).select("prop_a", "prop_b", "r"), expected
    )
    points_df = commit.ledger.read(commit.ledger.tables["top_pair_points"])
    assert_rows_equal(points_df.select("x", "y"), [(1, 3), (2, 2), (3, 1)])


def test_screening_finds_nan_in_parquet_file_with_values_below_threshold(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "calc_properties.parquet", PROPERTIES, [(1, "a", NAN), (1, "a", 1.0)]
    )
    input_dfs = create_df(spark, CALCULATIONS, [(1,)]), read_table(
        spark, tmp_path, PROPERTIES
    )
    assert_rows_equal(
        screening.screen_by_property(*input_dfs, "a", 2.0), [(1, None, None, NAN)]
    )


def test_pareto_front_is_complete_with_range_partitions_and_ties(spark, tiny_ranges):
    points = (
        [(x, x) for x in range(30)] * 2
        + [(x, x + 1) for x in range(30)]
        + [(7, 7)] * 20
    )
    properties = [
        (i, name, float(value), "eV")
        for i, point in enumerate(points)
        for name, value in zip(("band_gap", "formation_energy"), point)
    ]
    calculations = [
        (i, None, None, None, None, "COMPLETED") for i in range(len(points))
    ]
    pareto_df = screening.pareto_candidates(
        create_df(spark, CALCULATIONS, calculations),
        create_df(spark, PROPERTIES, properties),
    )
    assert_rows_equal(
        pareto_df.select("id"), [(i,) for i, (x, y) in enumerate(points) if x == y]
    )


def test_diverse_candidates_are_independent_of_shortlist_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(screening, "_SHORTLIST", 3)
    assert_matches_sql(
        diverse_candidates(spark, odd_dir), odd_dir, DIVERSE_CANDIDATES_SQL
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_approx_quantiles_are_within_rank_error_bound(spark, odd_dir, is_odd):
    input_dir = odd_dir if is_odd else data_dir("sf0.1")
    with connect_duckdb(input_dir) as connection:
        statement = """SELECT property_name, list_sort(list(property_value)) FROM calc_properties
            WHERE isfinite(property_value) GROUP BY ALL"""
        sorted_values = dict(connection.execute(statement).fetchall())
    rows = statistics.approx_property_quantiles(
        read_table(spark, input_dir, PROPERTIES)
    ).collect()
    assert len(rows) == 7 * len(sorted_values)
    for name, percentile, n, estimate in rows:
        min_rank = bisect_left(sorted_values[name], estimate) + 1
        max_rank = bisect_right(sorted_values[name], estimate)
        assert n == len(sorted_values[name]) and min_rank <= max_rank
        assert (
            min_rank - 0.001 * n - 1 <= percentile * n / 100 <= max_rank + 0.001 * n + 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir):
    statement = """
        SELECT date_trunc('month', submission_time)::DATE AS month, count(*),
               count(DISTINCT smiles), count(DISTINCT formula), list(DISTINCT smiles)
        FROM calculations WHERE submission_time IS NOT NULL GROUP BY month ORDER BY month"""
    for input_dir in (odd_dir, data_dir("sf0.1")):
        approx_df = history.approx_distinct_molecules(
            read_table(spark, input_dir, CALCULATIONS)
        )
        with connect_duckdb(input_dir) as connection:
            exact_rows, seen = connection.execute(statement).fetchall(), {None}
        for row, (*counts, molecules) in zip(
            sorted(approx_df.collect()), exact_rows, strict=True
        ):
            seen.update(molecules)
            assert list(row[:2]) == counts[:2]
            assert row[2:] == pytest.approx((*counts[2:], len(seen) - 1), rel=0.02)


def test_runs_only_selected_reports_and_supports_special_characters_in_names(
    spark, root, odd_dir
):
    output_dir = f"{root}/reports"
    property_name = "ΔG/'x'"
    with pytest.raises(MissingStoreError):
        analyze.analyze_store(spark, root, output_dir, status=True)
    register_existing_tables(spark, root, odd_dir, CALCULATIONS, PROPERTIES)
    summary_df = analyze.analyze_store(
        spark,
        root,
        output_dir,
        analyze=property_name,
        correlate=[property_name, "energy/atom"],
    )
    assert [row.position for row in summary_df.collect()] == [3, 4]

    report_ledger = Ledger(spark, output_dir)
    report_dfs = {
        name: report_ledger.read(table) for name, table in report_ledger.tables.items()
    }
    assert list(report_dfs) == [
        "ΔG_'x'_distribution",
        "ΔG_'x'_report",
        "property_matrix",
        "top_correlations",
        "top_pair_points",
    ]
    assert report_dfs["ΔG_'x'_distribution"].count() == 30
    assert report_dfs["property_matrix"].columns == [
        "calculation_id",
        "ΔG_'x'",
        "energy_atom",
    ]
    (pair,) = report_dfs["top_correlations"].collect()
    points = np.array(report_dfs["top_pair_points"].select("x", "y").collect())
    assert (pair.n, pair.r) == (len(points), pytest.approx(np.corrcoef(points.T)[0, 1]))
