"""Generate reports on the store and write them as tables in an output ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chemledger.operators import correlation, statistics, summaries
from chemledger.plans.publish import export_json, read_export
from chemledger.schemas import Table
from chemledger.sources.ledger import Commit, Ledger
from chemledger.sources.tables import open_tables

# The SQL expression for each report's summary metric, in report execution order.
_SUMMARY_METRICS = {
    "list_properties": "count(*)",
    "status_report": "coalesce(sum(n) FILTER (WHERE section = 'status'), 0)",
    "analyze_property": "sum(n) FILTER (WHERE section = 'stats')",
    "correlate_properties": "max(n)",
    "export_completed": "count(*)",
}


def write_report(commit: Commit, name: str, df: DataFrame) -> Table:
    """Add a report table to the commit, overwriting any existing table with the same name."""
    table = Table.like(name, df)
    commit.replace(table, df)
    return table


def write_property_report(
    commit: Commit, calculations: DataFrame, properties: DataFrame, name: str
) -> Table:
    """Write a property's histogram to NAME_distribution and its full report to NAME_report."""
    table_prefix = correlation.column_name(name)
    histogram = statistics.property_histogram(
        statistics.filter_by_names(properties, name)
    )
    histogram = commit.written(
        write_report(commit, f"{table_prefix}_distribution", histogram)
    )
    report = statistics.property_report(calculations, properties, name, histogram)
    return write_report(commit, f"{table_prefix}_report", report)


def write_correlations(
    commit: Commit, properties: DataFrame, names: Sequence[str]
) -> Table:
    """Write property_matrix, top_correlations and top_pair_points for the named properties."""
    correlation.require_at_least_two_names(names)
    matrix = write_report(
        commit, "property_matrix", correlation.pivot_properties(properties, names)
    )
    cases = correlation.complete_cases(commit.written(matrix), names)
    ranked = write_report(
        commit, "top_correlations", correlation.top_correlations(cases, names)
    )
    points = correlation.top_pair_points(cases, names, commit.written(ranked))
    write_report(commit, "top_pair_points", points)
    return ranked


def analyze_store(
    spark: SparkSession,
    root: str,
    output: str,
    list_properties: bool = False,
    status: bool = False,
    analyze: str | None = None,
    correlate: Sequence[str] | None = None,
    export_as: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Write the selected reports from a single store snapshot to the ledger at ``output``.

    Reports start in parameter order and are committed together. ``export_as`` is ``lines`` or
    ``array``; the export is written to ``export_path``, which defaults to ``OUTPUT/export``.
    Returns (position, report, n) for each report that ran.
    """
    if export_as not in (None, "lines", "array"):
        raise ValueError(f"Unknown export form: {export_as}")
    if not (list_properties or status or analyze is not None or correlate or export_as):
        raise ValueError("Choose at least one report")
    if correlate:
        correlation.require_at_least_two_names(correlate)
    store = Ledger(spark, root)
    export_path = export_path or f"{output}/export"
    calculations, properties = open_tables(store)
    tables = {}
    with Ledger(spark, output).commit() as commit:
        if list_properties:
            counts = summaries.property_counts(properties)
            tables["list_properties"] = write_report(commit, "property_counts", counts)
        if status:
            status_counts = summaries.status_report(calculations)
            tables["status_report"] = write_report(
                commit, "status_counts", status_counts
            )
        if analyze is not None:
            report = write_property_report(commit, calculations, properties, analyze)
            tables["analyze_property"] = report
        if correlate:
            tables["correlate_properties"] = write_correlations(
                commit, properties, correlate
            )
        if export_as:
            export_json(
                calculations, properties, export_path, array=export_as == "array"
            )

    reports = {name: commit.written(table) for name, table in tables.items()}
    if export_as:
        reports["export_completed"] = read_export(spark, export_path, store.id_type)
    summary_dfs = (
        reports[name].select(
            lit(position).alias("position"),
            lit(name).alias("report"),
            expr(metric).alias("n"),
        )
        for position, (name, metric) in enumerate(_SUMMARY_METRICS.items(), 1)
        if name in reports
    )
    return reduce(DataFrame.union, summary_dfs)
