"""Queries for store-wide reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemledger.operators import history, summaries
from chemledger.operators.export import flatten_export
from chemledger.plans import analyze, publish
from chemledger.queries import shared_sql as sql
from chemledger.queries.correlation import CORRELATED, CORRELATE_PROPERTIES_SQL
from chemledger.schemas import CALCULATIONS, PROPERTIES
from chemledger.session import new_scratch_path
from chemledger.sources.tables import read_table, read_tables, create_scratch_ledger


def list_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored properties with their value counts, most frequent first."""
    return summaries.property_counts(read_table(spark, data_dir, PROPERTIES))


LIST_PROPERTIES_SQL = """
    SELECT property_name, count(*) AS n,
           (row_number() OVER (ORDER BY n DESC, property_name))::INT AS rank
    FROM calc_properties GROUP BY property_name"""


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calculations by type and by status."""
    return summaries.status_report(read_table(spark, data_dir, CALCULATIONS))


STATUS_REPORT_SQL = """
    SELECT section, label, count(*) AS n,
           if(section = 'type', NULL,
              round_even(1000 * count(*) / (SELECT count(*) FROM calculations), 0) / 10) AS percent,
           (row_number() OVER (PARTITION BY section ORDER BY n DESC, label NULLS LAST))::INT AS rank
    FROM (SELECT 'type' AS section, calculation_type AS label FROM calculations
          UNION ALL SELECT 'status', status FROM calculations)
    GROUP BY section, label"""


def recent_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently completed calculations."""
    return summaries.recent_completed(read_table(spark, data_dir, CALCULATIONS))


RECENT_COMPLETED_SQL = """
    SELECT (row_number() OVER (ORDER BY completion_time DESC NULLS LAST, id))::INT AS rank,
           id, formula, calculation_type, completion_time
    FROM calculations WHERE status = 'COMPLETED' QUALIFY rank <= 5"""


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties stored with multiple unit labels, whose statistics therefore mix units."""
    return summaries.unit_conflicts(read_table(spark, data_dir, PROPERTIES))


UNIT_CONFLICTS_SQL = """
    SELECT property_name, units, count(*) AS n, count(*) / sum(count(*)) OVER name AS share,
           min(property_value) FILTER (isfinite(property_value)) AS min_value,
           max(property_value) FILTER (isfinite(property_value)) AS max_value,
           row_number() OVER (name ORDER BY n DESC, units NULLS LAST) = 1 AS is_main
    FROM calc_properties GROUP BY property_name, units
    WINDOW name AS (PARTITION BY property_name) QUALIFY count(*) OVER name > 1"""


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of completed calculations with a value for each property, by type."""
    return summaries.property_coverage(
        *read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    )


PROPERTY_COVERAGE_SQL = """
    WITH done AS (FROM calculations WHERE status = 'COMPLETED'),
    delivered AS (
        SELECT id, calculation_type AS type, property_name AS name, count(*) AS n,
               bool_or(isfinite(property_value)) AS has_value
        FROM done JOIN calc_properties ON id = calculation_id GROUP BY ALL),
    grid AS (
        SELECT calculation_type,
               unnest((SELECT list(DISTINCT name) FROM delivered)) AS property_name,
               n_calculations
        FROM (SELECT calculation_type, count(*) AS n_calculations FROM done GROUP BY ALL))
    SELECT grid.*, count(*) FILTER (has_value) AS n_with_value,
           count(*) FILTER (n > 1) AS n_repeated,
           n_with_value / n_calculations AS coverage
    FROM grid LEFT JOIN delivered
        ON type IS NOT DISTINCT FROM calculation_type AND name = property_name
    GROUP BY calculation_type, property_name, n_calculations"""


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround percentiles of completed calculations by submission week and type."""
    return history.turnaround_percentiles(read_table(spark, data_dir, CALCULATIONS))


TURNAROUND_PERCENTILES_SQL = """
    SELECT week_start, calculation_type, len(times) AS n, list_avg(times) AS mean_seconds,
           times[(50 * n + 99) // 100] AS p50_seconds, times[(90 * n + 99) // 100] AS p90_seconds,
           times[(99 * n + 99) // 100] AS p99_seconds
    FROM (SELECT date_trunc('week', submission_time)::DATE AS week_start, calculation_type,
                 list_sort(list(epoch(completion_time - submission_time))) AS times
          FROM calculations WHERE status = 'COMPLETED' AND completion_time >= submission_time
          GROUP BY ALL)"""


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted, finished and pending jobs for each day of the campaign."""
    return history.daily_backlog(read_table(spark, data_dir, CALCULATIONS))


DAILY_BACKLOG_SQL = f"""
    WITH jobs AS (
        SELECT status, submission_time::DATE AS began,
               if({sql.IS_TERMINAL_SQL}, greatest(began, completion_time::DATE), NULL) AS ended
        FROM calculations WHERE submission_time IS NOT NULL),
    days AS (
        SELECT unnest(range(min(began), max(greatest(began, ended)) + 1, INTERVAL 1 DAY))::DATE
               AS day
        FROM jobs)
    SELECT day, (SELECT count(*) FROM jobs WHERE began = day) AS submitted,
           (SELECT count(*) FROM jobs WHERE ended = day) AS finished,
           (SELECT count(*) FROM jobs WHERE ended = day AND status <> 'COMPLETED') AS failed,
           (SELECT count(*) FROM jobs WHERE began <= day)
           - (SELECT count(*) FROM jobs WHERE ended <= day) AS backlog
    FROM days"""


def approx_distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct molecules."""
    return history.approx_distinct_molecules(read_table(spark, data_dir, CALCULATIONS))


def export_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed calculations as JSON and return the written documents, flattened."""
    tables = read_tables(spark, data_dir, CALCULATIONS, PROPERTIES)
    path = new_scratch_path(spark, "export")
    publish.export_json(*tables, path)
    return flatten_export(
        publish.read_export(spark, path, dict(tables[0].dtypes)["id"])
    )


EXPORT_COMPLETED_SQL = """
    SELECT id, smiles, inchi, formula, calculation_type, property_name, property_value, units
    FROM calculations LEFT JOIN calc_properties ON id = calculation_id WHERE status = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY id, property_name
        ORDER BY property_value DESC NULLS LAST, units DESC NULLS LAST) = 1"""


def analyze_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports and the export, and return a summary count for each."""
    root = create_scratch_ledger(spark, data_dir, CALCULATIONS, PROPERTIES)
    return analyze.analyze_store(
        spark,
        root,
        f"{root}/reports",
        list_properties=True,
        status=True,
        analyze="total_energy",
        correlate=CORRELATED,
        export_as="lines",
    )


ANALYZE_STORE_SQL = f"""
    SELECT 1 AS position, 'list_properties' AS report, count(DISTINCT property_name) AS n
    FROM calc_properties
    UNION ALL SELECT 2, 'status_report', count(*) FROM calculations
    UNION ALL SELECT 3, 'analyze_property', count(*) FILTER (property_name = 'total_energy')
        FROM calc_properties
    UNION ALL SELECT 4, 'correlate_properties', max(n) FROM ({CORRELATE_PROPERTIES_SQL})
    UNION ALL SELECT 5, 'export_completed', count(*) FILTER (status = 'COMPLETED')
        FROM calculations"""
