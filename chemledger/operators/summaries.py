"""Store summaries: counts by status, type, property name and unit label.

Window functions here run only over aggregated counts, never over the underlying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from chemledger.functions.numbers import finite_or_null, is_finite, percent
from chemledger.functions.status import is_completed, is_failure, is_terminal
from chemledger.scaling import groups
from chemledger.scaling.ranges import with_row_numbers
from chemledger.session import materialize


def rank_top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task keeps only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def _ranked(counts: DataFrame, label_col: str) -> DataFrame:
    frequency_window = Window.orderBy(desc("n"), asc_nulls_last(label_col))
    return counts.withColumn("rank", row_number().over(frequency_window))


def _ranked_counts(df: DataFrame, label_col: str) -> DataFrame:
    return _ranked(df.groupBy(label_col).agg(count("*").alias("n")), label_col)


def property_counts(properties: DataFrame) -> DataFrame:
    """Count rows per property name, ranked by descending frequency."""
    counts = materialize(properties.groupBy("property_name").agg(count("*").alias("n")))
    if counts.count() <= groups.TASK_GROUP_ROWS:
        return _ranked(counts, "property_name")
    with_sort_key = counts.withColumn("rarity", -col("n"))
    ranked = with_row_numbers(with_sort_key, [], ["rarity", "property_name"], "k")
    return ranked.selectExpr("property_name", "n", "int(k) AS rank")


def property_names(properties: DataFrame) -> DataFrame:
    """Return the distinct property names in sorted order."""
    return properties.select("property_name").distinct().orderBy("property_name")


def calculation_type_counts(calculations: DataFrame) -> DataFrame:
    """Count calculations per type, ranked by descending frequency."""
    return _ranked_counts(calculations, "calculation_type")


def status_shares(calculations: DataFrame) -> DataFrame:
    """Return calculation counts and percentages per status, ranked by descending frequency."""
    total = F.sum("n").over(Window.partitionBy())
    return _ranked_counts(calculations, "status").withColumn(
        "percent", percent(col("n"), total)
    )


def status_report(calculations: DataFrame) -> DataFrame:
    """Union ``calculation_type_counts`` and ``status_shares`` as the type and status sections."""
    type_counts = calculation_type_counts(calculations).selectExpr(
        "'type' AS section",
        "calculation_type AS label",
        "n",
        "double(NULL) AS percent",
        "rank",
    )
    return type_counts.union(
        status_shares(calculations).selectExpr(
            "'status'", "status", "n", "percent", "rank"
        )
    )


def recent_completed(calculations: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest ``k`` completed calculations; null times sort last, ties by lowest id."""
    completed = calculations.filter(is_completed())
    projected = completed.select("id", "formula", "calculation_type", "completion_time")
    return rank_top_k(projected, [desc_nulls_last("completion_time"), asc("id")], k)


def store_summary(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row of counts, plus the latest ids and property names if any job has completed.

    Calculations with a null status count only toward the total.
    """
    recent_ids = recent_completed(calculations).selectExpr(
        "sort_array(collect_list(struct(rank, id))).id"
    )
    property_stats = (
        properties.groupBy("property_name")
        .count()
        .selectExpr(
            "struct(sum(count) AS n, sort_array(collect_list(property_name)) AS names)"
        )
    )
    counts = calculations.agg(
        count("*").alias("total"),
        count_if(is_completed()).alias("completed"),
        count_if(is_failure()).alias("failed"),
        count_if(~is_terminal()).alias("pending"),
    )
    return counts.withColumns(
        {"recent": recent_ids.scalar(), "values": property_stats.scalar()}
    ).selectExpr(
        *counts.columns,
        "coalesce(values.n, 0) AS property_rows",
        "if(completed > 0, recent, NULL) AS recent_ids",
        "if(completed > 0, array_join(values.names, ', '), NULL) AS property_names",
    )


def unit_conflicts(properties: DataFrame) -> DataFrame:
    """List the unit labels of properties that have more than one, flagging the most frequent."""
    unit_stats = properties.groupBy("property_name", "units").agg(
        count("*").alias("n"),
        F.min(finite_or_null("property_value")).alias("min_value"),
        F.max(finite_or_null("property_value")).alias("max_value"),
    )
    property_window = Window.partitionBy("property_name")
    rank = row_number().over(
        property_window.orderBy(desc("n"), asc_nulls_last("units"))
    )
    return (
        unit_stats.withColumns(
            {"total": F.sum("n").over(property_window), "is_main": rank == 1}
        )
        .filter("n < total")
        .selectExpr(
            "property_name",
            "units",
            "n",
            "n / total AS share",
            "min_value",
            "max_value",
            "is_main",
        )
    )


def property_coverage(calculations: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the fraction of completed calculations with a finite value, per type and property."""
    completed = calculations.filter(is_completed()).selectExpr(
        "id AS calculation_id", "calculation_type"
    )

    def aggregate_by_calculation(df: DataFrame) -> DataFrame:
        return df.groupBy("calculation_id", "calculation_type", "property_name").agg(
            bool_or(is_finite("property_value")).alias("has_value"),
            count("*").alias("n"),
        )

    counts_by_property = (
        groups.join_and_reduce(
            completed, properties, "calculation_id", aggregate_by_calculation
        )
        .groupBy("calculation_type", "property_name")
        .agg(
            expr(
                "struct(count_if(has_value) AS valued, count_if(n > 1) AS repeated) AS counts"
            )
        )
        .groupBy("property_name")
        .agg(
            expr(
                "map_from_entries(collect_list((array(calculation_type), counts))) AS by_type"
            )
        )
    )
    type_counts = completed.groupBy("calculation_type").agg(
        count("*").alias("n_calculations")
    )
    return (
        counts_by_property.withColumn(
            "types", type_counts.selectExpr("collect_list(struct(*))").scalar()
        )
        .selectExpr("property_name", "by_type", "inline(types)")
        .selectExpr(
            "calculation_type",
            "property_name",
            "n_calculations",
            "coalesce(by_type[array(calculation_type)].valued, 0) AS n_with_value",
            "coalesce(by_type[array(calculation_type)].repeated, 0) AS n_repeated",
        )
        .withColumn("coverage", expr("n_with_value / n_calculations"))
    )
