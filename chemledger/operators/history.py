"""Campaign metrics over time: status history, outages, turnaround, backlog and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    dense_rank,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from chemledger.functions.status import is_completed, is_failure, is_terminal
from chemledger.functions.times import truncate_to_minute, seconds_between
from chemledger.operators.polling import with_status
from chemledger.scaling.joins import join_groups
from chemledger.scaling.quantiles import exact_percentiles
from chemledger.scaling.ranges import RANGE, RangePartitioner
from chemledger.session import materialize

# 2^16 registers give distinct counts a relative error of about 0.4 percent.
_HLL_LG_CONFIG_K = 16


def status_periods(responses: DataFrame) -> DataFrame:
    """Collapse each job's consecutive polls with the same status into periods, by poll time.

    Periods are computed per range partition to avoid skew from heavily polled jobs. Periods that
    span a range boundary are then merged.
    """
    partitioner = RangePartitioner(responses, ["job_id"], ["polled_at", "seq"])
    polls = with_status(responses).select("job_id", "polled_at", "seq", "status")
    polls = partitioner.label(polls.distinct() if partitioner.crowded else polls)
    segments = materialize(_status_periods_per_range(polls, partitioner))
    boundary_info = struct("periods_before", "first_continues", "last")
    merged_period_sql = (
        "coalesce(if(ended_at IS NULL, seam.last, NULL), struct(n_polls, ended_at))"
    )
    return (
        partitioner.attach(
            segments,
            _stitch_range_boundaries(segments, partitioner),
            seam=boundary_info,
        )
        .filter("piece > 1 OR seam.first_continues IS NOT TRUE")
        .withColumn("whole", expr(merged_period_sql))
        .select(
            "job_id",
            expr("piece + coalesce(seam.periods_before, 0L)").alias("period_no"),
            "status",
            "started_at",
            "whole.ended_at",
            seconds_between("started_at", "whole.ended_at").alias("seconds"),
            "whole.n_polls",
        )
    )


def _stitch_range_boundaries(
    segments: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    """Compute boundary metadata for each range of a split job from its first and last segments.

    Each row holds the number of preceding periods, whether the first segment continues a period
    from the previous range, and the poll count and end time of the last segment's merged period.
    """
    job_window = Window.partitionBy("job_id").orderBy(RANGE, "piece")
    period_window = Window.partitionBy("job_id", "period_no")
    new_periods = (
        when(col("piece") > 1, col("piece") - 1)
        .when(lag("status").over(job_window) == col("status"), 0)
        .otherwise(1)
    )
    ended_at = coalesce("ended_at", lead("started_at").over(job_window))
    merged_period = struct(
        F.sum("n_polls").over(period_window).alias("n_polls"),
        max_by("ended_at", RANGE).over(period_window).alias("ended_at"),
    )
    return (
        partitioner.of_cut_groups(segments)
        .filter("piece = 1 OR ended_at IS NULL")
        .withColumns({"new_periods": new_periods, "ended_at": ended_at})
        .withColumn("period_no", F.sum("new_periods").over(job_window))
        .withColumn("whole", merged_period)
        .groupBy("job_id", RANGE)
        .agg(
            expr("max(period_no - piece) AS periods_before"),
            expr("min(new_periods) = 0 AS first_continues"),
            expr("max_by(whole, piece) AS last"),
        )
    )


def _status_periods_per_range(
    polls: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    """Return the same-status segments within each range of a job's polls, numbered by ``piece``.

    The last segment in each range has a null ``ended_at``.
    """
    window = partitioner.window
    flagged_polls = polls.withColumns(
        {
            "poll_no": dense_rank().over(window),
            "opens": ~lag("status").over(window).eqNullSafe(col("status")),
            "is_last": lead("seq").over(window).isNull(),
        }
    )
    next_boundary = lead(struct("poll_no", "opens", "polled_at")).over(window)
    return (
        flagged_polls.filter("opens OR is_last")
        .withColumns({"piece": row_number().over(window), "next": next_boundary})
        .filter("opens")
        .selectExpr(
            "job_id",
            RANGE,
            "piece",
            "status",
            "polled_at AS started_at",
            "if(next.opens, next.polled_at, NULL) AS ended_at",
            "coalesce(next.poll_no, poll_no) - poll_no + if(next.opens, 0L, 1L) AS n_polls",
        )
    )


def failure_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize distinct failed fetches into bursts with gaps of less than a minute.

    Failures in the same clock minute always share a burst, so they are pre-aggregated and the
    window functions process at most one row per minute, regardless of the number of failures.
    """
    per_job_minute = materialize(
        failures.groupBy(truncate_to_minute("polled_at").alias("minute"), "job_id").agg(
            F.min("polled_at").alias("first"),
            F.max("polled_at").alias("last"),
            count("*").alias("n"),
        )
    )
    window = Window.orderBy("minute")
    bursts = (
        per_job_minute.groupBy("minute")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("gap", col("first") - lag("last").over(window))
        .withColumn("opening", expr("if(gap < INTERVAL '1' MINUTE, NULL, first)"))
        .select("minute", F.max("opening").over(window).alias("started_at"))
    )
    return (
        join_groups(per_job_minute, bursts, ["minute"])
        .groupBy("started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_failures"),
            count_distinct("job_id").alias("n_jobs"),
        )
    )


def turnaround_percentiles(calculations: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of turnaround time in seconds, by week and type."""
    completed = calculations.filter(is_completed()).filter(
        "completion_time >= submission_time"
    )
    durations = completed.select(
        expr(
            "date_sub(date(submission_time), weekday(date(submission_time))) AS week_start"
        ),
        "calculation_type",
        seconds_between("submission_time", "completion_time").alias("seconds"),
    )
    group_cols = ["week_start", "calculation_type"]
    means = durations.groupBy(*group_cols).agg(
        count("*").alias("n"), avg("seconds").alias("mean_seconds")
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    return join_groups(
        means,
        exact_percentiles(durations, group_cols, "seconds", percentiles),
        group_cols,
    )


def daily_backlog(calculations: DataFrame) -> DataFrame:
    """Count submitted, finished, failed and open calculations per day, including inactive days."""
    submitted_on = to_date("submission_time")
    finished_on = when(
        is_terminal(), greatest(submitted_on, to_date("completion_time"))
    )
    events = calculations.filter("submission_time IS NOT NULL").select(
        posexplode(array(submitted_on, finished_on)).alias("event", "day"),
        is_failure().alias("is_failure"),
    )
    window = Window.orderBy("day")
    active_days = (
        events.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count_if(event = 0) AS submitted"),
            expr("count_if(event = 1) AS finished"),
            expr("count_if(event = 1 AND is_failure) AS failed"),
        )
        .withColumns(
            {
                "backlog": F.sum(expr("submitted - finished")).over(window),
                "days": coalesce(datediff(lead("day").over(window), "day"), lit(1)),
            }
        )
    )
    return active_days.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS later"
    ).selectExpr(
        "date_add(day, later) AS day",
        *(
            f"if(later = 0, {name}, 0) AS {name}"
            for name in ("submitted", "finished", "failed")
        ),
        "backlog",
    )


def approx_distinct_molecules(calculations: DataFrame) -> DataFrame:
    """Estimate distinct molecules and formulas per month, and cumulative distinct molecules.

    HyperLogLog sketches are built in one pass; the cumulative count merges the sketches rather
    than rescanning the rows.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first, because the sketch would skip empty strings.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_agg(hashed, _HLL_LG_CONFIG_K).alias(col_name)

    monthly_sketches = (
        calculations.filter("submission_time IS NOT NULL")
        .groupBy(trunc(to_date("submission_time"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_calculations"),
            build_sketch("smiles"),
            build_sketch("formula"),
        )
    )
    cumulative_sketch = hll_union_agg("smiles").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_calculations",
        hll_sketch_estimate("smiles").alias("molecules"),
        hll_sketch_estimate("formula").alias("formulas"),
        hll_sketch_estimate(cumulative_sketch).alias("molecules_so_far"),
    )
