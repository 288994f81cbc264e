"""Compute load test metrics and SLA results from send records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import MINUTE, period_index, seconds_between, add_duration
from paychron.operators import quantiles, series
from paychron.operators.latency import P99_LIMIT_S
from paychron.operators.rows import max_row_per_key

RUN_KEY = ["run_id", "site", "scenario"]
STEP_KEY = ["run_id", "step_no"]

# Exclusive SLA limits on the send error percentage (all runs) and the final lag (ramp runs only).
ERROR_PCT_LIMIT = 1
LAG_LIMIT = 1000

# How far before and after the end of a run to look for its final lag sample.
LAG_LOOKBACK = 4 * MINUTE
LAG_GRACE_PERIOD = MINUTE


def step_stats(sends: DataFrame) -> DataFrame:
    """Compute event count, throughput, errors and send latency for each step."""
    step_totals = sends.groupBy(*STEP_KEY).agg(
        F.max("target_rps").alias("rps_target"),
        F.count("*").alias("events_sent"),
        F.count_if("failed").alias("errors"),
        seconds_between(F.min("sent_at"), F.max("sent_at")).alias("duration_s"),
    )
    timed_sends = sends.where(series.is_finite("send_ms"))
    send_latency = quantiles.rank_within_groups(timed_sends, STEP_KEY, "send_ms").agg(
        quantiles.median().alias("p50_ms"), quantiles.nearest_rank(99).alias("p99_ms")
    )
    return step_totals.join(send_latency, STEP_KEY, "left").selectExpr(
        *STEP_KEY,
        "rps_target",
        "events_sent",
        "errors",
        "100 * errors / (events_sent + errors) AS error_pct",
        "duration_s",
        "coalesce(try_divide(events_sent, duration_s), 0) AS rps_actual",
        "coalesce(p50_ms, 0) AS p50_ms",
        "coalesce(p99_ms, 0) AS p99_ms",
    )


def sla_report(sends: DataFrame, samples: DataFrame) -> DataFrame:
    """Check each run's error rate and, if measured, final lag (ramps) or p99 latency (others)."""
    runs = sends.groupBy(*RUN_KEY).agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("events_sent"),
        F.count_if("failed").alias("errors"),
    )
    delays = sends.withColumn("seconds", seconds_between("sent_at", "processed_at"))
    latency = quantiles.rank_within_groups(
        delays.where("seconds >= 0"), RUN_KEY, "seconds"
    ).agg(quantiles.nearest_rank(99).alias("e2e_p99_s"))
    attempts_sql = "if(scenario = 'ramp', events_sent, events_sent + errors)"
    within_limit_sql = (
        f"if(scenario = 'ramp', lag_after < {LAG_LIMIT}, e2e_p99_s <= {P99_LIMIT_S})"
    )
    return (
        runs.selectExpr("*", f"100 * errors / {attempts_sql} AS error_pct")
        .join(latency, RUN_KEY, "left")
        .join(_get_final_lag(runs, samples), RUN_KEY, "left")
        .selectExpr(
            "*",
            f"error_pct < {ERROR_PCT_LIMIT} AND {within_limit_sql} IS NOT FALSE AS sla_passed",
        )
    )


def _get_final_lag(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the last lag sample near each run's end, joining only two time buckets of its site."""
    bucket_width = LAG_LOOKBACK + LAG_GRACE_PERIOD
    earliest = add_duration("ended_at", -LAG_LOOKBACK)
    latest = add_duration("ended_at", LAG_GRACE_PERIOD)
    periods = F.sequence(
        period_index(earliest, bucket_width), period_index(latest, bucket_width)
    )
    lag_samples = series.intake_lag(samples).withColumn(
        "period", period_index("sampled_at", bucket_width)
    )
    samples_in_range = (
        runs.withColumn("period", F.explode(periods))
        .join(lag_samples, ["site", "period"])
        .where(F.col("sampled_at").between(earliest, latest))
    )
    final_samples = max_row_per_key(
        samples_in_range, RUN_KEY, ["sampled_at", "max_lag"]
    )
    return final_samples.selectExpr(*RUN_KEY, "max_lag AS lag_after")
