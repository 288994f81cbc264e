"""Calculations over scraped monitoring series: counter rates, consumer lag and snapshots."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
    seconds_between,
)
from paychron.operators import quantiles
from paychron.operators.ordered import KeyedOrder, previous
from paychron.operators.rows import max_row_per_key, lookup
from paychron.schemas import SERIES_KEY
from paychron.sources.workspace import materialize
from paychron.vocabulary import RAW_TOPIC

LAG_KEY = ["site", "consumer_group", "topic"]

# Readings older than this are considered stale.
STALE_AFTER = 5 * MINUTE

LARGE_BACKLOG = 1000
RECOVERY_TARGET = 5 * MINUTE


def is_finite(column_name: str) -> Column:
    """Return false for NaN and the infinities, which Spark orders above or below all numbers."""
    return F.abs(column_name) < float("inf")


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    return samples.where(is_finite("reading"))


def counter_increases(counters: DataFrame) -> DataFrame:
    """Compute each distinct sample's `increase`, treating a decrease as a counter reset to zero."""
    increase = "CASE WHEN reading < earlier THEN reading ELSE coalesce(reading - earlier, 0) END"
    return (
        KeyedOrder.of(filter_finite_samples(counters), SERIES_KEY, ["sampled_at"])
        .transform(lambda samples: samples.distinct())
        .scan(earlier=previous("reading"))
        .rows()
        .selectExpr(*SERIES_KEY, "sampled_at", f"{increase} AS increase")
    )


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate of every counter, by site and minute."""
    return (
        counter_increases(samples.where(F.col("metric").endswith("_total")))
        .groupBy(
            "site", "metric", period_start("sampled_at", MINUTE).alias("minute_start")
        )
        .agg(F.sum("increase").alias("increase"))
        .withColumn("per_second", F.col("increase") / 60)
    )


def trailing_rate(
    counters: DataFrame, labels: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Compute the counters' per-second rate over `lookback` at each sample time, as `value`.

    Time is split into buckets of that length. A trailing window covers the start of the sample's
    bucket and the end of the previous one, so it takes two running sums. No task processes more
    than two buckets of a series, and nothing is subtracted, so an idle counter gives exactly zero.
    """
    total_increase = F.sum("increase").alias("rise")
    increases = (
        counter_increases(counters).groupBy(*labels, "sampled_at").agg(total_increase)
    )
    bucketed = increases.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumns(
        {
            "block": period_index("sampled_at", lookback) + F.col("ahead"),
            "offset": F.pmod(F.unix_micros("sampled_at"), F.lit(to_micros(lookback))),
        }
    )
    by_bucket = Window.partitionBy(*labels, "block")
    up_to_offset = by_bucket.orderBy("offset")
    after_offset = by_bucket.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    current_sum = F.expr("sum(if(ahead = 0, rise, 0))").over(up_to_offset)
    previous_sum = F.coalesce(
        F.expr("sum(if(ahead = 1, rise, 0))").over(after_offset), F.lit(0)
    )
    return (
        bucketed.withColumn(
            "value", (current_sum + previous_sum) / lookback.total_seconds()
        )
        .where("ahead = 0")
        .select(*labels, "sampled_at", "value")
    )


def committed_offsets(samples: DataFrame) -> DataFrame:
    return filter_finite_samples(samples).where("metric = 'committed_offset'")


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute produced minus committed offsets, by consumer group, topic and scrape."""
    join_keys = ["site", "topic", "topic_partition", "sampled_at"]
    produced = (
        filter_finite_samples(samples)
        .where("metric = 'produced_offset'")
        .groupBy(*join_keys)
        .agg(F.max("reading").alias("produced"))
    )
    return (
        lookup(committed_offsets(samples).distinct(), produced, join_keys, "inner")
        .groupBy(*LAG_KEY, "sampled_at")
        .agg(
            F.expr("count(*) AS partition_count"),
            F.expr("sum(produced - reading) AS total_lag"),
            F.expr("max(produced - reading) AS max_lag"),
        )
    )


def lag_recovery(samples: DataFrame) -> DataFrame:
    """Find large backlogs and measure their recovery time from peak lag to zero."""
    lag = F.col("total_lag")
    sampled_at = F.col("sampled_at")
    is_lagging = lag > 0
    peak = F.min(F.struct((-lag).alias("depth"), sampled_at))
    lags = KeyedOrder.of(
        consumer_lag(samples), LAG_KEY, ["sampled_at"], committed_offsets(samples)
    )
    # Sessionize by the previous lag-free scrape: a group is one backlog and the scrape ending it.
    return (
        lags.scan(last_clear=previous(F.when(~is_lagging, sampled_at)))
        .rows()
        .groupBy(*LAG_KEY, "last_clear")
        .agg(
            F.min(sampled_at).alias("started_at"),
            peak["sampled_at"].alias("peak_at"),
            F.max(lag).alias("peak_lag"),
            F.max(F.when(~is_lagging, sampled_at)).alias("cleared_at"),
        )
        .where(F.col("peak_lag") > LARGE_BACKLOG)
        .drop("last_clear")
        .withColumn("recovery_s", seconds_between("peak_at", "cleared_at"))
        .withColumn(
            "within_target",
            (F.col("recovery_s") <= RECOVERY_TARGET.total_seconds()).eqNullSafe(True),
        )
    )


def intake_lag(samples: DataFrame) -> DataFrame:
    """Return the maximum partition lag on the raw topic, by site and scrape."""
    return (
        consumer_lag(samples.where(F.col("topic") == RAW_TOPIC))
        .groupBy("site", "sampled_at")
        .agg(F.max("max_lag").alias("max_lag"))
    )


def health_snapshot(samples: DataFrame) -> DataFrame:
    """Summarize each site's health at its latest scrape, excluding stale series."""
    latest = materialize(
        max_row_per_key(
            filter_finite_samples(samples), SERIES_KEY, ["sampled_at", "reading"]
        )
    )
    report_times = latest.groupBy("site").agg(F.max("sampled_at").alias("report_at"))
    is_fresh = micros_between("sampled_at", "report_at") <= to_micros(STALE_AFTER)
    fresh_samples = lookup(latest, report_times, ["site"], "inner").where(is_fresh)

    def get_reading(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("reading"))

    rejected = F.sum(get_reading("validation_errors_total"))
    received = F.sum(get_reading("events_total"))
    totals = fresh_samples.groupBy("site", "report_at").agg(
        F.max(get_reading("checkpoint_duration_ms")).alias("checkpoint_ms"),
        F.try_divide(100 * rejected, received).alias("reject_pct"),
        F.sum(get_reading("insert_errors_total").otherwise(0)).alias("insert_errors"),
    )
    latencies = fresh_samples.where("metric = 'e2e_latency_seconds'")
    percentiles = quantiles.rank_within_groups(
        latencies, ["site"], "reading", like=latest
    ).agg(
        quantiles.interpolated_percentile(50).alias("latency_p50_s"),
        quantiles.interpolated_percentile(99).alias("latency_p99_s"),
    )
    latest_lags = max_row_per_key(
        intake_lag(samples), ["site"], ["sampled_at", "max_lag"]
    )
    return (
        totals.join(percentiles, "site", "left")
        .join(latest_lags, "site", "left")
        .select(
            "site",
            "report_at",
            "latency_p50_s",
            "latency_p99_s",
            "checkpoint_ms",
            "reject_pct",
            "insert_errors",
            F.when(is_fresh, F.col("max_lag")).alias("max_lag"),
        )
    )
