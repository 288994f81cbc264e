"""Declarative alert rules that fire on sustained threshold breaches."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import MINUTE, to_micros, micros_between
from paychron.operators import series
from paychron.operators.ordered import KeyedOrder, previous
from paychron.operators.rows import lookup, union_all
from paychron.sources.workspace import materialize
from paychron.vocabulary import DEAD_LETTER_TOPIC

WORKER_KEY = ["site", "instance"]
ALERT_TIME_COLUMNS = ["started_at", "fired_at", "ended_at"]


class AlertRule(NamedTuple):
    """Fires once `signal` has been strictly above (or below) `threshold` for `duration`."""

    name: str
    signal: str
    threshold: float
    duration: timedelta
    severity: str
    fires_below: bool = False


HIGH_LATENCY = AlertRule(
    "high_latency", "e2e_latency_seconds", 30, 5 * MINUTE, "critical"
)
GAUGE_RULES = (
    HIGH_LATENCY,
    AlertRule(
        "slow_checkpoint", "checkpoint_duration_ms", 25_000, 3 * MINUTE, "warning"
    ),
    AlertRule("memory_pressure", "heap_used_pct", 80, 5 * MINUTE, "warning"),
)
LAG_RULES = (
    AlertRule("consumer_lag_high", "total_lag", 10_000, 5 * MINUTE, "warning"),
    AlertRule("dead_letters_growing", "dead_letter_max_lag", 0, MINUTE, "info"),
    AlertRule(
        "dead_letters_large", "dead_letter_total_lag", 100, 15 * MINUTE, "warning"
    ),
)
WRITE_ERRORS = AlertRule(
    "write_errors", "insert_errors_total", 0, 2 * MINUTE, "critical"
)
STALL = AlertRule(
    "no_events", "events_total", 1, 5 * MINUTE, "critical", fires_below=True
)


def apply_rules(signals: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per sample and rule matching its `signal`, with a `breach` flag."""
    matching_rules = F.filter(
        F.array(*map(_rule_to_struct, rules)), lambda r: r["watches"] == F.col("signal")
    )
    breach = F.expr("if(fires_below, value < threshold, value > threshold)")
    return signals.select("*", F.inline(matching_rules)).withColumn("breach", breach)


def mark_breach_runs(samples: KeyedOrder, start: str = "sampled_at") -> KeyedOrder:
    """Add `started_at` for each run of consecutive breaches and an `is_firing` flag per sample.

    A run ends at a non-breaching sample or at a gap long enough to make the series stale.
    Its start time comes from the `start` column of its first sample.
    """
    prev_sample = F.col("_last")
    breach = F.col("breach")
    is_contiguous = micros_between(
        prev_sample["sampled_at"], "sampled_at"
    ) <= to_micros(series.STALE_AFTER)
    new_run_start = F.when(
        breach & ~(prev_sample["breach"] & is_contiguous).eqNullSafe(True), F.col(start)
    )
    started_at = F.when(breach, F.coalesce(new_run_start, "_earlier_start"))
    is_sustained = micros_between(started_at, "sampled_at") >= F.col("duration_micros")
    run_columns = {"started_at": started_at, "is_firing": is_sustained.eqNullSafe(True)}
    return (
        samples.scan(_last=previous(F.struct("sampled_at", "breach")))
        .scan(_earlier_start=previous(new_run_start))
        .transform(
            lambda df: df.withColumns(run_columns).drop("_last", "_earlier_start")
        )
    )


def find_sustained_breaches(
    signals: DataFrame,
    labels: Sequence[str],
    rules: Sequence[AlertRule],
    sampling_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per breach run lasting its rule's duration, with the worst value as `peak`.

    `signals` must have the label columns, `signal`, `sampled_at` and `value`. If given,
    `sampling_df` is sampled in its place; see `KeyedOrder.of`.
    """
    keys = ["rule_name", *labels]
    if sampling_df is not None:
        sampling_df = sampling_df.withColumn(
            "rule_name", F.explode(F.lit([rule.name for rule in rules]))
        )
    samples = KeyedOrder.of(
        apply_rules(signals, rules), keys, ["sampled_at"], sampling_df
    )
    return (
        mark_breach_runs(samples)
        .rows()
        .where("breach")
        .groupBy(*keys, "severity", "started_at", "fires_below")
        .agg(
            F.expr("min(sampled_at) FILTER (WHERE is_firing) AS fired_at"),
            F.expr("max(sampled_at) AS ended_at"),
            F.expr("if(fires_below, min(value), max(value)) AS peak"),
        )
        .where("fired_at IS NOT NULL")
        .drop("fires_below")
    )


def gauge_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = GAUGE_RULES
) -> DataFrame:
    """Return alerts per worker. Rules can target any metric or the derived `heap_used_pct`."""
    scrape_key = [*WORKER_KEY, "sampled_at"]
    finite_samples = series.filter_finite_samples(samples)
    metric = F.col("metric")
    heap_metrics = ["heap_used_bytes", "heap_max_bytes"]
    is_monitored = metric.isin([rule.signal for rule in rules])
    is_heap = metric.isin(heap_metrics)
    gauges = (
        finite_samples.where(is_monitored)
        .groupBy(*scrape_key, metric.alias("signal"))
        .agg(F.max("reading").alias("value"))
    )
    heap_usage = (
        finite_samples.where(is_heap)
        .groupBy(*scrape_key)
        .agg(
            *(
                F.expr(f"max(reading) FILTER (WHERE metric = '{m}') AS {m}")
                for m in heap_metrics
            )
        )
        .where("heap_max_bytes > 0 AND heap_used_bytes IS NOT NULL")
        .selectExpr(
            *scrape_key,
            "'heap_used_pct' AS signal",
            "100 * heap_used_bytes / heap_max_bytes AS value",
        )
    )
    sampling_df = finite_samples.where(is_monitored | is_heap)
    return find_sustained_breaches(
        union_all([gauges, heap_usage]), WORKER_KEY, rules, sampling_df
    )


def lag_alerts(samples: DataFrame, rules: Sequence[AlertRule] = LAG_RULES) -> DataFrame:
    """Return alerts on consumer lag and the dead-letter backlog, per group and across groups."""
    lags = materialize(series.consumer_lag(samples))
    dead_letter_lags = lags.where(F.col("topic") == DEAD_LETTER_TOPIC)
    dead_letter_totals = (
        dead_letter_lags.groupBy("site", "topic", "sampled_at")
        .agg(F.sum("total_lag").alias("total_lag"))
        .withColumn("consumer_group", F.lit(""))
    )
    signals = union_all(
        df.selectExpr(
            *series.LAG_KEY, "sampled_at", f"'{name}' AS signal", f"{value} AS value"
        )
        for name, df, value in [
            ("total_lag", lags, "total_lag"),
            ("dead_letter_max_lag", dead_letter_lags, "max_lag"),
            ("dead_letter_total_lag", dead_letter_totals, "total_lag"),
        ]
    )
    group_and_total = F.expr("explode(array(consumer_group, ''))")
    sampling_df = lags.withColumn("consumer_group", group_and_total)
    return find_sustained_breaches(signals, series.LAG_KEY, rules, sampling_df)


def detect_write_errors(
    samples: DataFrame, rule: AlertRule = WRITE_ERRORS, lookback: timedelta = 2 * MINUTE
) -> DataFrame:
    """Return periods of sustained write failures per worker."""
    counters = samples.where(F.col("metric") == rule.signal)
    rates = series.trailing_rate(counters, WORKER_KEY, lookback)
    return _rate_alerts(rates, rule, counters, "peak_per_s")


def stalls(
    samples: DataFrame, rule: AlertRule = STALL, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return each worker's near-idle periods, skipping its initial incomplete `lookback` window."""
    counters = samples.where(F.col("metric") == rule.signal)
    first_seen = (
        series.filter_finite_samples(counters)
        .groupBy(*WORKER_KEY)
        .agg(F.min("sampled_at").alias("first_at"))
    )
    rates = lookup(
        series.trailing_rate(counters, WORKER_KEY, lookback),
        first_seen,
        WORKER_KEY,
        "inner",
    )
    full_window_rates = rates.where(
        micros_between("first_at", "sampled_at") >= to_micros(lookback)
    )
    return _rate_alerts(full_window_rates, rule, counters, "lowest_per_s")


def _rate_alerts(
    rates: DataFrame, rule: AlertRule, sampling_df: DataFrame, peak_name: str
) -> DataFrame:
    runs = find_sustained_breaches(
        rates.withColumn("signal", F.lit(rule.signal)), WORKER_KEY, [rule], sampling_df
    )
    return runs.select(*WORKER_KEY, *ALERT_TIME_COLUMNS, F.col("peak").alias(peak_name))


def _rule_to_struct(rule: AlertRule) -> Column:
    fields = {
        "rule_name": rule.name,
        "watches": rule.signal,
        "threshold": float(rule.threshold),
        "duration_micros": to_micros(rule.duration),
        "severity": rule.severity,
        "fires_below": rule.fires_below,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
