"""Service monitoring plans: traffic, latency, consumer lag, alerts and load tests."""

from pyspark.sql import DataFrame, SparkSession

from paychron.operators import alerts, latency, load_tests, series, traffic
from paychron.plans.inputs import read_valid_events
from paychron.sources.tables import read_table
from paychron.sources.workspace import new_scratch_path
from paychron.sources.writing import write_and_read_json


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of rejected, duplicate and new-version events, with the reject rate."""
    events_df = read_table(spark, data_dir, "payment_events")
    return traffic.compute_hourly_counters(
        events_df, read_table(spark, data_dir, "exchange_rates")
    )


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second rates of raw, rejected, late, versioned and published records by minute."""
    events_df = read_table(spark, data_dir, "payment_events")
    return traffic.compute_rates_per_minute(
        events_df, read_table(spark, data_dir, "exchange_rates")
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's event count, mean rate and peak minute, for capacity planning."""
    return traffic.daily_load(read_table(spark, data_dir, "payment_events"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of late events per source for each candidate watermark delay."""
    return traffic.lateness_profile(read_table(spark, data_dir, "payment_events"))


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five minutes or more between event arrivals."""
    return traffic.find_arrival_gaps(read_table(spark, data_dir, "payment_events"))


def active_payments_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active payments and event ids per trailing 24 hours, to size streaming state."""
    return traffic.active_payments(read_table(spark, data_dir, "payment_events"))


def latency_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end-to-end latency per source and minute."""
    return latency.gauge(read_table(spark, data_dir, "payment_history"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles per source and check them against the SLA."""
    return latency.daily_percentiles(read_table(spark, data_dir, "payment_history"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles over the full history, within a rank error of 0.1%."""
    return latency.approx_percentiles(read_table(spark, data_dir, "payment_history"))


def latency_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles for the source, transport and storage stages."""
    history_df = read_table(spark, data_dir, "payment_history")
    return latency.stage_percentiles(read_valid_events(spark, data_dir), history_df)


def slowest_job_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly duration percentiles per job stage from trace spans, and flag the slowest."""
    return latency.span_percentiles(read_table(spark, data_dir, "stage_spans"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions per source, hour and latency bucket, for the heat map."""
    return latency.histogram(read_table(spark, data_dir, "payment_history"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to per-second rates for each minute, handling counter resets."""
    return series.counter_rates(read_table(spark, data_dir, "metric_samples"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per consumer group and topic over time."""
    return series.consumer_lag(read_table(spark, data_dir, "metric_samples"))


def lag_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each large backlog's recovery time from peak lag and check it against the target."""
    return series.lag_recovery(read_table(spark, data_dir, "metric_samples"))


def metrics_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each deployment's latest latency, lag, checkpoint and error metrics."""
    report_df = series.health_snapshot(read_table(spark, data_dir, "metric_samples"))
    return write_and_read_json(report_df, new_scratch_path(spark, "metrics-snapshot"))


def gauge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when latency, checkpoint duration or heap usage stayed above its threshold."""
    return alerts.gauge_alerts(read_table(spark, data_dir, "metric_samples"))


def lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when consumer lag or the dead-letter backlog stayed above its threshold."""
    return alerts.lag_alerts(read_table(spark, data_dir, "metric_samples"))


def write_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when storage write errors persisted for at least two minutes."""
    return alerts.detect_write_errors(read_table(spark, data_dir, "metric_samples"))


def detect_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a worker processed under one event per second for at least five minutes."""
    return alerts.stalls(read_table(spark, data_dir, "metric_samples"))


def load_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, throughput, errors and send latency for each load test step."""
    return load_tests.step_stats(read_table(spark, data_dir, "load_sends"))


def load_test_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each load test run's SLA result for latency, consumer lag and send errors."""
    sends_df = read_table(spark, data_dir, "load_sends")
    report_df = load_tests.sla_report(
        sends_df, read_table(spark, data_dir, "metric_samples")
    )
    return write_and_read_json(report_df, new_scratch_path(spark, "load-report"))
