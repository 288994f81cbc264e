import random
from datetime import timedelta

from paychron import schemas
from paychron.operators import alerts, latency, load_tests, series, traffic
from tests.support import (
    at,
    event,
    events,
    create_df,
    history,
    sample,
    collect_tuples,
    values,
    version,
)

NAN, INFINITY = float("nan"), float("inf")


def samples(spark, rows):
    return create_df(spark, schemas.METRIC_SAMPLES, rows)


def make_lag_samples(lags):
    labels = {"topic": "payments.raw", "topic_partition": "0"}
    return [
        row
        for seconds, lag in lags.items()
        for row in (
            sample("produced_offset", seconds, 100.0 + lag, **labels),
            sample("committed_offset", seconds, 100.0, consumer_group="job", **labels),
        )
    ]


def test_counter_increases_handle_resets_duplicates_and_invalid_readings(spark):
    readings = [5.0, 8.0, NAN, None, INFINITY, 12.0, 2.0, 2.0]
    rows = [sample("events_total", i, reading) for i, reading in enumerate(readings)]
    increases = values(
        series.counter_increases(samples(spark, rows * 2)),
        "increase",
        by=["sampled_at"],
    )
    assert increases == [0, 3, 4, 2, 0]


def test_trailing_rate_matches_brute_force_window_sum(spark, either_path):
    rng = random.Random(2)
    times = sorted(rng.sample(range(0, 6000, 30), 120))
    deltas = [0, *(rng.choice([0, 0, 0, 0.25, 7]) for _ in times[1:])]
    rows = [
        sample("events_total", t, float(sum(deltas[: i + 1])))
        for i, t in enumerate(times)
    ]
    rates_df = series.trailing_rate(
        samples(spark, rows), ["site"], timedelta(minutes=2)
    )
    assert values(rates_df, "value", by=["sampled_at"]) == [
        sum(delta for t, delta in zip(times, deltas) if now - 120 < t <= now) / 120
        for now in times
    ]


def test_gauge_alert_ends_at_threshold_or_after_sample_gap(spark, either_path):
    readings = {0: 31, 300: 50, 301: 40, 330: 30, 360: 99, 659: 99, 960: 31, 1260: 32}
    rows = [
        sample("e2e_latency_seconds", t, float(value)) for t, value in readings.items()
    ]
    assert collect_tuples(
        alerts.gauge_alerts(samples(spark, rows)), *alerts.ALERT_TIME_COLUMNS, "peak"
    ) == [
        (at(0), at(300), at(301), 50),
        (at(960), at(1260), at(1260), 32),
    ]


def test_multiple_custom_rules_apply_to_same_metric(spark):
    rules = [
        alerts.AlertRule(
            "low", "disk_free", 10, timedelta(0), "info", fires_below=True
        ),
        alerts.AlertRule(
            "full", "disk_free", 2, timedelta(0), "critical", fires_below=True
        ),
    ]
    rows = [
        sample("disk_free", i, reading) for i, reading in enumerate([20.0, 5.0, 1.0])
    ]
    assert collect_tuples(
        alerts.gauge_alerts(samples(spark, rows), rules), "severity", "fired_at"
    ) == [
        ("critical", at(2)),
        ("info", at(1)),
    ]


def test_counter_resets_and_missing_scrapes_do_not_trigger_alerts(spark):
    rows = [
        sample("insert_errors_total", t, 0.0 if t else 9.0) for t in range(0, 900, 30)
    ]
    rows += [sample("events_total", t, 5.0 * t) for t in [0, 300, 1500, 1530, 3000]]
    assert alerts.detect_write_errors(samples(spark, rows)).isEmpty()
    assert alerts.stalls(samples(spark, rows)).isEmpty()


def test_backlog_ends_only_when_lag_is_cleared(spark):
    lags = {0: 2000, 60: 2000, 300: -1, 360: 1000, 420: 0, 480: 5, 9000: 1001}
    backlogs_df = series.lag_recovery(samples(spark, make_lag_samples(lags)))
    assert collect_tuples(
        backlogs_df, "started_at", "peak_at", "recovery_s", "within_target"
    ) == [
        (at(0), at(0), 300, True),
        (at(480), at(9000), None, False),
    ]


def test_health_snapshot_ignores_stale_series(spark):
    rows = [
        sample("e2e_latency_seconds", 1000, 10.0, instance="1"),
        sample("e2e_latency_seconds", 700, 20.0, instance="2"),
        sample("e2e_latency_seconds", 699, 99.0, instance="3"),
        sample("events_total", 1000, 0.0),
        sample("validation_errors_total", 1000, 0.0),
        *make_lag_samples({699: 5}),
    ]
    columns = ["report_at", "latency_p50_s", "reject_pct", "insert_errors", "max_lag"]
    report_df = series.health_snapshot(samples(spark, rows))
    assert collect_tuples(report_df, *columns) == [(at(1000), 15, None, 0, None)]


def test_sla_uses_lag_for_ramp_runs_and_latency_for_other_runs(spark):
    def make_send(run_id, scenario, sent_s, latency_s=None, failed=False):
        processed_at = None if latency_s is None else at(sent_s + latency_s)
        labels = {"run_id": run_id, "site": "a", "scenario": scenario}
        return labels | {
            "sent_at": at(sent_s),
            "processed_at": processed_at,
            "failed": failed,
        }

    sends = [
        make_send(1, "ramp", 940, latency_s=99),
        make_send(2, "ramp", 939, latency_s=99),
        make_send(3, "baseline", 1240, latency_s=30),
        make_send(4, "baseline", 1241, latency_s=31),
        make_send(5, "baseline", 0, latency_s=-1),
        make_send(6, "baseline", 0, failed=True),
    ]
    lags_df = samples(spark, make_lag_samples({1000: 1000}))
    report_df = load_tests.sla_report(
        create_df(spark, schemas.LOAD_SENDS, sends), lags_df
    )
    assert collect_tuples(
        report_df, "run_id", "e2e_p99_s", "lag_after", "sla_passed"
    ) == [
        (1, 99, 1000, False),
        (2, 99, None, True),
        (3, 30, 1000, True),
        (4, 31, None, False),
        (5, None, None, True),
        (6, None, None, False),
    ]


def test_detects_arrival_gap_of_exactly_five_minutes(spark):
    events_df = events(
        spark, [event(arrived=t) for t in [0, 0, 299.999999, 599.999999, 601, 90_000]]
    )
    assert collect_tuples(
        traffic.find_arrival_gaps(events_df), "resumed_at", "silent_s"
    ) == [
        (at(599.999999), 300),
        (at(90_000), 89_399),
    ]


def test_latency_histogram_upper_bounds_are_inclusive(spark):
    delays = [-1, 0, 1, 1.001, 120, 121]
    history_df = history(
        spark, [version(i, 0, processed_ts=at(delay)) for i, delay in enumerate(delays)]
    )
    assert collect_tuples(
        latency.histogram(history_df), "cumulative", "bucket", "versions"
    ) == [
        (2, "1", 2),
        (3, "2", 1),
        (4, "120", 1),
        (5, "+Inf", 1),
    ]
