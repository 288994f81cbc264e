"""Compare each plan with its reference SQL on the input tables and on a skewed, corrupted copy."""

import importlib
import math

import pytest

from paychron.plans import maintenance_sql, monitoring_sql
from paychron.plans.catalog import discover_plans
from paychron.sources.tables import SCHEMAS
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

PLANS = discover_plans()

# These plans return estimates, file sizes or timings and are tested separately below.
PLANS_WITHOUT_EXACT_RESULT = {
    "active_payments_estimate",
    "latency_percentiles_approx",
    "table_profile",
    "live_latency_monitor",
}

# DuckDB reformats numbers and keeps the first duplicate key, so these plans use a Python reference.
PLANS_WITHOUT_SQL = PLANS_WITHOUT_EXACT_RESULT | {
    "schema_drift_report",
    "stream_from_rebuilt_tables",
}

# Plans that use a separate code path when the input has a hot key.
ORDER_DEPENDENT_PLANS = [
    "classify_events",
    "scd2_change_log",
    "scd2_event_time_history",
    "merge_event_increment",
    "history_with_late",
    "repair_late_history",
    "audit_point_in_time",
    "audit_trail",
    "version_field_changes",
    "dq_version_chronology",
    "throughput_per_minute",
    "latency_percentiles",
    "counter_rates",
    "lag_recovery",
    "gauge_alerts",
    "lag_alerts",
    "detect_stalls",
    "load_step_stats",
    "lookup_current",
    "dq_report",
]

# Inject skew and bad data into every third row: one stuck payment, one hot series and one long run.
STUCK = {"payment_id": "'STUCK'", "source_system": "'ACQUIRING'"}
SKEW_OVERRIDES = {
    "payment_events": STUCK
    | {
        "arrived_at": "arrived_at + to_microseconds(n % 7)",
        "event_ts": "event_ts - n % 5 * 86400000",
        "merchant_id": "if(n % 2 = 0, merchant_id, NULL)",
    },
    "payment_history": STUCK
    | {
        "version": "n // 12 * 2 + n % 5",
        "processed_ts": "TIMESTAMPTZ '2026-03-30 11:30:00'",
        "amount_rub": "if(n % 2 = 0, amount_rub, NULL)",
    },
    "audit_requests": STUCK,
    "metric_samples": {
        **dict.fromkeys(
            ["site", "instance", "topic", "topic_partition", "consumer_group"], "'x'"
        ),
        "metric": "['events_total', 'e2e_latency_seconds', 'produced_offset', 'committed_offset']"
        "[1 + n // 3 % 4]",
        "sampled_at": "TIMESTAMPTZ '2026-03-30 08:00:00' + to_seconds(n // 12 * 30)",
        "reading": "[n // 400 * 900, n % 700 / 10, n % 900 * 50, 5000][1 + n // 3 % 4]",
    },
    "load_sends": {"run_id": "0", "step_no": "1"},
}


def get_reference_sql(name):
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper()
    )


def assert_matches_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(get_reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(PLANS[name](spark, str(data_dir)).toArrow(), expected)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def skewed_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    connection = connect_duckdb(data_dir)
    for table, schema in SCHEMAS.items():
        overrides = SKEW_OVERRIDES.get(table, {})
        columns = [
            f"if(n % 3 = 0, {overrides.get(c, c)}, {c}) AS {c}" for c in schema.names
        ]
        numbered_sql = f"(SELECT *, row_number() OVER () AS n FROM {table})"
        relation = connection.sql(f"SELECT {', '.join(columns)} FROM {numbered_sql}")
        relation.write_parquet(str(output_dir / f"{table}.parquet"))
    return output_dir


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLANS_WITHOUT_SQL]
)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_PLANS)
def test_plan_matches_reference_sql_on_skewed_data(
    spark, skewed_dir, small_slices, name
):
    assert_matches_sql(spark, skewed_dir, name)


def test_active_payments_are_estimated_within_five_percent(spark, data_dir):
    result_df = PLANS["active_payments_estimate"](spark, str(data_dir))
    exact_rows = (
        connect_duckdb(data_dir)
        .sql(f"{monitoring_sql.EXACT_ACTIVE_PAYMENTS} ORDER BY 1")
        .fetchall()
    )
    for estimated, exact in zip(
        collect_tuples(result_df, *result_df.columns), exact_rows, strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_latency_percentiles_are_estimated_within_rank_error(spark, data_dir):
    latencies = connect_duckdb(data_dir).sql(monitoring_sql.LATENCIES).fetchall()
    rows = PLANS["latency_percentiles_approx"](spark, str(data_dir)).collect()
    assert {row.source_system for row in rows} == {
        "ALL",
        *(source for source, _, _ in latencies),
    }
    for row in rows:
        sorted_latencies = sorted(
            s for source, _, s in latencies if row.source_system in (source, "ALL")
        )
        assert row.versions == len(sorted_latencies)
        for quantile, estimate in [
            (0.5, row.p50_s),
            (0.95, row.p95_s),
            (0.99, row.p99_s),
        ]:
            min_rank = max(1, math.floor((quantile - 0.001) * len(sorted_latencies)))
            max_rank = math.ceil((quantile + 0.001) * len(sorted_latencies))
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_table_profile_reports_ranges_and_file_sizes(spark, skewed_dir):
    profile_df = PLANS["table_profile"](spark, str(skewed_dir))
    expected_ranges = (
        connect_duckdb(skewed_dir).sql(maintenance_sql.TABLE_RANGES).to_arrow_table()
    )
    assert_same_rows(profile_df.drop("bytes_on_disk").toArrow(), expected_ranges)
    for name, size in collect_tuples(profile_df, "table_name", "bytes_on_disk"):
        assert size == (skewed_dir / f"{name}.parquet").stat().st_size


def test_live_monitor_accounts_for_every_message(spark, data_dir):
    batches = PLANS["live_latency_monitor"](spark, str(data_dir)).collect()
    connection = connect_duckdb(data_dir)
    for counter, query in [
        ("messages", "FROM payment_messages"),
        ("rejected", get_reference_sql("quarantine_rejects")),
        ("new_versions", get_reference_sql("stream_payment_history")),
    ]:
        assert sum(batch[counter] for batch in batches) == len(connection.sql(query))
    first_batch, *_, last_batch = sorted(batches)
    assert last_batch.waiting_max_s > first_batch.working_s
    for batch in batches:
        assert batch.messages == batch.rejected + batch.duplicates + batch.new_versions
        assert 0 < batch.latency_p50_s <= batch.latency_p99_s <= batch.latency_max_s
        assert batch.sla_met == (batch.latency_p99_s <= 30)
