"""Test reports on small synthetic datasets against hand-calculated results."""

import base64
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from paychron.plans.catalog import discover_plans
from paychron.sources.tables import SCHEMAS
from tests.support import (
    HOUR_S,
    at,
    event,
    with_offsets,
    merchant,
    to_epoch_millis,
    quote,
    sample,
    collect_tuples,
    version,
)

DAY_S = 24 * HOUR_S


@pytest.fixture
def run(spark, tmp_path):
    """Provide a plan runner that collects the named columns; omitted input tables are empty."""

    def run_plan(name, columns, options=None, **tables):
        for table_name, schema in SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                with_offsets(tables.get(table_name, [])), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return collect_tuples(
            discover_plans()[name](spark, str(tmp_path), **(options or {})),
            *columns.split(),
        )

    return run_plan


SAMPLE_EVENTS = [
    event("e1", 0),
    event("e1", 1, status="reused id"),
    event("same content", 2),
    event("rejected", 3, amount="0"),
    event("late", 60, happened=-700, status="SETTLED"),
    event("e2", HOUR_S, status="VOID"),
]


def test_ingest_counters(run):
    columns = (
        "hour_start events_seen rejected duplicates new_versions reject_pct over_limit"
    )
    assert run("ingest_counters", columns, payment_events=SAMPLE_EVENTS) == [
        (at(0), 5, 1, 2, 2, 20, True),
        (at(HOUR_S), 1, 0, 0, 1, 0, False),
    ]


def test_throughput_per_minute(run):
    metrics = ["raw", "dead_letter", "late", "new_versions", "processed"]
    columns = " ".join(["minute_start", *(f"{metric}_per_s" for metric in metrics)])
    expected_counts = {0: [4, 1, 0, 1, 1], 60: [1, 0, 1, 1, 2], HOUR_S: [1, 0, 0, 1, 2]}
    assert run("throughput_per_minute", columns, payment_events=SAMPLE_EVENTS) == [
        (at(start), *(count / 60 for count in counts))
        for start, counts in expected_counts.items()
    ]


def test_conflicting_ids_and_lateness(run):
    conflicts = run(
        "conflicting_event_ids",
        "event_id copies contents",
        payment_events=SAMPLE_EVENTS,
    )
    assert conflicts == [("e1", 2, 2)]
    profile = run(
        "lateness_profile", "allowed_minutes late_share", payment_events=SAMPLE_EVENTS
    )
    assert profile == [
        (0, 0.2),
        (1, 0.2),
        (5, 0.2),
        (10, 0.2),
        (30, 0),
        (60, 0),
        (1440, 0),
    ]


def test_daily_load_uses_covered_duration_for_partial_days(run):
    records = [event(arrived=seconds) for seconds in (0, 61, 62, DAY_S, 2 * DAY_S - 1)]
    columns = "arrival_date covered_s mean_per_s peak_per_s peak_minute"
    assert run("daily_load", columns, payment_events=records) == [
        (date(2026, 3, 7), 43_200, 3 / 43_200, 2 / 60, at(60)),
        (date(2026, 3, 8), 86_400, 1 / 86_400, 1 / 60, at(DAY_S)),
        (date(2026, 3, 9), 43_200, 1 / 43_200, 1 / 60, at(2 * DAY_S - 60)),
    ]


def test_storage_latency_uses_first_write_of_open_version(run):
    history_rows = [
        version(1, 0, written=2),
        version(1, 0, written=900),
        version(1, 0, end=1),
    ]
    records = [event(arrived=5, happened=1, ingestion_ts=to_epoch_millis(4))]
    columns = "stage measurements p99_ms"
    assert run(
        "latency_by_stage",
        columns,
        payment_history=history_rows,
        payment_events=records,
    ) == [
        ("source", 1, 3000),
        ("storage", 1, 2000),
        ("transport", 1, 1000),
    ]


def test_slowest_job_stages(run):
    timings = [("write", 3), ("WRITE", 1), ("write", -1), ("scd", 2), ("scd", None)]
    spans = [
        {
            "span_id": i,
            "stage": stage,
            "started_at": at(0),
            "ended_at": duration_s and at(duration_s),
        }
        for i, (stage, duration_s) in enumerate(timings)
    ]
    columns = "stage measurements p50_ms p99_ms slowest"
    assert run("slowest_job_stages", columns, stage_spans=spans * 2) == [
        ("scd", 1, 2000, 2000, False),
        ("write", 2, 1000, 3000, True),
    ]


def test_enrichment_misses(run):
    records = [
        event(status="new", merchant_id="M"),
        event(currency="GBP", merchant_id="unknown"),
        event(currency="CHF", merchant_id=""),
        event(currency="USD"),
        event(currency="GBP", amount="invalid"),
    ]
    lookup_tables = {
        "exchange_rates": [quote("USD", "2")],
        "merchants": [merchant("M", "Shop")],
    }
    columns = "events unmapped_status fallback_rate default_rate unknown_merchant"
    assert run(
        "enrichment_misses", columns, payment_events=records, **lookup_tables
    ) == [(4, 1, 1, 1, 1)]


def test_lag_alerts_require_sustained_consumer_lag(run):
    def generate_offset_samples(seconds, group, lag):
        labels = {"topic": "payments.raw", "topic_partition": "0"}
        yield sample("produced_offset", seconds, 1e6, **labels)
        yield sample(
            "committed_offset", seconds, 1e6 - lag, consumer_group=group, **labels
        )

    samples = [
        row
        for seconds in range(0, 420, 60)
        for group, lag in [
            ("stuck", 20_000 + seconds),
            ("brief", 20_000 * (seconds == 60)),
        ]
        for row in generate_offset_samples(seconds, group, lag)
    ]
    columns = "consumer_group started_at fired_at ended_at peak"
    assert run("lag_alerts", columns, metric_samples=samples) == [
        ("stuck", at(0), at(300), at(360), 20_360)
    ]


def test_load_step_stats(run):
    step = {
        "run_id": 1,
        "site": "a",
        "scenario": "ramp",
        "step_no": 1,
        "target_rps": 2.0,
    }
    sends = [
        step
        | {"send_id": i, "sent_at": at(i), "send_ms": duration_ms, "failed": i == 4}
        for i, duration_ms in enumerate([1.0, 2.0, 9.0, None, None])
    ]
    columns = "events_sent errors error_pct duration_s rps_actual p50_ms p99_ms"
    assert run("load_step_stats", columns, load_sends=sends) == [
        (5, 1, 100 / 6, 4, 1.25, 2, 9)
    ]


def test_revaluation_and_turnover(run):
    usd_fields = {
        "currency_original": "USD",
        "amount_rub": Decimal(25),
        "payer_id": "p",
    }
    history_rows = [
        version(1, 0, payment_id="a", **usd_fields),
        version(1, 200, payment_id="b", merchant_category="", **usd_fields),
        version(
            1,
            -200,
            payment_id="before any quote",
            merchant_category="FOOD",
            **usd_fields,
        ),
        version(1, 0, payment_id="roubles"),
    ]
    rates = [quote("USD", "2", since=-100), quote("USD", "4", since=100)]
    columns = "payments unquoted stored_rub revalued_rub difference_rub"
    revalued = run(
        "rate_revaluation", columns, payment_history=history_rows, exchange_rates=rates
    )
    assert revalued == [(3, 1, 50, 60, 10)]
    columns = "merchant_category payments total_rub payers"
    turnover = run("daily_category_turnover", columns, payment_current=history_rows * 2)
    assert turnover == [("FOOD", 1, 25, 1), ("UNKNOWN", 3, 60, 1)]


def test_merchant_period_totals_exclude_superseded_rows(run):
    def create_open_version(payment_id, seconds, merchant_id="M", **fields):
        return version(
            1, seconds, payment_id=payment_id, merchant_id=merchant_id, **fields
        )

    history_rows = [
        create_open_version("at the start", 0),
        create_open_version("no amount", DAY_S, amount_rub=None),
        create_open_version("at the end", 2 * DAY_S),
        create_open_version("moved", 0),
        create_open_version("moved", 0, "other", written=1),
        create_open_version("postponed", 0),
        create_open_version("postponed", 90 * DAY_S),
    ]
    options = {"merchant_id": "M", "start": at(0), "end": at(2 * DAY_S)}
    columns = "event_date open_versions total_rub period_versions period_rub"
    assert run(
        "merchant_period_totals", columns, options, payment_history=history_rows
    ) == [
        (date(2026, 3, 7), 1, 10, 2, 10),
        (date(2026, 3, 8), 1, None, 2, 10),
    ]
    assert run("merchant_period_totals", columns) == []
    assert run("lookup_payment", "section", payment_history=history_rows) == []


VERSIONS_WITH_GAPS = [
    version(1, 0),
    version(1, 0, end=5),
    version(2, 6, end=9),
    version(5, 9),
]


def test_missing_versions_growth_and_examples(run):
    gaps = run(
        "dq_missing_versions",
        "first_missing last_missing",
        payment_history=VERSIONS_WITH_GAPS,
    )
    assert gaps == [(3, 4)]
    growth = run(
        "history_growth",
        "first_month versions log_rows",
        payment_history=VERSIONS_WITH_GAPS,
    )
    assert growth == [("2026-03", 3, 4)]
    duplicate_rows = [version(1, 0, payment_id=f"P{i}") for i in range(7)] * 2
    columns = "check_code example_no payment_id version violations"
    assert run(
        "dq_violation_examples",
        columns,
        payment_history=VERSIONS_WITH_GAPS,
        payment_current=duplicate_rows,
    ) == [
        ("DQ-021", 1, "PAY-1", 5, 1),
        ("DQ-022", 1, "PAY-1", 1, 1),
        *(("DQ-023", i + 1, f"P{i}", 1, 7) for i in range(5)),
    ]


def test_change_feed_coverage(run):
    key = {"payment_id": "PAY-1", "source_system": "ACQUIRING"}
    feed = [
        key | {"version": version_number, "published_at": at(t)}
        for t, version_number in enumerate([1, 3, 3, 4, 5])
    ]
    tables = {"payment_history": VERSIONS_WITH_GAPS, "published_changes": feed}
    missing_versions = run(
        "dq_coverage", "version records first_published_at", **tables
    )
    assert missing_versions == [(3, 2, at(1)), (4, 1, at(3))]
    assert run("dq_coverage_totals", "published_versions coverage", **tables) == [
        (4, 0.5)
    ]


def test_dead_letter_reports(run):
    def create_dead_letter(code, seconds, payload):
        payload_b64 = base64.b64encode(payload).decode()
        return {
            "error_code": code,
            "failed_at_ts": to_epoch_millis(seconds),
            "original_payload_b64": payload_b64,
        }

    dead_letters = [create_dead_letter("E001", 0, b"hay")] * 101
    dead_letters += [
        create_dead_letter("E003", HOUR_S, payload)
        for payload in (b"a needle", b"NEEDLE")
    ]
    ranking = run(
        "dead_letters_by_code", "rank_no error_code letters", dead_letters=dead_letters
    )
    assert ranking == [(1, "E001", 101), (2, "E003", 2)]
    volume = run(
        "dq_dead_letter_volume",
        "hour_start letters over_limit",
        dead_letters=dead_letters,
    )
    assert volume == [(at(0), 101, True), (at(HOUR_S), 2, False)]
    matches = run(
        "search_dead_letters",
        "error_code",
        {"text": "needle"},
        dead_letters=dead_letters,
    )
    assert matches == [("E003",)]
