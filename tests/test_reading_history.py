import random
from datetime import UTC, datetime
from decimal import Decimal

from paychron import schemas
from paychron.operators import audit, point_in_time, reports, resolving
from tests.support import START, at, create_df, history, collect_tuples, values, version


def test_resolve_history_prefers_latest_write_then_closed_row_then_greatest_value(
    spark,
):
    rows = [
        version(1, 0, end=5, written=5),
        version(1, 0, written=6, payer_id="reopened"),
        version(2, 0, written=5, event_id="z"),
        version(2, 0, end=5, written=5, payer_id="closed"),
        *(version(3, 0, payer_id=payer) for payer in [None, "", "z", "я"]),
    ]
    history_df = history(spark, rows * 2)
    for columns in (schemas.HISTORY.names, ["version", "payer_id"]):
        resolved_df = resolving.resolve_history(history_df, columns)
        assert values(resolved_df, "payer_id", by=["version"]) == [
            "reopened",
            "closed",
            "я",
        ]


def test_latest_version_is_determined_by_version_number_only(spark):
    rows = [version(1, 50), version(2, 0), version(2, 0, end=9)]
    history_df = history(spark, [*rows, version(1, 0, source_system="MOBILE_APP")])
    latest = collect_tuples(
        resolving.get_latest_versions(history_df),
        "source_system",
        "version",
        "effective_to",
    )
    assert latest == [("ACQUIRING", 2, at(9)), ("MOBILE_APP", 1, None)]
    assert collect_tuples(
        resolving.drop_stale_open_rows(history_df), "source_system", "version"
    ) == [
        ("ACQUIRING", 2),
        ("ACQUIRING", 2),
        ("MOBILE_APP", 1),
    ]


def test_filters_apply_after_history_resolution(spark):
    rows = [
        version(1, 0),
        version(2, 1, status_normalized="COMPLETED", written=1),
        version(2, 1, status_normalized="FAILED", written=2),
        version(1, 0, payment_id="PAY-2"),
    ]
    history_df = history(spark, rows)
    assert collect_tuples(
        reports.current_payments_in_status(history_df, "PENDING", START), "payment_id"
    ) == [("PAY-2",)]
    assert reports.filter_reportable_versions(history_df).isEmpty()


def test_state_as_of_uses_half_open_intervals_and_highest_matching_version(spark):
    rows = [
        version(1, 0, end=10, payment_id="boundary"),
        version(2, 10, payment_id="boundary"),
        version(1, 0, payment_id="overlap"),
        version(2, 5, end=20, payment_id="overlap"),
        version(3, 10, end=10, payment_id="overlap"),
        version(1, 20, end=0, payment_id="backwards"),
    ]
    state_df = point_in_time.state_as_of(history(spark, rows), at(10))
    assert collect_tuples(state_df, "payment_id", "version") == [
        ("boundary", 2),
        ("overlap", 2),
    ]


def test_as_of_join_matches_brute_force_search(spark, either_path):
    rng = random.Random(11)

    def make_random_version(version_number, payment_id):
        start = rng.randrange(300)
        end = (
            None if rng.random() < 0.02 else start + rng.choice([-5, 0, 1, 2, 3, 9, 40])
        )
        return version(version_number, start, end, payment_id)

    rows = [make_random_version(i, "STUCK") for i in range(1, 60)]
    rows += [
        make_random_version(i, f"PAY-{payment}")
        for payment in range(20)
        for i in (1, 2, 4)
    ]
    requests = [
        {
            "request_id": i,
            "payment_id": rng.choice(
                ["STUCK", "STUCK", f"PAY-{rng.randrange(25)}", None]
            ),
            "source_system": "ACQUIRING",
            "as_of": None if i % 50 == 0 else at(rng.randrange(-5, 320)),
        }
        for i in range(700)
    ]

    def compute_expected(request):
        as_of = request["as_of"]
        payment_rows = [
            row for row in rows if as_of and row["payment_id"] == request["payment_id"]
        ]
        started_rows = [row for row in payment_rows if row["effective_from"] <= as_of]
        effective_rows = [
            r
            for r in started_rows
            if r["effective_to"] is None or as_of < r["effective_to"]
        ]
        return bool(effective_rows), max(
            (row["version"] for row in effective_rows), default=None
        )

    requests_df = create_df(spark, schemas.AUDIT_REQUESTS, requests)
    joined_df = point_in_time.join_state_as_of(requests_df, history(spark, rows))
    assert collect_tuples(joined_df, "found", "version", by=["request_id"]) == list(
        map(compute_expected, requests)
    )


def test_payment_is_counted_once_per_month_end(spark):
    april, may, june, july = (
        datetime(2026, month, 1, tzinfo=UTC) for month in (4, 5, 6, 7)
    )
    rows = [
        version(1, 0, effective_to=may),
        version(2, 0, effective_from=june, status_normalized="AUTHORIZED"),
        version(3, 0, effective_from=june, effective_to=july, amount_rub=None),
    ]
    balances_df = point_in_time.month_end_balances(history(spark, rows), START, july)
    assert collect_tuples(
        balances_df, "as_of", "status_normalized", "payments", "total_rub"
    ) == [
        (april, "PENDING", 1, Decimal(10)),
        (june, "PENDING", 1, None),
        (july, "AUTHORIZED", 1, Decimal(10)),
    ]


def test_version_gap_breaks_transitions_but_not_audit_trail(spark):
    rows = [
        version(1, 10),
        version(2, 4, status_normalized="FAILED"),
        version(5, 20, status_normalized="FAILED", merchant_id="", amount_rub=None),
    ]
    history_df = history(spark, rows)
    transition_columns = ["to_status", "backward", "mean_seconds", "share"]
    assert collect_tuples(
        reports.status_transitions(history_df), *transition_columns
    ) == [("FAILED", 1, None, 1.0)]
    assert collect_tuples(audit.audit_trail(history_df), "version", "trail_no") == [
        (1, 1),
        (2, 2),
        (5, 3),
    ]
    change_columns = [
        "version",
        "field_name",
        "previous_version",
        "old_value",
        "new_value",
    ]
    assert collect_tuples(audit.field_changes(history_df), *change_columns) == [
        (2, "status_normalized", 1, "PENDING", "FAILED"),
        (5, "amount_rub", 2, "10.0000", None),
        (5, "merchant_id", 2, None, ""),
    ]
