"""Test each data quality check against valid history and history with an injected violation."""

from decimal import Decimal

import pytest

from paychron import schemas
from paychron.jobs.quality import ChecksFailed, check_tables, require_passed
from paychron.operators import quality
from tests.support import (
    at,
    create_df,
    history,
    to_epoch_millis,
    collect_tuples,
    version,
)

SINCE = at(100)

VALID_VERSIONS = [
    version(1, 0),
    version(1, 0, end=200),
    version(2, 200),
    version(2, 200),
]
INVALID_VERSIONS = [
    version(1, 200, payment_id="shares id a", event_id="shared"),
    version(1, 200, payment_id="shares id b", event_id="shared"),
    version(3, 200, payment_id="lost start"),
    version(2, 0, payment_id="lost start long ago"),
    version(1, 0, end=200.0005, payment_id="overlap"),
    version(2, 200, payment_id="overlap"),
    version(1, 250, payment_id="never closed"),
    version(2, 200, payment_id="never closed"),
    version(1, 200, payment_id="zero", amount_rub=Decimal(0), exchange_rate=Decimal(0)),
    version(1, 200, payment_id="unknown amount", amount_rub=None),
    version(1, 200, payment_id="odd status", status_normalized="pending"),
]


def get_current_records(rows):
    return list({row["payment_id"]: row for row in rows}.values())


def letters(spark, count):
    return create_df(
        spark, schemas.DEAD_LETTERS, [{"failed_at_ts": to_epoch_millis(100)}] * count
    )


def test_valid_history_passes_all_checks(spark, tmp_path):
    tables = (
        history(spark, VALID_VERSIONS),
        history(spark, get_current_records(VALID_VERSIONS)),
        letters(spark, 100),
    )
    results_df = check_tables(*tables, SINCE, str(tmp_path / "report"))
    assert collect_tuples(results_df, "passed", "failed_checks") == [(True, 0)] * 9
    require_passed(results_df)


def test_all_checks_run_and_report_violation_counts(spark, tmp_path):
    current_rows = [
        *get_current_records(INVALID_VERSIONS),
        version(1, 0),
        version(1, 0),
    ]
    tables = (
        history(spark, VALID_VERSIONS + INVALID_VERSIONS),
        history(spark, current_rows),
        letters(spark, 101),
    )
    results_df = check_tables(*tables, SINCE, str(tmp_path / "report"))
    assert collect_tuples(results_df, "check_code", "violations", "failed_checks") == [
        *((f"DQ-02{i}", 1, 9) for i in range(8)),
        ("DQ-030", 101, 9),
    ]
    with pytest.raises(ChecksFailed, match="DQ-030: 101"):
        require_passed(results_df)


@pytest.mark.parametrize(
    "check, columns, expected",
    [
        (quality.duplicate_events, ["event_id", "payments"], [("shared", 2)]),
        (
            quality.version_gaps,
            ["payment_id", "inner_gaps"],
            [("lost start", 0), ("lost start long ago", 0)],
        ),
        (quality.interval_gaps, ["payment_id", "gap_ms"], [("overlap", -0.5)]),
        (
            quality.several_open_versions,
            ["payment_id", "highest_open"],
            [("never closed", 2)],
        ),
        (
            quality.misplaced_versions,
            ["payment_id", "max_setback_s"],
            [("never closed", 50.0)],
        ),
        (
            quality.bad_amounts,
            ["payment_id", "check_code"],
            [("zero", "DQ-024"), ("zero", "DQ-026")],
        ),
        (
            quality.unknown_statuses,
            ["status_normalized", "row_count"],
            [("pending", 1)],
        ),
    ],
)
def test_check_detects_only_its_own_violations(spark, check, columns, expected):
    assert (
        collect_tuples(
            check(history(spark, VALID_VERSIONS + INVALID_VERSIONS)), *columns
        )
        == expected
    )


def test_duplicate_current_rows_conflict_only_if_latest_version_rows_differ(spark):
    rows = [
        *(version(1, 0, payment_id="repeated", payer_id=payer) for payer in "ab"),
        *[version(2, 0, payment_id="repeated")] * 2,
        *(version(1, 0, payment_id="rivals", payer_id=payer) for payer in [None, ""]),
        version(1, 0, payment_id="single"),
    ]
    duplicates_df = quality.find_duplicate_current_rows(
        create_df(spark, schemas.CURRENT, rows)
    )
    assert collect_tuples(
        duplicates_df, "payment_id", "row_count", "top_rows", "conflicting"
    ) == [
        ("repeated", 4, 2, False),
        ("rivals", 2, 2, True),
    ]
