"""Queries over the stored history and current tables: state lookups, audits and reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paychron.functions.times import MINUTE, start_of_day
from paychron.operators import audit, point_in_time, reports, resolving
from paychron.operators.resolving import VERSION_SUMMARY
from paychron.plans.inputs import LAST_LOAD
from paychron.schemas import PAYMENT_KEY, VERSION_KEY
from paychron.sources.tables import read_table

FIRST_MONTH = datetime(2022, 10, 1, tzinfo=UTC)
LAST_MONTH = datetime(2026, 4, 1, tzinfo=UTC)


def resolve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history log to one row per version, dropping superseded and replayed rows."""
    return resolving.resolve_history(read_table(spark, data_dir, "payment_history"))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current table to one row per payment, keeping the highest version."""
    return resolving.current_state(read_table(spark, data_dir, "payment_current"))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's highest version from the history, without relying on `is_current`."""
    history_log = read_table(spark, data_dir, "payment_history")
    return resolving.get_latest_versions(history_log, [*VERSION_SUMMARY, "merchant_id"])


def logical_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw history log with stale open rows filtered out."""
    filtered_log = resolving.drop_stale_open_rows(
        read_table(spark, data_dir, "payment_history")
    )
    return filtered_log.select(*VERSION_SUMMARY, "is_current", "processed_at")


def pending_today(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Return pending payments whose latest event occurred today."""
    current_log = read_table(spark, data_dir, "payment_current")
    return reports.current_payments_in_status(current_log, "PENDING", start_of_day(now))


def lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every payment referenced by an audit request."""
    event_columns = ["event_type", "status_normalized", "event_ts"]
    amount_columns = ["amount_original", "currency_original", "amount_rub"]
    requested_payments = _read_requested_payments(spark, data_dir, "payment_current")
    return resolving.current_state(
        requested_payments,
        [*VERSION_KEY, *event_columns, *amount_columns, "merchant_id"],
    )


def lookup_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row, audit trail and as-of state for the first complete audit request."""
    requests = (
        read_table(spark, data_dir, "audit_requests").dropna().orderBy("request_id")
    )
    first_request = requests.select(*PAYMENT_KEY, "as_of").limit(1).toArrow()
    lookup_args = next(
        iter(first_request.to_pylist()), dict.fromkeys(first_request.column_names)
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("payment_history", "payment_current")
    )
    detail_columns = ["event_ts", "amount_original", "currency_original", "merchant_id"]
    return audit.audit_payment(*tables, **lookup_args).select(
        "section", *VERSION_SUMMARY, *detail_columns
    )


def state_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = LAST_LOAD - 30 * MINUTE
) -> DataFrame:
    """Return a point-in-time snapshot of all payments as of `instant`."""
    history_log = read_table(spark, data_dir, "payment_history")
    history = resolving.resolve_history(history_log, [*VERSION_SUMMARY, "merchant_id"])
    return point_in_time.state_as_of(history, instant)


def audit_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each audit request to its payment's state as of the requested timestamp."""
    columns = [name for name in VERSION_SUMMARY if name != "event_id"]
    history = resolving.resolve_history(
        _read_requested_payments(spark, data_dir, "payment_history"), columns
    )
    return point_in_time.join_state_as_of(
        read_table(spark, data_dir, "audit_requests"), history
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered version history of every payment referenced by an audit request."""
    return audit.audit_trail(
        _read_requested_payments(spark, data_dir, "payment_history")
    )


def version_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of the tracked fields that changed between successive versions."""
    return audit.field_changes(read_table(spark, data_dir, "payment_history"))


def reporting_view(
    spark: SparkSession, data_dir: str, name: str = "payment_reporting"
) -> DataFrame:
    """Register the completed and refunded versions as the temporary view `name` and return it."""
    reports.filter_reportable_versions(
        read_table(spark, data_dir, "payment_history")
    ).createOrReplaceTempView(name)
    return spark.table(name)


def merchant_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open version counts and RUB totals by merchant and month."""
    history_log = read_table(spark, data_dir, "payment_history")
    columns = ["event_ts", "effective_to", "amount_rub", "merchant_id"]
    return reports.merchant_totals(resolving.resolve_history(history_log, columns))


def merchant_period_totals(
    spark: SparkSession,
    data_dir: str,
    merchant_id: str = "MCH-00000000",
    start: datetime = datetime(2026, 2, 1, tzinfo=UTC),
    end: datetime = start_of_day(LAST_LOAD),
) -> DataFrame:
    """Return one merchant's open version counts and RUB totals per day and for the whole period."""
    history_log = read_table(spark, data_dir, "payment_history")
    return reports.merchant_period_report(history_log, merchant_id, start, end)


def daily_category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current payments by day, merchant category and status for dashboards."""
    return reports.category_turnover(read_table(spark, data_dir, "payment_current"))


def month_end_status_balances(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_MONTH,
    last: datetime = LAST_MONTH,
) -> DataFrame:
    """Return payment counts and RUB totals by status at each month boundary."""
    history_log = read_table(spark, data_dir, "payment_history")
    history = resolving.resolve_history(history_log, VERSION_SUMMARY)
    return point_in_time.month_end_balances(history, first, last)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of payment status transitions."""
    return reports.status_transitions(read_table(spark, data_dir, "payment_history"))


def rate_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored RUB amounts with amounts revalued at the rate effective at event time."""
    history_log = read_table(spark, data_dir, "payment_history")
    return reports.revaluation(
        history_log, read_table(spark, data_dir, "exchange_rates")
    )


def _read_requested_payments(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "audit_requests")
    return audit.filter_requested_payments(read_table(spark, data_dir, table), requests)
