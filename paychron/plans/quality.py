"""Post-load data quality checks. `recent` flags violations written in the hour before `now`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from paychron.jobs.quality import LOOKBACK, check_coverage, check_tables
from paychron.operators import quality
from paychron.plans.inputs import LAST_LOAD
from paychron.sources.tables import read_table
from paychron.sources.workspace import new_scratch_path


def dq_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LAST_LOAD,
    look_back: timedelta = LOOKBACK,
) -> DataFrame:
    """Run all checks over the lookback window, save the report and return one result per check."""
    table_names = ["payment_history", "payment_current", "dead_letters"]
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return check_tables(
        *tables, since=now - look_back, target=new_scratch_path(spark, "quality-report")
    )


def dq_duplicate_events(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-020: Find event ids that produced more than one stored version."""
    return quality.duplicate_events(_read_history_log(spark, data_dir), now - LOOKBACK)


def dq_version_gaps(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-021: Find payments whose version numbers are not contiguous from 1."""
    return quality.version_gaps(_read_history_log(spark, data_dir), now - LOOKBACK)


def dq_missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing version ranges for each payment that fails DQ-021."""
    return quality.find_missing_versions(_read_history_log(spark, data_dir))


def dq_interval_gaps(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-022: Find closed versions that do not end exactly where the next one starts."""
    return quality.interval_gaps(_read_history_log(spark, data_dir), now - LOOKBACK)


def dq_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """DQ-023: Find payments with multiple rows in the current table before deduplication."""
    return quality.find_duplicate_current_rows(
        read_table(spark, data_dir, "payment_current")
    )


def dq_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with more than one open version."""
    return quality.several_open_versions(_read_history_log(spark, data_dir))


def dq_bad_amounts(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-024 and DQ-026: Find rows with a non-positive rouble amount or a zero exchange rate."""
    return quality.bad_amounts(_read_history_log(spark, data_dir), now - LOOKBACK)


def dq_current_matches_history(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-025: Find payments whose current row is missing or is not the latest history version."""
    current_df = read_table(spark, data_dir, "payment_current")
    return quality.find_current_mismatches(
        _read_history_log(spark, data_dir), current_df, now - LOOKBACK
    )


def dq_unknown_status(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """DQ-027: Count history rows for each status that is not an accepted value."""
    return quality.unknown_statuses(_read_history_log(spark, data_dir), now - LOOKBACK)


def dq_dead_letter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """DQ-030: Count dead letters per hour and flag hours above the threshold of 100."""
    return quality.dead_letter_volume(read_table(spark, data_dir, "dead_letters"))


def dq_coverage(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Find versions that were published but never stored, and log and save the totals."""
    published_df = read_table(spark, data_dir, "published_changes")
    history_df = _read_history_log(spark, data_dir)
    return check_coverage(
        published_df, history_df, now - LOOKBACK, new_scratch_path(spark, "coverage")
    )


def dq_coverage_totals(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Count the published versions and how many of them are stored."""
    published_df = read_table(spark, data_dir, "published_changes")
    history_df = _read_history_log(spark, data_dir)
    return quality.coverage_totals(
        quality.published_versions(published_df, history_df, now - LOOKBACK)
    )


def dq_version_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose versions are out of event-time order and need repair."""
    return quality.misplaced_versions(_read_history_log(spark, data_dir))


def dq_violation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few example payments for each failed structural check, regardless of recency."""
    current_df = read_table(spark, data_dir, "payment_current")
    return quality.violation_examples(_read_history_log(spark, data_dir), current_df)


def _read_history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_history")
