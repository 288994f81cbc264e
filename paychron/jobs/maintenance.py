"""Compaction, retention, tiering and export. Only retention modifies the source store."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import (
    DAY,
    from_millis,
    months_before,
    start_of_day,
    utc_month,
    format_utc_timestamp,
)
from paychron.operators.resolving import (
    current_state,
    resolve_history,
    with_amount_text,
)
from paychron.schemas import HISTORY, TIMESTAMP, HISTORY_WITH_AMOUNT_TEXT, VERSION_KEY
from paychron.sources.files import write_once
from paychron.sources.store import PaymentStore
from paychron.sources.tables import list_data_files
from paychron.sources.writing import (
    build_partitioned_writer,
    run_concurrently,
    write_and_read_json,
)

HISTORY_RETENTION_MONTHS = 36
DEAD_LETTER_RETENTION = timedelta(days=30)

# Maximum row age in months for each storage tier. Older rows go to the archive.
TIER_MONTHS = {"hot": 3, "warm": 12, "cold": 36}
ARCHIVE = "archive"


def compact(history_log: DataFrame, current_log: DataFrame, root: str) -> PaymentStore:
    """Compact both logs into a new store, dropping superseded rows."""
    store = PaymentStore.create(history_log.sparkSession, root)
    run_concurrently(
        store.spark,
        lambda: store.append_history(
            resolve_history(
                with_amount_text(history_log), HISTORY_WITH_AMOUNT_TEXT.names
            )
        ),
        lambda: store.append_current(current_state(current_log)),
    )
    return store


def history_cutoff(now: datetime) -> datetime:
    """Return the oldest event time to retain. Rows expire at 00:00 UTC on the day retention ends."""
    return months_before(start_of_day(now), HISTORY_RETENTION_MONTHS) + DAY


def dead_letter_cutoff(now: datetime) -> datetime:
    return start_of_day(now) - DEAD_LETTER_RETENTION + DAY


def retain(store: PaymentStore, now: datetime) -> list[str]:
    """Move expired history rows to the store's archive, and drop expired dead letters.

    Expiry is evaluated per row. Only month partitions up to the cutoff are scanned, and only files
    containing expired rows are rewritten. Returns the retired files.
    """
    min_event_ts = history_cutoff(now)
    min_failed_at = dead_letter_cutoff(now)
    is_expired_history = (F.col("event_month") <= f"{min_event_ts:%Y-%m}") & (
        F.col("event_ts") < F.lit(min_event_ts)
    )
    is_expired_dead_letter = (F.col("failed_month") <= f"{min_failed_at:%Y-%m}") & (
        from_millis("failed_at_ts") < F.lit(min_failed_at)
    )

    def expire_history() -> list[str]:
        if files := store.files_with(
            "history", lambda df: df.where(is_expired_history)
        ):
            history = store.rows_in("history", files)
            store.append_archive(history.where(is_expired_history))
            store.append_history(history.where(~is_expired_history))
            store.retire(files)
        return files

    def expire_dead_letters() -> list[str]:
        if files := store.files_with(
            "dead_letters", lambda df: df.where(is_expired_dead_letter)
        ):
            store.append_dead_letters(
                store.rows_in("dead_letters", files).where(~is_expired_dead_letter)
            )
            store.retire(files)
        return files

    return sum(run_concurrently(store.spark, expire_history, expire_dead_letters), [])


def tier(history_log: DataFrame, now: datetime, root: str) -> DataFrame:
    """Write all rows partitioned by storage tier (as of `now`) and event month, and read them back.

    Each `now` has its own write-once directory, so reruns are idempotent.
    """
    now = now.astimezone(UTC)
    tier_cases = [
        F.when(F.col("event_ts") > F.lit(months_before(now, months)), name)
        for name, months in TIER_MONTHS.items()
    ]
    tiered_history = history_log.withColumns(
        {
            "tier": F.coalesce(*tier_cases, F.lit(ARCHIVE)),
            "event_month": utc_month("event_ts"),
        }
    )
    target = f"{root}/{now:%Y%m%dT%H%M%S}"
    writer = build_partitioned_writer(
        tiered_history, ["tier", "event_month"], VERSION_KEY
    )
    write_once(history_log.sparkSession, writer.parquet, target)
    return history_log.sparkSession.read.schema(tiered_history.schema).parquet(target)


def to_export_rows(history_log: DataFrame) -> DataFrame:
    """Format history rows for an analytical database: string timestamps and amounts, '' for null."""

    def format_column(name: str) -> Column:
        if HISTORY[name].dataType == TIMESTAMP:
            return format_utc_timestamp(name).alias(name)
        if name == "version":
            return F.col(name)
        if name == "is_current":
            return F.expr("int(effective_to IS NULL) AS is_current")
        return F.expr(f"coalesce(string({name}), '') AS {name}")

    return history_log.select(
        *(format_column(name) for name in HISTORY.names if name != "processed_at")
    )


def export(history_log: DataFrame, target: str) -> DataFrame:
    return write_and_read_json(to_export_rows(history_log), target)


def profile_table(
    table_name: str, df: DataFrame, timestamp: Column, path: str
) -> DataFrame:
    """Return one row with the table's row count, time range and size on disk."""
    row_metrics = df.select(F.lit(1).alias("row"), timestamp.alias("at"))
    combined_metrics = row_metrics.unionByName(
        list_data_files(df.sparkSession, path), allowMissingColumns=True
    )
    return combined_metrics.select(
        F.lit(table_name).alias("table_name"),
        F.count("row").alias("row_count"),
        F.min("at").alias("oldest_at"),
        F.max("at").alias("newest_at"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes_on_disk"),
    )
