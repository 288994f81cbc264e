"""Table maintenance plans. Each job works on a copy and reports on its output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paychron.functions import money
from paychron.functions.times import DAY, from_millis, utc_month
from paychron.jobs import maintenance, merge
from paychron.operators import reports
from paychron.operators.resolving import VERSION_SUMMARY, current_state, resolve_history
from paychron.operators.rows import union_all
from paychron.plans.inputs import LAST_LOAD, read_dimensions
from paychron.schemas import PAYMENT_KEY, VERSION_KEY
from paychron.sources.store import PaymentStore
from paychron.sources.tables import read_table, table_path
from paychron.sources.workspace import new_scratch_path, scratch_scope
from paychron.sources.writing import run_concurrently


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history and current logs, and compare monthly row counts before and after."""
    history_df = read_table(spark, data_dir, "payment_history")
    current_df = read_table(spark, data_dir, "payment_current")
    store = maintenance.compact(
        history_df, current_df, new_scratch_path(spark, "compacted")
    )
    comparison_df = union_all(
        [
            _union_before_and_after(
                "payment_history", history_df, store.history_log(), F.col("event_ts")
            ),
            _union_before_and_after(
                "payment_current", current_df, store.current_log(), F.col("event_ts")
            ),
        ]
    )
    return comparison_df.groupBy(
        "table_name", utc_month("at").alias("event_month")
    ).agg(
        F.expr("count_if(NOT is_after) AS rows_before"),
        F.expr("count_if(is_after) AS rows_after"),
        F.expr("sum(if(is_after, version, 0)) AS version_sum"),
        money.sum_amounts(F.expr("if(is_after, amount_rub, NULL)")).alias("total_rub"),
    )


def upsert_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history into a copy of the current table and return each row with its action."""
    store = PaymentStore.create(spark, new_scratch_path(spark, "upsert"))
    store.append_current(current_state(read_table(spark, data_dir, "payment_current")))
    changes_df = merge.upsert_current(
        store, read_table(spark, data_dir, "payment_history")
    )
    event_columns = ["event_type", "status_normalized", "event_ts", "processed_ts"]
    return (
        current_state(
            store.current_log(),
            [*VERSION_KEY, *event_columns, "amount_rub", "merchant_id"],
        )
        .join(changes_df.select(*PAYMENT_KEY, "action"), PAYMENT_KEY, "left")
        .fillna({"action": "kept"})
    )


def apply_retention(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Expire history after three years and dead letters after 30 days; return monthly counts."""
    history_df = read_table(spark, data_dir, "payment_history")
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    store = PaymentStore.working_copy(spark, "retention")
    run_concurrently(
        spark,
        lambda: store.append_history(history_df),
        lambda: store.append_dead_letters(dead_letters_df),
    )
    maintenance.retain(store, now)
    failed_at = from_millis("failed_at_ts")
    comparison_df = union_all(
        [
            _union_before_and_after(
                "payment_history", history_df, store.history_log(), F.col("event_ts")
            ),
            _union_before_and_after(
                "dead_letters", dead_letters_df, store.dead_letters(), failed_at
            ),
        ]
    )
    return comparison_df.groupBy("table_name", utc_month("at").alias("data_month")).agg(
        F.expr("count_if(is_after) AS rows_kept"),
        F.expr("count_if(NOT is_after) - count_if(is_after) AS rows_dropped"),
        F.expr("min(if(is_after, at, NULL)) AS oldest_kept"),
    )


def retain_live_store(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD + 2 * DAY
) -> DataFrame:
    """Merge events into a store in two batches split at `now`, applying retention after each.

    Returns the union of the store's history and archive, which matches a single merge's history.
    """
    store = PaymentStore.working_copy(spark, "live-retention")
    run_concurrently(
        spark,
        lambda: store.in_place().append_history(
            read_table(spark, data_dir, "payment_history")
        ),
        lambda: store.append_current(read_table(spark, data_dir, "payment_current")),
        lambda: store.append_dead_letters(read_table(spark, data_dir, "dead_letters")),
    )
    events_df = read_table(spark, data_dir, "payment_events")
    is_before_cutoff = F.col("arrived_at") < now
    for batch_df in (
        events_df.where(is_before_cutoff),
        events_df.where(~is_before_cutoff),
    ):
        with scratch_scope():
            merge.merge_events(store, batch_df, read_dimensions(spark, data_dir))
        maintenance.retain(store, now)
    columns = [*VERSION_SUMMARY, "event_ts"]
    return union_all(
        resolve_history(log_df, columns, few_rewrites=True).withColumn(
            "is_archived", F.lit(is_archived)
        )
        for is_archived, log_df in [
            (False, store.history_log()),
            (True, store.archive_log()),
        ]
    )


def tier_history(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD
) -> DataFrame:
    """Split the history into hot, warm, cold and archive tiers, and summarize each by month."""
    history_df = read_table(spark, data_dir, "payment_history")
    return (
        maintenance.tier(history_df, now, new_scratch_path(spark, "tiers"))
        .groupBy("tier", "event_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*PAYMENT_KEY).alias("payments"),
            F.min("event_ts").alias("oldest_event"),
            F.max("event_ts").alias("newest_event"),
        )
    )


def export_storage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as JSON Lines for loading into an analytical database."""
    history_df = read_table(spark, data_dir, "payment_history")
    return maintenance.export(history_df, new_scratch_path(spark, "export"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and time range of each stored table, for volume and retention planning."""
    timestamp_cols = {
        "payment_history": F.col("event_ts"),
        "payment_current": F.col("event_ts"),
        "dead_letters": from_millis("failed_at_ts"),
    }
    return union_all(
        maintenance.profile_table(
            name,
            read_table(spark, data_dir, name),
            timestamp_col,
            table_path(data_dir, name),
        )
        for name, timestamp_col in timestamp_cols.items()
    )


def history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments, versions and log rows by payment start month, for capacity planning."""
    return reports.history_growth(read_table(spark, data_dir, "payment_history"))


def _union_before_and_after(
    name: str, before: DataFrame, after: DataFrame, timestamp_col: Column
) -> DataFrame:
    tagged_dfs = before.selectExpr("*", "false AS is_after"), after.selectExpr(
        "*", "true AS is_after"
    )
    return union_all(tagged_dfs).withColumns(
        {"table_name": F.lit(name), "at": timestamp_col}
    )
