"""Jobs for handling late events that arrived behind the watermark of a stored history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import MICROSECOND
from paychron.jobs.merge import copy_history
from paychron.operators.dedupe import filter_unseen_events
from paychron.operators.enrichment import Dimensions, enrich, normalize
from paychron.operators.lateness import insert_late, find_new_late_events
from paychron.operators.resolving import to_current_rows, with_amount_text
from paychron.operators.rows import (
    salted_semi_join,
    salted_anti_join,
    collect_aggregates,
)
from paychron.operators.validation import valid_events
from paychron.operators.versioning import build_change_rows
from paychron.schemas import EVENT_KEY, PAYMENT_KEY, HISTORY_WITH_AMOUNT_TEXT
from paychron.sources.store import PaymentStore
from paychron.sources.workspace import materialize


def save_late_events(
    log: DataFrame,
    events: DataFrame,
    rates: DataFrame,
    watermark: datetime,
    output_path: str,
) -> DataFrame:
    """Write late events to a separate table for `build_timeline` to merge. Cheaper than `repair`."""
    late_events = find_new_late_events(
        normalize(valid_events(events), rates), log, watermark
    )
    late_events.write.parquet(output_path)
    return log.sparkSession.read.schema(late_events.schema).parquet(output_path)


def repair(
    log: DataFrame,
    events: DataFrame,
    dimensions: Dimensions,
    watermark: datetime,
    output_root: str,
) -> DataFrame:
    """Rewrite the full history to a new store, inserting the late events as versions.

    Renumbered rows cannot be appended because they would conflict with existing version numbers.
    Instead, all rows of affected payments are replaced, and other payments are copied unchanged.
    Returns the replacement rows, each with its `old_version`.
    """
    late_events = materialize(
        find_new_late_events(enrich(valid_events(events), dimensions), log, watermark)
    )
    replacements = materialize(insert_late(log, late_events))
    existing_rows = with_amount_text(log).selectExpr(*HISTORY_WITH_AMOUNT_TEXT.names)
    unaffected_rows = salted_anti_join(existing_rows, late_events, PAYMENT_KEY)
    copy_history(
        unaffected_rows.unionByName(replacements.drop("old_version")), output_root
    )
    return replacements


def backfill_late_events(
    store: PaymentStore, late_events: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Backfill a store in place with valid events, such as those diverted by its streaming job.

    Only files containing an affected payment are rewritten. Replacement rows are republished and
    get a later `processed_at` than the rows they supersede, so reads are correct even before the
    old files are retired. Event ids already in the history are skipped, so the job is idempotent.
    Returns the replacement rows, each with its `old_version`.
    """
    log = store.whole_log()
    existing_events = salted_semi_join(log, late_events, EVENT_KEY)
    new_events = materialize(
        enrich(filter_unseen_events(late_events, existing_events), dimensions)
    )
    replacements = materialize(insert_late(log, new_events))
    max_processed_at = collect_aggregates(replacements, at=F.max("processed_at"))["at"]
    if max_processed_at is None:
        return replacements
    replacements = replacements.withColumn(
        "processed_at", F.lit(max_processed_at + MICROSECOND)
    )

    def filter_affected(rows: DataFrame) -> DataFrame:
        return salted_semi_join(rows, new_events, PAYMENT_KEY)

    affected_files = {
        table: store.files_with(table, filter_affected)
        for table in ("history", "current")
    }
    unaffected_rows = {
        table: salted_anti_join(store.rows_in(table, files), new_events, PAYMENT_KEY)
        for table, files in affected_files.items()
    }
    store.hand_over(is_changed=True)
    store.publish(
        build_change_rows(
            replacements.selectExpr("*", "true AS is_new", "NULL AS closed_at")
        )
    )
    store.append_current(
        unaffected_rows["current"].unionByName(to_current_rows(replacements))
    )
    store.append_history(
        unaffected_rows["history"].unionByName(replacements, allowMissingColumns=True)
    )
    store.retire(affected_files["history"] + affected_files["current"])
    return replacements
