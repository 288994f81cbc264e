"""Events that arrive behind the watermark: finding them, showing them and putting them in place."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import from_millis, add_duration
from paychron.operators.dedupe import filter_unseen_events
from paychron.operators.ordered import KeyedOrder, following, preceding_max, position
from paychron.operators.resolving import (
    VERSION_SUMMARY,
    resolve_history,
    with_amount_text,
)
from paychron.operators.rows import salted_semi_join, union_all
from paychron.schemas import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    PAYMENT_KEY,
    HISTORY_WITH_AMOUNT_TEXT,
    VERSION_KEY,
)
from paychron.sources.workspace import materialize

ALLOWED_LATENESS = timedelta(minutes=10)

# By start; at one instant the stored versions come first, then the late events as they arrived.
_TIMELINE_ORDER = ["effective_from", "is_late", "version", *ARRIVAL_ORDER]


def with_event_timestamp(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ts", from_millis("event_ts"))


def apply_watermark(
    events: DataFrame, newest: Column, lateness: timedelta
) -> DataFrame:
    """Add `watermark_at`, which trails the `newest` event time by `lateness`, and `is_late`."""
    watermark = add_duration(newest, -lateness)
    is_late = (F.col("event_ts") < watermark).eqNullSafe(True)
    return events.withColumns({"watermark_at": watermark, "is_late": is_late})


def flag_late(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Judge each event against all that arrived before it, in any payment or partition.

    Pass valid events only, or one from the far future makes all later ones late.
    """
    arrivals = KeyedOrder.of(events, [], ARRIVAL_ORDER, like)
    scanned = arrivals.scan(_newest=preceding_max("event_ts")).rows()
    return apply_watermark(scanned, F.col("_newest"), lateness).drop("_newest")


def find_new_late_events(
    events: DataFrame, log: DataFrame, watermark: datetime
) -> DataFrame:
    """The enriched events from before the log's watermark that it does not hold yet."""
    # Once written, the few late events have a known size, so the log need not be shuffled.
    late = materialize(events.where(F.col("event_ts") < F.lit(watermark)))
    return filter_unseen_events(late, salted_semi_join(log, late, EVENT_KEY))


def build_timeline(log: DataFrame, late: DataFrame) -> DataFrame:
    """Stored versions and late events in one order per payment, with nothing rewritten."""
    columns = [*VERSION_SUMMARY, "is_late", *ARRIVAL_ORDER]
    rows = _union_history_and_late(resolve_history(log, VERSION_SUMMARY), late).select(
        *columns
    )
    ordered = KeyedOrder.of(
        rows, PAYMENT_KEY, _TIMELINE_ORDER, like=_union_history_and_late(log, late)
    )
    return ordered.scan(timeline_no=position()).rows().drop(*ARRIVAL_ORDER)


def insert_late(log: DataFrame, late: DataFrame) -> DataFrame:
    """The new history of the payments that have late events, with each row's `old_version`.

    An event goes right after the highest stored version that starts at or before it. Then the
    versions are numbered afresh and each ends where the next one starts.
    """
    touched = with_amount_text(salted_semi_join(log, late, PAYMENT_KEY))
    rows = materialize(
        _union_history_and_late(
            resolve_history(touched, HISTORY_WITH_AMOUNT_TEXT.names), late
        )
    )
    anchored = (
        KeyedOrder.of(rows, PAYMENT_KEY, _TIMELINE_ORDER)
        .scan(anchor=preceding_max("version"))
        .rows()
        .withColumn("anchor", F.coalesce("version", "anchor"))
        .withColumnRenamed("version", "old_version")
    )
    repaired_order = ["anchor", "is_late", "effective_from", *ARRIVAL_ORDER]
    return (
        KeyedOrder.of(materialize(anchored), PAYMENT_KEY, repaired_order)
        .scan(version=position(), effective_to=following("effective_from"))
        .rows()
        .withColumn("is_current", F.isnull("effective_to").cast("int"))
        .selectExpr(*HISTORY_WITH_AMOUNT_TEXT.names, "old_version")
    )


def with_old_versions(history: DataFrame, replacements: DataFrame) -> DataFrame:
    """A repaired history with `old_version`, which is null for the events that were inserted."""
    renumbered = replacements.selectExpr(
        *VERSION_KEY, "old_version", "true AS is_replaced"
    )
    return history.join(renumbered, VERSION_KEY, "left").selectExpr(
        *history.columns, "if(is_replaced, old_version, version) AS old_version"
    )


def _union_history_and_late(history: DataFrame, late: DataFrame) -> DataFrame:
    late_rows = late.selectExpr(
        "*",
        "true AS is_late",
        "event_ts AS effective_from",
        "processed_ts AS processed_at",
    )
    return union_all([history.withColumn("is_late", F.lit(False)), late_rows])
