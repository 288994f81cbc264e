"""Streams with an event-time watermark.

Spark's built-in watermark drops late rows, and a payment must never be dropped. These jobs store
the watermark as data instead: it advances between batches in the same way, and late events are
routed to a separate table.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.functions.times import add_duration
from paychron.operators.dedupe import filter_unseen_events
from paychron.operators.enrichment import (
    ENRICHED_FIELDS,
    Dimensions,
    enrich,
    get_latest_merchants,
)
from paychron.operators.lateness import (
    ALLOWED_LATENESS,
    apply_watermark,
    with_event_timestamp,
)
from paychron.operators.resolving import to_current_rows, resolve_history
from paychron.operators.rows import max_row_per_key, union_all, semi_join
from paychron.operators.validation import valid_events
from paychron.operators.versioning import (
    VERSION_RANKING,
    VERSIONS,
    build_change_rows,
    extend_history,
)
from paychron.schemas import (
    ACCEPTED_IDS,
    EPOCH_MILLIS,
    EVENT_KEY,
    EVENT_ORDER,
    EVENTS,
    BOOLEAN,
    TIMESTAMP,
    LOG_RECORD,
    PAYMENT_KEY,
    build_schema,
)
from paychron.sources.batch_table import BatchTable, Journal
from paychron.sources.store import PaymentStore
from paychron.sources.workspace import materialize
from paychron.sources.writing import run_concurrently
from paychron.streaming.recall import bundle_frames, bundle_with_schema, part, recall
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)

ROUTED_EVENTS = build_schema(EVENTS, watermark_at=TIMESTAMP, is_late=BOOLEAN)
BUFFERED_EVENTS = build_schema(
    LOG_RECORD,
    **{name: VERSIONS[name].dataType for name in [*ENRICHED_FIELDS, "amount_text"]},
)
JOURNAL = build_schema(
    versions=VERSIONS, ids=ACCEPTED_IDS, held=BUFFERED_EVENTS, heads_of_held=VERSIONS
)


class LateEventRouter:
    """Routes valid events to `on_time` or `late` using the watermark from all previous batches."""

    def __init__(
        self, spark: SparkSession, root: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self.on_time = BatchTable(spark, f"{root}/on_time", ROUTED_EVENTS)
        self.late = BatchTable(spark, f"{root}/late", ROUTED_EVENTS)
        self._newest = Journal(
            spark, f"{root}/newest_event", build_schema(event_ts=EPOCH_MILLIS)
        )
        self._spark = spark
        self._root = root
        self._lateness = lateness

    def start(
        self, events: DataFrame, trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(
            valid_events(events), self.route, self._root, trigger_interval
        )

    def route(self, events: DataFrame, batch_id: int) -> None:
        previous_max_df = self._newest.read_last(before=batch_id)
        flagged_df = apply_watermark(
            with_event_timestamp(events),
            _max_event_time_literal(previous_max_df),
            self._lateness,
        )
        routed_df = flagged_df.withColumn("event_ts", F.unix_millis("event_ts"))
        updated_max_df = previous_max_df.union(events.select("event_ts")).agg(
            F.max("event_ts").alias("event_ts")
        )
        run_concurrently(
            self._spark,
            lambda: self.on_time.write(routed_df.where("NOT is_late"), batch_id),
            lambda: self.late.write(routed_df.where("is_late"), batch_id),
            lambda: self._newest.write(updated_max_df, batch_id),
        )

    def watermark_after(self, batch_id: int) -> Column:
        return add_duration(
            _max_event_time_literal(self._newest.read_batch(batch_id)), -self._lateness
        )


class EventTimeHistoryStream:
    """Maintains a history in event-time order. Events behind the watermark go to `router.late`.

    An on-time event is buffered until the watermark reaches it, because an older event may still
    arrive before then. Stored versions are therefore final and never renumbered.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_dimensions: Callable[[], Dimensions],
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.store = PaymentStore(spark, root)
        self.router = LateEventRouter(spark, root, lateness)
        self._journal = Journal(spark, self.store.path("journal"), JOURNAL)
        self._load_dimensions = load_dimensions

    def start(
        self, events: DataFrame, trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        if self.store.handed_over().get("is_finished"):
            raise RuntimeError(
                "the held events have been stored; this history takes no more"
            )
        valid_df = valid_events(events)
        journal_df = self._journal.read_stream()
        stream_df = bundle_frames(
            events=valid_df,
            heads=recall(
                valid_df, _get_open_versions(journal_df), PAYMENT_KEY, VERSION_RANKING
            ),
            ids=recall(valid_df, part(journal_df, "ids"), EVENT_KEY, ["arrived_at"]),
        )
        return start_foreach_batch(
            stream_df, self._handle, self.store.root, trigger_interval
        )

    def history(self) -> DataFrame:
        """Return the stored history extended with buffered events, as if the input had ended."""
        return resolve_history(
            union_all([self.store.history_log(), self._held_versions()])
        )

    def finish(self) -> None:
        """Flush buffered events to the store. Call after the input ends and the stream stops."""
        self.store.hand_over(is_finished=True)
        self.store.append_changes(materialize(build_change_rows(self._held_versions())))

    def _held_versions(self) -> DataFrame:
        buffered_events, latest_versions = _get_buffered_events_and_heads(
            self._journal.read_last()
        )
        return extend_history(
            _get_latest_versions(latest_versions), buffered_events, EVENT_ORDER
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        events = part(batch_df, "events")
        if events.isEmpty():
            return
        self.router.route(events, batch_id)
        previous_entry = self._journal.read_last(before=batch_id)
        on_time_events = self.router.on_time.read_batch(batch_id)
        rates, merchants = self._load_dimensions().narrowed_to(events)
        previous_buffer, previous_versions = _get_buffered_events_and_heads(
            previous_entry
        )
        unseen_events, latest_versions, merchants = run_concurrently(
            self.store.spark,
            lambda: filter_unseen_events(
                on_time_events, part(batch_df, "ids"), few_repeats=True
            ),
            lambda: materialize(
                _get_latest_versions(
                    union_all([part(batch_df, "heads"), previous_versions])
                )
            ),
            lambda: materialize(get_latest_merchants(merchants).drop("valid_from")),
        )
        pending_events = union_all(
            [previous_buffer, enrich(unseen_events, Dimensions(rates, merchants))]
        )
        is_ready = F.col("event_ts") <= self.router.watermark_after(batch_id)
        ready_events = pending_events.where(is_ready).drop("field_hash")
        buffered_events = materialize(pending_events.where(~is_ready))
        sizing_df = union_all([previous_buffer, with_event_timestamp(on_time_events)])
        journal_entry = bundle_with_schema(
            JOURNAL,
            versions=extend_history(
                latest_versions, ready_events, EVENT_ORDER, sizing_df
            ),
            ids=unseen_events,
            held=buffered_events,
            heads_of_held=semi_join(latest_versions, buffered_events, PAYMENT_KEY),
        )
        self._journal.write(journal_entry, batch_id)
        versions = part(self._journal.read_batch(batch_id), "versions")
        changes = build_change_rows(versions)
        store = self.store.in_place().lightly_compressed()
        run_concurrently(
            store.spark,
            lambda: store.append_history(changes),
            lambda: store.append_current(to_current_rows(changes)),
        )


def _max_event_time_literal(max_event_time_df: DataFrame) -> Column:
    """Return the single event time in a `newest_event` batch as a literal, or null if absent."""
    row = max_event_time_df.first()
    return F.timestamp_millis(F.lit(row and row.event_ts).cast("bigint"))


def _get_open_versions(journal_entry: DataFrame) -> DataFrame:
    """Return each payment's latest version in a journal entry, the only one with no end time."""
    return part(journal_entry, "versions").where("effective_to IS NULL")


def _get_buffered_events_and_heads(
    journal_entry: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the buffered events and the head versions of their payments.

    Head versions are carried forward because a buffered event may be released in a batch that
    only looks up state for other payments.
    """
    head_versions = union_all(
        [part(journal_entry, "heads_of_held"), _get_open_versions(journal_entry)]
    )
    # Materializing the small buffer gives Spark its size, which avoids shuffling the head versions.
    buffered_events = materialize(part(journal_entry, "held"))
    return buffered_events, semi_join(head_versions, buffered_events, PAYMENT_KEY)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return max_row_per_key(versions, PAYMENT_KEY, VERSION_RANKING)
