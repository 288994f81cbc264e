"""The main job: builds a validated, deduplicated and versioned history from raw JSON messages.

In addition to the `PaymentStore` tables, its root directory contains:

    journal/batch_id=N/   the batch's versions and accepted IDs
    checkpoint/           source offsets, each payment's open version and the deduplication state

The journal entry is written first, atomically, and all other outputs are derived from it. A batch
replayed after a crash therefore produces the same rows, even if the exchange rates have changed.
"""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.functions.times import from_millis
from paychron.jobs.load import validate_messages
from paychron.operators.change_feed import to_feed_records
from paychron.operators.dead_letters import to_dead_letters
from paychron.operators.decoding import decode_events
from paychron.operators.dedupe import DEDUP_TTL
from paychron.operators.enrichment import Dimensions, enrich
from paychron.operators.latency import P99_LIMIT_S
from paychron.operators.resolving import (
    to_current_rows,
    get_latest_versions,
    with_amount_text,
)
from paychron.operators.rows import collect_aggregates, anti_join
from paychron.operators.validation import ValidationRule
from paychron.operators.versioning import (
    VERSION_RANKING,
    VERSIONS,
    build_change_rows,
    extend_history,
)
from paychron.schemas import (
    ACCEPTED_IDS,
    EVENT_KEY,
    LOG_POSITION,
    PAYMENT_KEY,
    HISTORY_WITH_AMOUNT_TEXT,
    build_schema,
)
from paychron.sources.batch_table import Journal
from paychron.sources.logs import has_checkpoint
from paychron.sources.store import PaymentStore
from paychron.sources.workspace import materialize, scratch_scope
from paychron.sources.writing import RetryPolicy, run_concurrently
from paychron.streaming.clocks import BatchClocks
from paychron.streaming.dimensions import REFRESH_INTERVAL, DimensionSnapshot
from paychron.streaming.id_memory import Arrivals, SeenIdTracker
from paychron.streaming.recall import (
    bundle_frames,
    bundle_with_schema,
    part,
    recall,
    shared,
)
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    coalesce_if_small,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

JOURNAL = build_schema(versions=VERSIONS, ids=ACCEPTED_IDS)

Sink = Callable[[DataFrame], None]


class PaymentHistoryStream:
    """Maintains the payment history under one root directory.

    `load_dimensions` is called again after `refresh_every`, because a DataFrame caches the file
    listing it was created with. If `divert_after` is set, valid events that lag the max event time
    of previous batches by more than that go to the store's `late` table and are not processed
    further. The change, feed and dead-letter sinks are intended for brokers and databases, and
    have at-least-once delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_dimensions: Callable[[], Dimensions],
        *,
        rules: Sequence[ValidationRule] | None = None,
        id_memory: timedelta = DEDUP_TTL,
        divert_after: timedelta | None = None,
        refresh_every: timedelta = REFRESH_INTERVAL,
        retry: RetryPolicy = RetryPolicy(),
        change_sinks: Sequence[Sink] = (),
        feed_sinks: Sequence[Sink] = (),
        dead_letter_sinks: Sequence[Sink] = (),
    ):
        self.store = PaymentStore(spark, root)
        self._journal = Journal(spark, self.store.path("journal"), JOURNAL)
        self._clocks = BatchClocks(self.store.counters)
        self._memory = SeenIdTracker(self.store.seen_ids, id_memory)
        self._dimensions = DimensionSnapshot(load_dimensions, refresh_every)
        self._adopted_until: datetime | None = None
        self._rules = rules
        self._divert_after = divert_after
        self._retry = retry
        self._change_sinks = change_sinks
        self._feed_sinks = feed_sinks
        self._dead_letter_sinks = dead_letter_sinks

    def start(
        self,
        messages: DataFrame,
        trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL,
    ) -> StreamingQuery:
        """Start the query on a stream from `paychron.sources.logs`, or resume from the checkpoint.

        State is first bootstrapped from any data a rebuild or other batch job wrote to the store.
        """
        is_first_run = not has_checkpoint(self.store.spark, self.store.root)
        if is_first_run and self.store.has("counters"):
            raise RuntimeError(
                "the checkpoint is gone; compact or rebuild into a new root"
            )
        if (
            self.store.handed_over().get("is_changed")
            or is_first_run
            and self.store.has("history")
        ):
            self.adopt_stored_history()
        if bootstrapped_until := self.store.handed_over().get("adopted_until"):
            self._adopted_until = datetime.fromisoformat(bootstrapped_until)

        validated_df = validate_messages(
            decode_events(messages), self._rules, keep=["appended_at"]
        )
        validated_df = shared(validated_df, LOG_POSITION)
        valid_df = validated_df.where("is_valid")
        journal_df = self._journal.read_stream()
        stream_df = bundle_frames(
            messages=validated_df.withColumn("read_at", F.current_timestamp()),
            heads=recall(
                valid_df, part(journal_df, "versions"), PAYMENT_KEY, VERSION_RANKING
            ),
            ids=self._memory.recall(valid_df, part(journal_df, "ids")),
        )
        return start_foreach_batch(
            stream_df, self._handle, self.store.root, trigger_interval
        )

    def adopt_stored_history(self) -> None:
        """Bootstrap state from stored versions and IDs, including IDs that produced no version."""
        history_log = with_amount_text(self.store.whole_log())
        seen_id_store = self.store.seen_ids
        history_ids = history_log.selectExpr(
            *EVENT_KEY, "processed_ts AS arrived_at"
        ).distinct()
        with scratch_scope():
            seen_id_store.append(
                materialize(anti_join(history_ids, seen_id_store.read(), EVENT_KEY))
            )
        latest_arrival = collect_aggregates(
            seen_id_store.read(), newest=F.max("arrived_at")
        )["newest"]
        if latest_arrival is not None:
            latest_versions = get_latest_versions(
                history_log, HISTORY_WITH_AMOUNT_TEXT.names
            )
            journal_entry = bundle_with_schema(
                JOURNAL,
                versions=latest_versions,
                ids=self._memory.for_state(latest_arrival),
            )
            # A negative ID cannot collide with streaming batch IDs, which start at 0.
            self._journal.write(journal_entry, batch_id=-time.time_ns())
        self.store.hand_over(
            adopted_until=latest_arrival and latest_arrival.isoformat()
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = part(batch_df, "messages")
        is_valid = F.col("is_valid")
        high_water_marks = self._clocks.before(batch_id)
        is_late = F.lit(False)
        if self._divert_after is not None and "event" in high_water_marks:
            is_late = from_millis("event_ts") < F.lit(
                high_water_marks["event"] - self._divert_after
            )
        stats = _compute_batch_stats(messages, is_late)
        if stats["messages"] == 0:
            return

        latest_arrival = max(
            filter(None, [high_water_marks.get("arrival"), self._adopted_until]),
            default=None,
        )
        if not self._journal.holds(batch_id):
            on_time_events = messages.where(is_valid & ~is_late)
            new_entry = self._outcome(
                batch_df, on_time_events, Arrivals.of(stats), latest_arrival
            )
            self._retry.run(self._journal.write, new_entry, batch_id)
        journal_entry = coalesce_if_small(self._journal.read_batch(batch_id))
        writes = self._writes_of_versions(journal_entry, batch_id)
        if stats["messages"] > stats["n_valid"]:
            dead_letters = to_dead_letters(messages)
            writes.append(
                partial(self.store.append_dead_letters, dead_letters, in_place=True)
            )
            writes += [partial(sink, dead_letters) for sink in self._dead_letter_sinks]
        if stats["late"]:
            late_events = messages.where(is_valid & is_late)
            writes.append(partial(self.store.late.write, late_events, batch_id))
        writes_with_retry = (partial(self._retry.run, write) for write in writes)
        new_versions = part(journal_entry, "versions").where("is_new")
        new_version_count, *_ = run_concurrently(
            self.store.spark, new_versions.count, *writes_with_retry
        )

        counters = build_batch_counters(stats, new_version_count, datetime.now(UTC))
        self._clocks.advance(
            batch_id, counters, arrival=stats["last"], event=stats["newest_event"]
        )
        logger.info("batch %d: %s", batch_id, counters)

    def _outcome(
        self,
        batch_df: DataFrame,
        events: DataFrame,
        arrivals: Arrivals,
        latest_arrival: datetime | None,
    ) -> DataFrame:
        deduplicated_df = self._memory.drop_repeats(
            events, arrivals, part(batch_df, "ids"), latest_arrival
        )
        enriched_df = materialize(
            enrich(deduplicated_df, self._dimensions.for_batch(events))
        )
        versions = extend_history(
            part(batch_df, "heads"), enriched_df, row_count=arrivals.n_valid
        )
        return bundle_with_schema(JOURNAL, versions=versions, ids=enriched_df)

    def _writes_of_versions(
        self, journal_entry: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        store = self.store
        versions = part(journal_entry, "versions")
        changes = build_change_rows(versions)
        return [
            lambda: store.append_history(changes, batch_id),
            lambda: store.append_current(to_current_rows(versions), batch_id),
            lambda: store.seen_ids.append(part(journal_entry, "ids"), in_place=True),
            lambda: store.feed.write(to_feed_records(changes), batch_id),
            *(partial(sink, changes) for sink in self._change_sinks),
            *(partial(sink, to_feed_records(changes)) for sink in self._feed_sinks),
        ]


def _compute_batch_stats(messages: DataFrame, is_late: Column) -> dict:
    """Compute all the batch statistics the job needs in a single pass."""
    is_valid = F.col("is_valid")

    def append_time_at_latency_percentile(percentile: float) -> Column:
        negated_micros = -F.unix_micros("appended_at")
        return F.timestamp_micros(-F.percentile_approx(negated_micros, percentile))

    return collect_aggregates(
        messages,
        **Arrivals.measures(is_valid),
        messages=F.count("*"),
        late=F.count_if(is_valid & is_late),
        newest_event=F.max(F.when(is_valid, from_millis("event_ts"))),
        read_at=F.max("read_at"),
        appended_p50=append_time_at_latency_percentile(0.5),
        appended_p99=append_time_at_latency_percentile(0.99),
        appended_max=F.min("appended_at"),
    )


def build_batch_counters(
    stats: dict, new_version_count: int, committed_at: datetime
) -> dict:
    """Return a batch's record counts and approximate latencies from log append to commit."""
    processing_s = (committed_at - stats["read_at"]).total_seconds()
    latencies = {
        f"latency_{name}_s": (committed_at - stats[f"appended_{name}"]).total_seconds()
        for name in ("p50", "p99", "max")
    }
    return {
        "committed_at": committed_at.isoformat(),
        "messages": stats["messages"],
        "rejected": stats["messages"] - stats["n_valid"],
        "late": stats["late"],
        "duplicates": stats["n_valid"] - stats["late"] - new_version_count,
        "new_versions": new_version_count,
        "messages_per_s": stats["messages"] / processing_s,
        "waiting_max_s": (stats["read_at"] - stats["appended_max"]).total_seconds(),
        "working_s": processing_s,
        **latencies,
        "sla_met": latencies["latency_p99_s"] <= P99_LIMIT_S,
    }
