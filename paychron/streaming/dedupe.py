"""Deduplicate a stream of valid events by payment and event ID within the deduplication TTL."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.operators.dedupe import DEDUP_TTL
from paychron.operators.rows import collect_aggregates
from paychron.operators.validation import valid_events
from paychron.schemas import ACCEPTED_IDS, EVENTS, build_schema
from paychron.sources.batch_table import BatchTable, Journal
from paychron.sources.seen_ids import SeenIdStore
from paychron.sources.writing import run_concurrently
from paychron.streaming.clocks import BatchClocks
from paychron.streaming.id_memory import Arrivals, SeenIdTracker
from paychron.streaming.recall import bundle_frames, part
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)


class DedupeStream:
    """Writes deduplicated events to `accepted`, tracking seen IDs in checkpointed state."""

    def __init__(self, spark: SparkSession, root: str, ttl: timedelta = DEDUP_TTL):
        self.accepted = BatchTable(spark, f"{root}/accepted", EVENTS)
        self._journal = Journal(spark, f"{root}/journal", ACCEPTED_IDS)
        self._clocks = BatchClocks(Journal(spark, f"{root}/clocks", build_schema()))
        self._memory = SeenIdTracker(SeenIdStore(spark, f"{root}/seen_ids"), ttl)
        self._root = root

    def start(
        self, events: DataFrame, interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        valid_df = valid_events(events)
        stream = bundle_frames(
            events=valid_df,
            ids=self._memory.recall(valid_df, self._journal.read_stream()),
        )
        return start_foreach_batch(stream, self._handle, self._root, interval)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        events = part(batch_df, "events")
        arrivals = Arrivals.of(
            collect_aggregates(events, **Arrivals.measures(F.lit(True)))
        )
        if arrivals.n_valid == 0:
            return
        watermark = self._clocks.before(batch_id).get("arrival")
        deduped_df = self._memory.drop_repeats(
            events, arrivals, part(batch_df, "ids"), watermark
        )
        self.accepted.write(deduped_df, batch_id)
        accepted_df = self.accepted.read_batch(batch_id)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._journal.write(accepted_df, batch_id),
            lambda: self._memory.stored.append(accepted_df, in_place=True),
        )
        self._clocks.advance(batch_id, {}, arrival=arrivals.last)
