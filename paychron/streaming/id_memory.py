"""TTL-based event ID deduplication that stays exact regardless of log partition lag.

Recent IDs are kept in streaming state and evicted by a watermark. The watermark follows the fastest
partition, so events from a slower one may look up IDs that were already evicted. Those lookups fall
back to the stored IDs, which requires reading the relevant days but gives the same result.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    add_duration,
)
from paychron.operators.dedupe import DEDUP_TTL, first_arrivals, flag_duplicates
from paychron.operators.ordered import build_hot_key_predicate
from paychron.operators.rows import lookup, union_all, semi_join
from paychron.schemas import EVENT_KEY
from paychron.sources.seen_ids import SeenIdStore
from paychron.streaming.recall import answers, add_batch_timestamp


class Arrivals(NamedTuple):
    """The count and the first and last arrival times of a batch's valid events."""

    n_valid: int
    first: datetime | None
    last: datetime | None

    @classmethod
    def measures(cls, is_valid: Column) -> dict[str, Column]:
        arrival_time = F.when(is_valid, F.col("arrived_at"))
        return dict(
            zip(
                cls._fields,
                [F.count(arrival_time), F.min(arrival_time), F.max(arrival_time)],
            )
        )

    @classmethod
    def of(cls, summary: dict) -> "Arrivals":
        return cls(*(summary[name] for name in cls._fields))


@dataclass(frozen=True)
class SeenIdTracker:
    """Tracks IDs with a TTL of `span`. Streaming state alone covers a lag of up to `usual_lag`."""

    stored: SeenIdStore
    span: timedelta = DEDUP_TTL
    usual_lag: timedelta = HOUR

    def __post_init__(self):
        if self.span < SECOND or self.span % SECOND:
            raise ValueError("the id memory must be a positive number of whole seconds")

    def recall(self, events: DataFrame, accepted: DataFrame) -> DataFrame:
        """Look up the arrival times of the `accepted` IDs that `events` may duplicate.

        Both inputs are streams. State is keyed by ID and a tumbling window of length `span`. Each
        event looks up its own window, the previous one, and the one a faster partition may have
        reached. The watermark applies only to this lookup, so it never drops a record.
        """
        offsets = -self.span, timedelta(), min(self.span, self.usual_lag)
        lookup_times = (add_duration("arrived_at", offset) for offset in offsets)
        requests_df = add_batch_timestamp(
            events.select(*EVENT_KEY, F.explode(F.array(*lookup_times)).alias("clock"))
        )
        entries_df = accepted.selectExpr(
            *EVENT_KEY, "arrived_at AS clock", "arrived_at AS entry"
        )
        window_groups = (
            union_all([requests_df, entries_df])
            .withWatermark(
                "clock", f"{(self.span + 2 * self.usual_lag) // SECOND} seconds"
            )
            .groupBy(*EVENT_KEY, F.window("clock", f"{self.span // SECOND} seconds"))
        )
        return answers(window_groups).selectExpr(*EVENT_KEY, "entry AS arrived_at")

    def for_state(self, newest: datetime) -> DataFrame:
        """Return the stored IDs needed to bootstrap the state at arrival time `newest`."""
        return self.stored.between(newest - self.usual_lag - self.span, newest)

    def drop_repeats(
        self,
        events: DataFrame,
        arrivals: Arrivals,
        seen_ids: DataFrame,
        newest: datetime | None,
    ) -> DataFrame:
        """Deduplicate a batch, dropping events whose ID was accepted within `span` of arrival.

        `newest` is the latest arrival time across all previous batches.
        """
        if arrivals.n_valid == 0:
            return events
        if newest is not None and arrivals.first < (
            lag_cutoff := newest - self.usual_lag
        ):
            lagging_events = events.where(F.col("arrived_at") < F.lit(lag_cutoff))
            stored_ids = self.stored.between(
                arrivals.first - self.span, lag_cutoff + self.span
            )
            seen_ids = seen_ids.unionByName(
                semi_join(stored_ids, lagging_events, EVENT_KEY)
            )

        def is_within_ttl(accepted_at: Column) -> Column:
            return F.abs(micros_between(accepted_at, "arrived_at")) < to_micros(
                self.span
            )

        # An ID is accepted at most once per TTL, so these arrays stay small.
        accepted_times_df = seen_ids.groupBy(*EVENT_KEY).agg(
            F.collect_set("arrived_at").alias("_accepted")
        )
        is_hot_key = build_hot_key_predicate(events, EVENT_KEY, arrivals.n_valid)
        unseen_events = (
            lookup(events, accepted_times_df, EVENT_KEY, is_heavy=is_hot_key)
            .where(~F.exists("_accepted", is_within_ttl).eqNullSafe(True))
            .drop("_accepted")
        )
        # A batch can only span enough time for an ID to expire while the job is catching up.
        if arrivals.last - arrivals.first < self.span:
            return first_arrivals(unseen_events)
        flagged_df = flag_duplicates(
            unseen_events, self.span, like=events, row_count=arrivals.n_valid
        )
        return flagged_df.where("accepted").drop("accepted", "remembered_since")
