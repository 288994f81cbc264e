"""Deduplicate events by event id within each payment."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.times import to_micros, period_index
from paychron.operators.key_filter import KeyBloomFilter
from paychron.operators.ordered import KeyedOrder, build_hot_key_predicate, previous
from paychron.operators.rows import first_row_per_key, lookup, union_all, anti_join
from paychron.schemas import ARRIVAL_ORDER, EVENT_KEY, LOG_POSITION
from paychron.sources.workspace import materialize

DEDUP_TTL = timedelta(hours=24)

# Approximate limit on the number of duplicates per id collected into an array.
MAX_COLLECTED_DUPLICATES = 20_000
# Expected number of sampled rows for an id at that limit, enough to detect hot keys reliably.
SAMPLED_DUPLICATES = 50


def first_arrivals(
    events: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first occurrence of each id, with no TTL, even if later ones differ in content."""
    return first_row_per_key(events, EVENT_KEY, order)


def filter_unseen_events(
    events: DataFrame, seen: DataFrame, few_repeats: bool = False
) -> DataFrame:
    """Return the first arrival of each id not already in `seen` for the same payment.

    For stored tables, `few_repeats` finds duplicate ids from the key columns first and deduplicates
    only those. The result is the same, but can be read repeatedly without a shuffle.
    """
    if few_repeats:
        ids = events.select(*EVENT_KEY).union(seen.select(*EVENT_KEY))
        possible_duplicates, unique_events = KeyBloomFilter.of(
            ids, EVENT_KEY, at_least=2
        ).split(events)
        return unique_events.union(
            materialize(filter_unseen_events(possible_duplicates, seen))
        )
    return anti_join(first_arrivals(events), seen, EVENT_KEY)


def find_conflicting_ids(events: DataFrame) -> DataFrame:
    """Return ids whose duplicates differ in content. Only the first arrival reaches the history."""
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("field_hash").alias("contents"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where("contents > 1")
    )


def flag_duplicates(
    events: DataFrame,
    ttl: timedelta = DEDUP_TTL,
    like: DataFrame | None = None,
    max_listed: int = MAX_COLLECTED_DUPLICATES,
    row_count: int | None = None,
) -> DataFrame:
    """Add `accepted` and `remembered_since` using TTL-based deduplication.

    An id is accepted again once `ttl` has passed since it was last accepted; rejected duplicates do
    not reset the TTL. Each decision depends on earlier ones, which a window function cannot express.
    Instead, the accepted arrivals are computed per id and joined back. This set stays small
    regardless of the number of duplicates: at most one arrival per id per `ttl`.

    If `events` is expensive to compute, pass the table it is filtered from as `like` to sample that
    instead. Sampling is skipped when `row_count` is given and is at most `max_listed`.
    """
    if ttl <= timedelta(0):
        raise ValueError("the id memory must be positive")
    arrival = F.struct(F.unix_micros("arrived_at").alias("at"), *LOG_POSITION)
    arrivals_df = events.select(*EVENT_KEY, arrival.alias("arrival"))
    fraction = min(1.0, SAMPLED_DUPLICATES / max_listed)
    like = events if like is None else like
    sampled = like.sample(fraction, seed=1)
    hot_keys = (
        sampled.groupBy(*EVENT_KEY)
        .count()
        .where(F.col("count") > fraction * max_listed)
    )
    if (row_count is not None and row_count <= max_listed) or hot_keys.isEmpty():
        is_hot_key = None
        accepted = _links_by_fold(arrivals_df, ttl)
    else:
        is_hot_key = build_hot_key_predicate(like, EVENT_KEY)
        hot_keys = materialize(hot_keys)
        regular_df = lookup(arrivals_df, hot_keys, EVENT_KEY, "left_anti", is_hot_key)
        skewed_df = lookup(arrivals_df, hot_keys, EVENT_KEY, "left_semi", is_hot_key)
        accepted = _links_by_fold(regular_df, ttl).union(
            _links_by_doubling(skewed_df, ttl)
        )

    # Each accepted arrival covers its own TTL bucket and the next, so an event matches at most two.
    ttl_bucket = period_index(F.timestamp_micros("link.at"), ttl)
    accepted_by_bucket = (
        accepted.withColumn("_period", F.explode(F.array(ttl_bucket, ttl_bucket + 1)))
        .groupBy(*EVENT_KEY, "_period")
        .agg(F.collect_list("link").alias("_links"))
    )
    last_accepted = F.coalesce(
        F.array_max(F.filter("_links", lambda x: x <= arrival)), arrival
    )
    dedup_columns = {
        "accepted": last_accepted == arrival,
        "remembered_since": F.timestamp_micros(last_accepted["at"]),
    }
    bucketed = events.withColumn("_period", period_index("arrived_at", ttl))
    joined = lookup(
        bucketed, accepted_by_bucket, [*EVENT_KEY, "_period"], is_heavy=is_hot_key
    )
    return joined.withColumns(dedup_columns).drop("_period", "_links")


def _links_by_fold(arrivals_df: DataFrame, ttl: timedelta) -> DataFrame:
    """Fold over each id's sorted arrivals to find those accepted. Skip unique ids, the majority."""

    def append_if_expired(acc: Column, arrival: Column) -> Column:
        is_expired = arrival["at"] >= F.element_at(acc, -1)["at"] + to_micros(ttl)
        return F.when(is_expired, F.concat(acc, F.array(arrival))).otherwise(acc)

    arrivals = F.col("arrivals")
    accepted = F.aggregate(arrivals, F.slice(arrivals, 1, 1), append_if_expired)
    return (
        arrivals_df.groupBy(*EVENT_KEY)
        .agg(F.sort_array(F.collect_list("arrival")).alias("arrivals"))
        .where(F.size(arrivals) > 1)
        .select(*EVENT_KEY, F.explode(accepted).alias("link"))
    )


def _links_by_doubling(arrivals_df: DataFrame, ttl: timedelta) -> DataFrame:
    """Find accepted arrivals by pointer doubling, for hot keys too large for a single task.

    Each timestamp points to the first one at least `ttl` later. Each iteration follows the pointers
    from the accepted arrivals, then doubles the hop length, so three years of log take 11 iterations.
    """
    timestamp_key = [*EVENT_KEY, "at"]
    timestamps = materialize(
        arrivals_df.groupBy(*EVENT_KEY, "arrival.at").agg(
            F.min("arrival").alias("arrival")
        )
    )
    reverse_timeline = union_all(
        [
            timestamps.selectExpr(
                *EVENT_KEY, "-at AS age", "false AS asks", "at AS offered"
            ),
            timestamps.selectExpr(
                *timestamp_key, f"-(at + {to_micros(ttl)}) AS age", "true AS asks"
            ),
        ]
    )
    pointers = materialize(
        KeyedOrder.of(reverse_timeline, EVENT_KEY, ["age", "asks"])
        .scan(target=previous("offered"))
        .where("asks AND target IS NOT NULL")
        .rows()
        .select(*timestamp_key, "target")
    )
    accepted_keys = timestamps.groupBy(*EVENT_KEY).agg(F.min("at").alias("at"))
    while not pointers.isEmpty():
        reachable = lookup(pointers, accepted_keys, timestamp_key, "left_semi")
        accepted_keys = materialize(
            accepted_keys.union(reachable.select(*EVENT_KEY, "target"))
        )
        first_hop = pointers.selectExpr(*EVENT_KEY, "at AS origin", "target AS at")
        second_hop = lookup(first_hop, pointers, timestamp_key, "inner")
        pointers = materialize(
            second_hop.selectExpr(*EVENT_KEY, "origin AS at", "target")
        )
    accepted = lookup(timestamps, accepted_keys, timestamp_key, "left_semi")
    return accepted.selectExpr(*EVENT_KEY, "arrival AS link")
