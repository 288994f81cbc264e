"""Merge new events, reprocessed dead letters and change feed records into a stored history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paychron.functions.times import utc_date
from paychron.operators.change_feed import find_missing_changes
from paychron.operators.dead_letters import RESUBMISSION_ORDER, revalidate
from paychron.operators.enrichment import Dimensions, enrich
from paychron.operators.key_filter import KeyBloomFilter
from paychron.operators.resolving import (
    to_current_rows,
    get_latest_versions,
    compute_upserts,
)
from paychron.operators.validation import split
from paychron.operators.versioning import (
    build_change_rows,
    extend_history,
    get_head_versions,
)
from paychron.schemas import ARRIVAL_ORDER, CURRENT, EVENT_KEY, PAYMENT_KEY
from paychron.sources.store import PaymentStore
from paychron.sources.workspace import materialize
from paychron.sources.writing import DENSE, run_concurrently
from paychron.vocabulary import Vocabulary

# Each task writes a file per day or month partition, so batches with more days are shuffled first.
MAX_DAYS_IN_PLACE = 7


def copy_history(
    history_log: DataFrame, root: str, in_place: bool = False
) -> PaymentStore:
    """Create a store with all rows of `history_log` and a current table derived from them.

    With `in_place`, rows keep their existing layout instead of being sorted across a month's files.
    """
    store = PaymentStore.create(history_log.sparkSession, root)
    run_concurrently(
        store.spark,
        lambda: (store.in_place() if in_place else store).append_history(history_log),
        lambda: store.append_current(get_latest_versions(history_log, CURRENT.names)),
    )
    return store


def merge_events(
    store: PaymentStore, events: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Merge typed events and return the versions that were opened or closed.

    Invalid events are appended to the store's `rejected_events` table.
    """
    valid_events, rejected_events = split(events)
    versions, _ = run_concurrently(
        store.spark,
        lambda: merge_enriched(store, enrich(valid_events, dimensions), source=events),
        lambda: rejected_events.write.parquet(
            store.path("rejected_events"), mode="append"
        ),
    )
    return versions


def resubmit(
    store: PaymentStore,
    dead_letters: DataFrame,
    dimensions: Dimensions,
    vocabulary: Vocabulary,
    rejected_store: PaymentStore,
) -> DataFrame:
    """Merge dead letters that are valid under `vocabulary`; return the versions opened or closed.

    Records that still fail validation are appended unchanged to `rejected_store`'s dead letters.
    """
    validated = materialize(revalidate(dead_letters, vocabulary), **DENSE)
    valid_events = validated.where("is_valid")
    enriched_events = enrich(valid_events, dimensions, RESUBMISSION_ORDER)
    remaining_dead_letters = validated.where("NOT is_valid").select("letter.*")
    versions, _ = run_concurrently(
        store.spark,
        lambda: merge_enriched(
            store, enriched_events, RESUBMISSION_ORDER, source=valid_events
        ),
        lambda: rejected_store.append_dead_letters(remaining_dead_letters),
    )
    return versions


def merge_enriched(
    store: PaymentStore,
    events: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    source: DataFrame | None = None,
) -> DataFrame:
    """Merge enriched events idempotently, skipping event ids the store has already seen.

    Appends a closing row to the history for each closed version and an opening row for the rest,
    and publishes every opening and closing to the change feed.

    If `events` comes directly from `enrich`, pass its input as `source`. Keys are then read from
    `source`, so events are computed and hashed only once. Otherwise `events` is materialized first.

    Writes are ordered so that a run that fails between any two can be safely retried. Ids that
    produced no version are written first, since skipping those events does not affect the result.
    The history is written next, after which its own event ids mark the remaining events as seen.
    """
    if source is None:
        events = source = materialize(events, **DENSE)
    else:
        events = events.drop("field_hash")
    key_filter = KeyBloomFilter.of(source, PAYMENT_KEY)
    history_log = key_filter.candidates(store.whole_log())
    seen_ids = key_filter.candidates(store.seen_ids.read())
    head_versions, seen_event_keys = run_concurrently(
        store.spark,
        lambda: materialize(get_head_versions(history_log, source), **DENSE),
        lambda: materialize(
            history_log.select(*EVENT_KEY).union(seen_ids.select(*EVENT_KEY)), **DENSE
        ),
    )
    source_keys = source.select(*PAYMENT_KEY, *order_by)
    accepted = materialize(
        extend_history(
            head_versions, events, order_by, source_keys, seen=seen_event_keys
        ),
        **DENSE
    )
    versions = accepted.where("version IS NOT NULL")
    new_versions = versions.where("is_new")
    store.hand_over(is_changed=True)
    run_concurrently(
        store.spark,
        lambda: store.seen_ids.append(accepted.where("version IS NULL")),
        lambda: store.append_current(to_current_rows(versions)),
        lambda: store.publish(build_change_rows(versions)),
    )
    in_place = (
        new_versions.select(utc_date("arrived_at")).distinct().count()
        <= MAX_DAYS_IN_PLACE
    )
    if in_place:
        # New versions span a month or two, but closed ones can be in any month, so repartition those.
        closed_versions = versions.where("NOT is_new").repartitionByRange(
            "event_ts", *PAYMENT_KEY
        )
        store.in_place().append_history(new_versions.union(closed_versions))
    else:
        store.append_history(versions)
    store.seen_ids.append(new_versions, in_place)
    return versions


def restore(store: PaymentStore, published: DataFrame) -> DataFrame:
    """Restore published changes that are missing from the history, and return the restored rows."""
    restored = materialize(find_missing_changes(published, store.whole_log()))
    store.hand_over(is_changed=True)
    store.append_current(to_current_rows(restored))
    store.append_history(restored)
    return restored


def upsert_current(store: PaymentStore, changes: DataFrame) -> DataFrame:
    """Upsert the opening rows of `changes` into the current table, and return the applied rows."""
    upserts = materialize(
        compute_upserts(store.current_log(), to_current_rows(changes))
    )
    store.append_current(upserts)
    return upserts
