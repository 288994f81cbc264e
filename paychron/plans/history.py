"""Plans that build SCD Type 2 payment history from events and update it incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paychron.jobs import load, merge, repair
from paychron.operators import dedupe, lateness, reports, versioning
from paychron.operators.decoding import decode_events
from paychron.operators.enrichment import MERCHANT_FIELDS, attach_merchant, normalize
from paychron.operators.resolving import (
    VERSION_FIELDS,
    VERSION_SUMMARY,
    resolve_history,
)
from paychron.operators.validation import build_message_rules, valid_events
from paychron.plans.inputs import LAST_LOAD, read_dimensions, read_valid_events
from paychron.schemas import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    EVENT_ORDER,
    FEED_RECORD,
    HISTORY,
    LOG_POSITION,
    PAYMENT_KEY,
    VERSION_KEY,
    drop_fields,
)
from paychron.sources.store import PaymentStore
from paychron.sources.tables import read_table
from paychron.sources.workspace import materialize, new_scratch_path, scratch_scope
from paychron.sources.writing import write_and_read_by_flag
from paychron.vocabulary import DEFAULT_VOCABULARY, Vocabulary

FULL_VERSION = drop_fields(HISTORY, "processed_at").names
FEED_ROW = [
    *VERSION_KEY,
    "effective_to IS NOT NULL AS is_closing",
    *drop_fields(FEED_RECORD, *VERSION_KEY).names,
]
ROUTED_EVENT = [
    *LOG_POSITION,
    "event_id",
    "payment_id",
    "event_ts",
    "watermark_at",
    "is_late",
]
STORED_WATERMARK = LAST_LOAD - lateness.ALLOWED_LATENESS

# Adds the sources and currencies registered after the stored dead letters were rejected.
EXTENDED_VOCABULARY = DEFAULT_VOCABULARY.extended(
    sources=["PARTNER_GATEWAY"], currencies=["BYN", "INR"]
)


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event labelled as a new version, a repeated id or repeated content."""
    events = read_table(spark, data_dir, "payment_events")
    normalized = normalize(
        valid_events(events), read_table(spark, data_dir, "exchange_rates")
    )
    classified = versioning.classify(
        normalized.select(*ARRIVAL_ORDER, *EVENT_KEY, "field_hash"), events
    )
    return classified.select(
        *LOG_POSITION, *EVENT_KEY, "outcome", "is_duplicate", "version"
    )


def dedupe_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates among valid events using a 24-hour event ID TTL, as the streaming job does."""
    events = read_table(spark, data_dir, "payment_events")
    flagged = dedupe.flag_duplicates(valid_events(events), like=events)
    return flagged.select(*LOG_POSITION, *EVENT_KEY, "accepted", "remembered_since")


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that a source reused for different content, which deduplication then drops."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return dedupe.find_conflicting_ids(
        normalize(read_valid_events(spark, data_dir), rates)
    )


def scd2_arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the typed events, versioned in arrival order."""
    return _build_event_history(spark, data_dir, ARRIVAL_ORDER).select(
        *VERSION_SUMMARY, "merchant_id", "merchant_category", "is_current", "field_hash"
    )


def scd2_event_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the typed events, versioned in event-time order."""
    return _build_event_history(spark, data_dir, EVENT_ORDER).select(
        *VERSION_SUMMARY, "merchant_id", "merchant_category", "is_current", "field_hash"
    )


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival-order history as an append-only change log of open and close rows."""
    changes = versioning.build_change_rows(
        _build_event_history(spark, data_dir, ARRIVAL_ORDER)
    )
    change_columns = [
        "change_kind",
        "change_no",
        "is_current",
        "processed_ts",
        "emitted_at",
    ]
    return changes.select(*VERSION_SUMMARY, "merchant_category", *change_columns)


def merchant_totals_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payment counts and RUB totals per merchant from raw messages."""
    rates, merchants = read_dimensions(spark, data_dir)
    decoded = decode_events(read_table(spark, data_dir, "payment_messages"))
    normalized = normalize(valid_events(decoded, build_message_rules()), rates)
    projected = normalized.select(
        *versioning.REQUIRED_COLUMNS, "merchant_id", "amount_rub"
    )
    totals = reports.merchant_totals(versioning.build_history(materialize(projected)))
    return attach_merchant(totals, merchants).selectExpr(
        "merchant_id",
        "event_month",
        *MERCHANT_FIELDS,
        "open_versions AS payments",
        "total_rub"
    )


def rebuild_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and verify all tables from the raw log for disaster recovery; return the history."""
    messages = read_table(spark, data_dir, "payment_messages")
    root = new_scratch_path(spark, "rebuild")
    load.rebuild(messages, read_dimensions(spark, data_dir), root)
    return PaymentStore(spark, root).history().selectExpr(*FULL_VERSION)


def ingest_cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from a source database's CDC envelopes and return the history."""
    envelopes = read_table(spark, data_dir, "cdc_envelopes")
    root = new_scratch_path(spark, "cdc")
    store = load.ingest_envelopes(envelopes, read_dimensions(spark, data_dir), root)
    detail_columns = ["merchant_id", "merchant_category", "field_hash"]
    return resolve_history(store.history_log(), [*VERSION_SUMMARY, *detail_columns])


def merge_event_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed events into a copy of the history and return it with new versions flagged."""
    store = _copy_history_store(spark, data_dir, "merge")
    events = read_table(spark, data_dir, "payment_events")
    with scratch_scope():
        merge.merge_events(store, events, read_dimensions(spark, data_dir))
    merged = store.history([*VERSION_SUMMARY, "field_hash"], few_rewrites=True)
    return versioning.flag_new_versions(
        merged, read_table(spark, data_dir, "payment_history")
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = EXTENDED_VOCABULARY
) -> DataFrame:
    """Replay currency and source rejects into a copy of the history; return the new versions."""
    store = _copy_history_store(spark, data_dir, "resubmit")
    dead_letters = read_table(spark, data_dir, "dead_letters")
    affected_versions = merge.resubmit(
        store, dead_letters, read_dimensions(spark, data_dir), vocabulary, store
    )
    return affected_versions.where("is_new").select(
        *VERSION_SUMMARY, "currency_original"
    )


def publish_batch_changes(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = EXTENDED_VOCABULARY
) -> DataFrame:
    """Replay dead letters, then merge events into the same store; return the combined change feed."""
    store = _copy_history_store(spark, data_dir, "feed")
    dimensions = read_dimensions(spark, data_dir)
    dead_letters = read_table(spark, data_dir, "dead_letters")
    with scratch_scope():
        merge.resubmit(store, dead_letters, dimensions, vocabulary, store)
        merge.merge_events(
            store, read_table(spark, data_dir, "payment_events"), dimensions
        )
    return store.published().selectExpr(*FEED_ROW)


def restore_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from an outage by applying published open and close rows to a copy of the history."""
    store = _copy_history_store(spark, data_dir, "restore")
    restored = merge.restore(store, read_table(spark, data_dir, "published_changes"))
    content_columns = [
        "event_type",
        "status_normalized",
        "amount_rub",
        "merchant_category",
    ]
    return restored.select(
        *VERSION_KEY, "action", *content_columns, "effective_from", "effective_to"
    )


def route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write late and on-time valid events separately, using a ten-minute event-time watermark."""
    events = read_table(spark, data_dir, "payment_events")
    flagged = lateness.flag_late(
        lateness.with_event_timestamp(valid_events(events)), like=events
    )
    return write_and_read_by_flag(
        flagged, "is_late", new_scratch_path(spark, "routed")
    ).select(*ROUTED_EVENT)


def history_with_late(
    spark: SparkSession, data_dir: str, watermark: datetime = STORED_WATERMARK
) -> DataFrame:
    """Build per-payment timelines of stored versions and late events without modifying the history."""
    history_log = read_table(spark, data_dir, "payment_history")
    events = read_table(spark, data_dir, "payment_events")
    rates = read_table(spark, data_dir, "exchange_rates")
    late_events = repair.save_late_events(
        history_log, events, rates, watermark, new_scratch_path(spark, "late")
    )
    return lateness.build_timeline(history_log, late_events).select(
        *PAYMENT_KEY, "timeline_no", "is_late", "version", *VERSION_FIELDS
    )


def repair_late_history(
    spark: SparkSession, data_dir: str, watermark: datetime = STORED_WATERMARK
) -> DataFrame:
    """Backfill late events into a copy of the history; return it with old and new version numbers."""
    history_log = read_table(spark, data_dir, "payment_history")
    events = read_table(spark, data_dir, "payment_events")
    root = new_scratch_path(spark, "repair")
    replaced = repair.repair(
        history_log, events, read_dimensions(spark, data_dir), watermark, root
    )
    history = resolve_history(PaymentStore(spark, root).history_log(), VERSION_SUMMARY)
    return lateness.with_old_versions(history, replaced)


def _build_event_history(
    spark: SparkSession, data_dir: str, order: list[str]
) -> DataFrame:
    events = read_table(spark, data_dir, "payment_events")
    rates, merchants = read_dimensions(spark, data_dir)
    normalized = normalize(valid_events(events), rates)
    versions = versioning.build_history(
        normalized, order, like=lateness.with_event_timestamp(events)
    )
    return attach_merchant(versions, merchants)


def _copy_history_store(
    spark: SparkSession, data_dir: str, purpose: str
) -> PaymentStore:
    history_log = read_table(spark, data_dir, "payment_history")
    return merge.copy_history(
        history_log, new_scratch_path(spark, purpose), in_place=True
    )
