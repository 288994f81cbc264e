"""Full batch loads of a raw log for disaster recovery, backfills and CDC feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.jobs.quality import LOOKBACK, check_tables
from paychron.operators.dead_letters import to_dead_letters
from paychron.operators.decoding import decode_events, open_envelopes
from paychron.operators.enrichment import Dimensions, attach_merchant, normalize
from paychron.operators.resolving import to_current_rows
from paychron.operators.rows import collect_aggregates
from paychron.operators.validation import ValidationRule, build_message_rules, validate
from paychron.operators.versioning import build_history
from paychron.schemas import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    EVENT_KEY,
    EVENTS,
    HISTORY_WITH_AMOUNT_TEXT,
)
from paychron.sources.store import PaymentStore
from paychron.sources.workspace import materialize, scratch_scope
from paychron.sources.writing import run_concurrently
from paychron.vocabulary import CDC_TOPIC, RAW_TOPIC


def validate_messages(
    decoded: DataFrame,
    rules: Sequence[ValidationRule] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate decoded messages, retaining the large raw payload only for dead letters."""
    return validate(
        decoded, build_message_rules() if rules is None else rules
    ).selectExpr(
        *ARRIVAL_ORDER,
        *EVENT_FIELDS.names,
        *keep,
        "is_valid",
        "error_code",
        "error_message",
        "if(is_valid, NULL, payload) AS payload",
    )


def quarantine(messages: DataFrame, store: PaymentStore) -> None:
    """Route invalid messages to the store's dead letters and valid ones to `valid_events`."""
    with scratch_scope():
        validated = materialize(
            validate_messages(decode_events(messages), keep=["metadata"])
        )
        valid_events = (
            validated.where("is_valid")
            .withColumn("metadata", F.to_json("metadata"))
            .to(EVENTS)
        )
        run_concurrently(
            store.spark,
            lambda: store.append_dead_letters(to_dead_letters(validated)),
            lambda: valid_events.write.parquet(
                store.path("valid_events"), mode="append"
            ),
        )


def rebuild(messages: DataFrame, dimensions: Dimensions, root: str) -> DataFrame:
    """Replay the full log into a new store at `root` and return its quality check results.

    The log is processed in one batch, so event ids never expire during deduplication. The checks
    cover all rows, except the hourly dead letter threshold, which applies to the log's last hour.
    """
    store = PaymentStore.create(messages.sparkSession, root)
    last_arrival = _load(decode_events(messages), dimensions, store, RAW_TOPIC)
    tables = (
        store.history_log(),
        store.current_log(),
        store.dead_letters(last_arrival and last_arrival - LOOKBACK),
    )
    return check_tables(*tables, since=None, target=store.path("quality_report"))


def ingest_envelopes(
    envelopes: DataFrame, dimensions: Dimensions, root: str
) -> PaymentStore:
    """Build a new store at `root` from CDC inserts and updates. Deletes do not close versions."""
    store = PaymentStore.create(envelopes.sparkSession, root)
    _load(open_envelopes(envelopes), dimensions, store, CDC_TOPIC)
    return store


def _load(
    decoded: DataFrame, dimensions: Dimensions, store: PaymentStore, topic: str
) -> datetime | None:
    """Populate an empty store and return the latest message arrival time."""
    with scratch_scope():
        validated = materialize(validate_messages(decoded))
        valid_events = validated.where("is_valid")
        versions = build_history(
            normalize(valid_events, dimensions.rates), like=valid_events
        )
        enriched_versions = attach_merchant(versions, dimensions.merchants)
        history = materialize(
            enriched_versions.selectExpr(*HISTORY_WITH_AMOUNT_TEXT.names)
        )
        seen_ids = valid_events.groupBy(*EVENT_KEY).agg(
            F.min("arrived_at").alias("arrived_at")
        )
        summary, *_ = run_concurrently(
            store.spark,
            lambda: collect_aggregates(validated, end=F.max("arrived_at")),
            lambda: store.append_history(history),
            lambda: store.append_current(to_current_rows(history)),
            lambda: store.seen_ids.append(seen_ids),
            lambda: store.append_dead_letters(to_dead_letters(validated, topic)),
        )
    return summary["end"]
