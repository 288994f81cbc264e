"""Build SCD Type 2 history from enriched events.

An event whose `field_hash` differs from the previous one opens the next version at its `event_ts`
and closes the previous version at that time. Intervals are half-open, and a null end means open.

The functions return one row per version, with the opening event's columns, the interval, and:

- `is_new`: false for a stored version that is only being closed;
- `closed_at`: when the event that closed it was processed;
- `processed_at`: the write time of its last row. It is derived from the data rather than the wall
  clock, so a repeated write yields an identical row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.functions.text import content_hash
from paychron.functions.times import MICROSECOND, add_duration
from paychron.operators.dedupe import first_arrivals
from paychron.operators.enrichment import HASHED_FIELDS
from paychron.operators.key_filter import KeyBloomFilter
from paychron.operators.ordered import (
    KeyedOrder,
    following,
    position,
    previous,
    running_sum,
)
from paychron.operators.resolving import get_latest_versions, with_amount_text
from paychron.operators.rows import lookup, salted_semi_join, union_all
from paychron.schemas import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    BOOLEAN,
    TIMESTAMP,
    PAYMENT_KEY,
    HISTORY_WITH_AMOUNT_TEXT,
    VERSION_KEY,
    build_schema,
    drop_fields,
)

# The event columns required for versioning. Any other columns are passed through.
REQUIRED_COLUMNS = [
    *EVENT_KEY,
    *ARRIVAL_ORDER,
    "event_ts",
    "processed_ts",
    "field_hash",
]
VERSIONS = build_schema(HISTORY_WITH_AMOUNT_TEXT, is_new=BOOLEAN, closed_at=TIMESTAMP)
# Ranked by these columns, a payment's maximum row is its highest version.
VERSION_RANKING = ["version", *drop_fields(VERSIONS, *VERSION_KEY).names]


def build_history(
    events: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to the first arrival of each event ID, and assign versions from 1 in `order`.

    In arrival order, an out-of-order event can end a version before it starts; in event-time order
    it cannot. Non-skewed payments are shuffled once. For `like`, see `KeyedOrder.of`.
    """
    payments = KeyedOrder.of(_to_opening_rows(events), PAYMENT_KEY, order, like)
    return _assign_versions(payments.transform(first_arrivals))


def extend_history(
    head_versions: DataFrame,
    events: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    like: DataFrame | None = None,
    row_count: int | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Assign versions incrementally, continuing from each payment's highest stored version.

    Returns the new versions and the `head_versions` that they close. For `like` and `row_count`,
    see `KeyedOrder.of`. If the events have no `field_hash`, it is computed after the shuffle.

    Events must already be deduplicated by ID, unless the previously `seen` IDs are given. In that
    case duplicates are dropped in the same shuffle, and accepted events that changed nothing are
    also returned, with a null `version`, so that their IDs can be recorded.
    """
    stored = head_versions.withColumns(
        {"is_new": F.lit(False), "_advance": F.col("version")}
    )
    combined = union_all([stored.drop("version"), _to_opening_rows(events)])
    like = (events if like is None else like).withColumn("is_new", F.lit(True))
    if seen is not None:
        seen_ids = seen.selectExpr(*EVENT_KEY, "false AS is_new", "true AS _is_bare_id")
        combined = union_all([combined, seen_ids])
        like = union_all([like, seen_ids])
    payments = KeyedOrder.of(combined, PAYMENT_KEY, ["is_new", *order], like, row_count)
    if seen is not None:
        payments = payments.transform(lambda df: _deduplicate_events(df, order))
    if "field_hash" not in events.columns:
        field_hash = F.when(F.col("is_new"), content_hash(HASHED_FIELDS)).otherwise(
            F.col("field_hash")
        )
        payments = payments.transform(
            lambda df: df.withColumn("field_hash", field_hash)
        )
    versioned = _assign_versions(payments, keep_unchanged=seen is not None)
    return versioned.where("is_new OR effective_to IS NOT NULL")


def get_head_versions(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return the highest stored version of each payment in `events`, resolving only those."""
    affected = salted_semi_join(log, events, PAYMENT_KEY)
    return get_latest_versions(
        with_amount_text(affected), HISTORY_WITH_AMOUNT_TEXT.names
    )


def flag_new_versions(history: DataFrame, previous_log: DataFrame) -> DataFrame:
    """Set `is_new` for versions not in `previous_log`. A Bloom filter lets most skip the shuffle."""
    maybe_known, new = KeyBloomFilter.of(previous_log, VERSION_KEY).split(history)
    known_keys = (
        previous_log.select(*VERSION_KEY).distinct().withColumn("is_new", F.lit(False))
    )
    return union_all([lookup(maybe_known, known_keys, VERSION_KEY), new]).fillna(
        {"is_new": True}
    )


def build_change_rows(versions: DataFrame) -> DataFrame:
    """Build the opening and closing rows to append to a log; n new versions produce 2n - 1 rows.

    `change_no` orders a payment's rows, and `emitted_at` is the triggering event's processing time.
    """
    kinds = (
        "array(if(is_new, 'open', NULL), if(effective_to IS NOT NULL, 'close', NULL))"
    )
    changes = versions.selectExpr("*", f"explode({kinds}) AS change_kind")

    def select_by_kind(open_expr: str, close_expr: str):
        return F.expr(f"if(change_kind = 'open', {open_expr}, {close_expr})")

    return changes.where("change_kind IS NOT NULL").withColumns(
        {
            "effective_to": select_by_kind("NULL", "effective_to"),
            "is_current": select_by_kind("1", "0"),
            "processed_at": select_by_kind("processed_ts", "processed_at"),
            "emitted_at": select_by_kind("processed_ts", "closed_at"),
            "change_no": select_by_kind("2 * version - 1", "2 * version"),
        }
    )


def classify(events: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Label every event with its `outcome` and the payment's resulting `version`."""
    is_first = F.col("_copy_no") == 1
    is_duplicate = F.col("outcome") != "new_version"
    outcome = (
        F.when(~is_first, "id_duplicate")
        .when(F.col("field_hash") == F.col("_last_hash"), "content_duplicate")
        .otherwise("new_version")
    )
    return (
        KeyedOrder.of(events, PAYMENT_KEY, ARRIVAL_ORDER, like)
        .scan_by(EVENT_KEY, _copy_no=position())
        .scan(_last_hash=previous(F.when(is_first, F.col("field_hash"))))
        .transform(lambda df: df.withColumn("outcome", outcome))
        .scan(version=running_sum((~is_duplicate).cast("int")))
        .rows()
        .withColumn("is_duplicate", is_duplicate)
        .drop("_copy_no", "_last_hash")
    )


def _to_opening_rows(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*",
        "true AS is_new",
        "1L AS _advance",
        "event_ts AS effective_from",
        "processed_ts AS processed_at",
    )


def _deduplicate_events(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate by event ID, preferring a head version, then a seen-ID marker, then new events."""
    deduplicated = first_arrivals(df, ["is_new", "_is_bare_id", *order])
    return deduplicated.where("_is_bare_id IS NULL").drop("_is_bare_id")


def _assign_versions(payments: KeyedOrder, keep_unchanged: bool = False) -> DataFrame:
    successor = F.col("_successor")
    closed_at = successor["processed_ts"]
    # A closing row needs a later write time than the row it replaces, even under clock skew.
    closing_write_ts = F.greatest(closed_at, add_duration("processed_at", MICROSECOND))
    is_change = F.expr("NOT (is_new AND field_hash <=> _last_hash)")
    with_last_hash = payments.scan(_last_hash=previous("field_hash"))
    flagged = with_last_hash.transform(
        lambda df: df.withColumn("_is_change", is_change)
    )
    changes = (
        flagged.apart("_is_change") if keep_unchanged else flagged.where("_is_change")
    )
    return (
        changes.scan(
            version=running_sum("_advance"),
            _successor=following(F.struct("event_ts", "processed_ts")),
        )
        .rows()
        .withColumns(
            {
                "version": F.when(F.col("_is_change"), F.col("version")),
                "effective_to": successor["event_ts"],
                "is_current": successor.isNull().cast("int"),
                "closed_at": closed_at,
                "processed_at": F.nvl2(successor, closing_write_ts, "processed_at"),
            }
        )
        .drop("_advance", "_last_hash", "_is_change", "_successor")
    )
