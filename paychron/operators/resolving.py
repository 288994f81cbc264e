"""Read-time deduplication of the append-only logs.

Rows are never updated in place: a version is written when it opens and again when it closes, and a
retry may duplicate either write. These functions resolve a log to one row per key. Ties are broken
by the highest values in schema column order, so results never depend on the input order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.operators.key_filter import KeyBloomFilter
from paychron.operators.ordered import KeyedOrder, following
from paychron.operators.rows import max_row_per_key, lookup
from paychron.schemas import (
    CURRENT,
    HISTORY,
    PAYMENT_KEY,
    HISTORY_WITH_AMOUNT_TEXT,
    VERSION_KEY,
)

# The version columns that most consumers need.
VERSION_FIELDS = [
    "event_id",
    "event_type",
    "status_normalized",
    "amount_rub",
    "effective_from",
    "effective_to",
]
VERSION_SUMMARY = [*VERSION_KEY, *VERSION_FIELDS]


def with_amount_text(log: DataFrame) -> DataFrame:
    """Add `amount_text`: the published text if stored, else `amount_rub` to four decimal places."""
    text_columns = [name for name in log.columns if name == "amount_text"]
    return log.withColumn(
        "amount_text", F.coalesce(*text_columns, F.col("amount_rub").cast("string"))
    )


def resolve_history(
    log: DataFrame, columns: Sequence[str] = HISTORY.names, few_rewrites: bool = False
) -> DataFrame:
    """Return the last written row for each version, preferring a closed row on ties.

    Batch merges write most versions only once. For such a log, `few_rewrites` first finds the
    duplicated versions from the keys alone, and shuffles only those. The result is the same.
    """
    if few_rewrites:
        maybe_duplicated, unique = KeyBloomFilter.of(
            log, VERSION_KEY, at_least=2
        ).split(log)
        return resolve_history(maybe_duplicated, columns).union(
            unique.selectExpr(*columns)
        )
    return max_row_per_key(log, VERSION_KEY, _write_ranking(columns)).selectExpr(
        *columns
    )


def get_latest_versions(
    log: DataFrame, columns: Sequence[str] = HISTORY.names
) -> DataFrame:
    """Return each payment's highest resolved version, whether it is open or closed."""
    ranking = ["version", *_write_ranking(columns)]
    return max_row_per_key(log, PAYMENT_KEY, ranking).selectExpr(*columns)


def current_state(log: DataFrame, columns: Sequence[str] = CURRENT.names) -> DataFrame:
    """Deduplicate the current table to the last processed row of each payment's highest version."""
    ranking = ["version", "processed_ts"]
    ranking += _tie_breakers(CURRENT.names, [*PAYMENT_KEY, *ranking], columns)
    return max_row_per_key(log, PAYMENT_KEY, ranking).selectExpr(*columns)


def drop_stale_open_rows(log: DataFrame) -> DataFrame:
    """Drop opening rows superseded by a higher version, without deduplicating the log."""
    max_versions = log.groupBy(*PAYMENT_KEY).agg(F.max("version").alias("version"))
    still_open = lookup(
        log.where("effective_to IS NULL"), max_versions, VERSION_KEY, "left_semi"
    )
    return log.where("effective_to IS NOT NULL").unionByName(still_open)


def to_current_rows(changes: DataFrame) -> DataFrame:
    """Project the opening rows to the current table's schema."""
    opening_rows = changes.where("effective_to IS NULL").withColumn(
        "is_current", F.lit(1)
    )
    return opening_rows.selectExpr(*CURRENT.names)


def compute_upserts(current_log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming rows for new payments or higher versions, with their `action`."""
    stored = current_log.groupBy(*PAYMENT_KEY).agg(
        F.max("version").alias("stored_version")
    )
    return (
        current_state(incoming)
        .join(stored, PAYMENT_KEY, "left")
        .where("stored_version IS NULL OR version > stored_version")
        .selectExpr(
            *CURRENT.names,
            "if(stored_version IS NULL, 'inserted', 'updated') AS action"
        )
    )


def order_by_version(log: DataFrame, fields: Sequence[str]) -> KeyedOrder:
    """Return each payment's resolved versions in ascending order, with the given fields."""
    resolve = partial(resolve_history, columns=[*VERSION_KEY, *fields])
    return KeyedOrder.of(log, PAYMENT_KEY, ["version"]).transform(resolve)


def pair_successive_versions(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pair each resolved version with version + 1 as the struct `next`, dropping unpaired rows."""
    pairs = order_by_version(log, fields).scan(
        next=following(F.struct("version", *fields))
    )
    return pairs.rows().where("next.version = version + 1")


def columns_to_resolve(columns: Sequence[str]) -> list[str]:
    """Return the log columns that `resolve_history` must read to produce `columns`."""
    base_columns = [*VERSION_KEY, "processed_at"]
    return [
        *base_columns,
        *_tie_breakers(HISTORY.names, base_columns, [*columns, "effective_to"]),
    ]


def _write_ranking(columns: Sequence[str]) -> list[Column | str]:
    tie_breakers = _tie_breakers(
        HISTORY_WITH_AMOUNT_TEXT.names, [*VERSION_KEY, "processed_at"], columns
    )
    return ["processed_at", F.isnotnull("effective_to").alias("_closed"), *tie_breakers]


def _tie_breakers(
    columns: Sequence[str], excluded: Sequence[str], selected: Sequence[str]
) -> list[str]:
    """Return tie-breaker columns up to the last selected one. Later ones cannot affect the result."""
    remaining = [name for name in columns if name not in excluded]
    while remaining and remaining[-1] not in selected:
        remaining.pop()
    return remaining
