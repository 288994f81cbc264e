"""Compact change feed records that notify downstream consumers when a version opens or closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.functions.money import parse_amount
from paychron.functions.times import MICROSECOND, from_millis, add_duration
from paychron.operators.resolving import resolve_history
from paychron.operators.rows import max_row_per_key, salted_semi_join
from paychron.schemas import FEED_RECORD, HISTORY, PAYMENT_KEY, VERSION_KEY

_TIMESTAMP_COLUMNS = ("event_ts", "effective_from", "effective_to")

# Number of consecutive versions of a payment written by a single task.
VERSIONS_IN_ORDER = 20_000


def to_feed_records(changes: DataFrame) -> DataFrame:
    """Build feed records, ordered per payment so each version closes before the next opens."""
    wire_columns = {name: F.unix_millis(name) for name in _TIMESTAMP_COLUMNS} | {
        "amount_rub": F.col("amount_text")
    }
    records = changes.withColumns(wire_columns).selectExpr(*FEED_RECORD.names)
    version_bucket = F.expr(
        f"(version + int(effective_to IS NOT NULL)) div {VERSIONS_IN_ORDER}"
    )
    return records.repartition(*PAYMENT_KEY, version_bucket).sortWithinPartitions(
        *VERSION_KEY, "effective_to"
    )


def find_missing_changes(published: DataFrame, log: DataFrame) -> DataFrame:
    """Return history rows, with an `action`, for published changes missing from the log.

    A 'close' row retains the stored fields that are not in the feed. An 'insert' row has no stored
    fields and gets a synthetic event id that marks it as restored.
    """
    value_columns = [name for name in FEED_RECORD.names if name not in VERSION_KEY]
    order_by = [
        F.isnotnull("effective_to").alias("is_closing"),
        "published_at",
        *value_columns,
    ]
    records = max_row_per_key(published, VERSION_KEY, order_by)
    stored = resolve_history(salted_semi_join(log, published, VERSION_KEY))
    missing = records.join(
        stored.selectExpr(*VERSION_KEY, "struct(*) AS stored"), VERSION_KEY, "left"
    ).where("stored IS NULL OR (stored.effective_to IS NULL AND is_closing)")

    stored_row = F.col("stored")
    defaults = {
        "event_id": F.concat_ws(":", F.lit("restored"), *VERSION_KEY),
        "processed_ts": F.col("published_at"),
        "currency_original": F.lit(""),
        "field_hash": F.lit(""),
    }
    return missing.withColumns(
        {
            name: stored_row[name]
            for name in HISTORY.names
            if name not in FEED_RECORD.names
        }
        | {
            name: F.coalesce(stored_row[name], value)
            for name, value in defaults.items()
        }
        | {name: from_millis(name) for name in _TIMESTAMP_COLUMNS}
        | {
            "amount_text": F.col("amount_rub"),
            "amount_rub": parse_amount("amount_rub"),
            "is_current": (~F.col("is_closing")).cast("int"),
            "processed_at": F.greatest(
                "published_at", add_duration(stored_row["processed_at"], MICROSECOND)
            ),
            "action": F.when(stored_row.isNull(), "insert").otherwise("close"),
        }
    ).selectExpr(*HISTORY.names, "amount_text", "action")
