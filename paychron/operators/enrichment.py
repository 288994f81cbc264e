"""Enrich valid events with a normalized status, rouble amount, merchant and content hash."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions import money
from paychron.functions.expressions import literal_map
from paychron.functions.text import content_hash, token
from paychron.functions.times import from_millis, utc_date
from paychron.operators.rates import attach_latest_quote, attach_quote_as_of
from paychron.operators.rows import max_row_per_key, lookup, semi_join
from paychron.schemas import AMOUNT, ARRIVAL_ORDER, RATE
from paychron.vocabulary import (
    BASE_CURRENCY,
    FALLBACK_RATES,
    STATUS_CODES_BY_SOURCE,
    STATUSES,
)

# A change in any of these creates a new version. Stored hashes depend on the field order.
HASHED_FIELDS = (
    "payment_id",
    "status_normalized",
    "event_type",
    "amount_text",
    "merchant_id",
    "currency_original",
)
ENRICHED_FIELDS = (
    "event_id",
    "payment_id",
    "source_system",
    "event_type",
    "status_normalized",
    "event_ts",
    "processed_ts",
    "amount_original",
    "currency_original",
    "amount_rub",
    "exchange_rate",
    "payer_id",
    "payee_id",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "card_token",
    "field_hash",
)
MERCHANT_FIELDS = ("merchant_name", "merchant_category")
PERSONAL_IDS = ("payer_id", "payee_id", "card_token")


class Dimensions(NamedTuple):
    """The exchange rate and merchant dimension tables, including all revisions."""

    rates: DataFrame
    merchants: DataFrame

    def narrowed_to(self, events: DataFrame) -> "Dimensions":
        """Filter to the merchants in `events` so a small batch never shuffles the full table."""
        merchant_ids = events.select(_clean_merchant_id().alias("merchant_id"))
        return self._replace(
            merchants=semi_join(self.merchants, merchant_ids, ["merchant_id"])
        )


def normalize_status(
    events: DataFrame,
    status_codes: Mapping[str, Sequence[str | None]] = STATUS_CODES_BY_SOURCE,
) -> DataFrame:
    """Add `status_normalized` and `is_mapped`. Unmapped statuses pass through in upper case."""
    status_maps = {
        source: literal_map(
            {code: status for code, status in zip(codes, STATUSES) if code}
        )
        for source, codes in status_codes.items()
    }
    mapped = literal_map(status_maps)[F.col("source_system")][F.col("status")]
    return events.withColumns(
        {
            "status_normalized": F.coalesce(mapped, F.upper("status")),
            "is_mapped": mapped.isNotNull(),
        }
    )


def convert_amounts(
    events: DataFrame,
    rates: DataFrame,
    as_of: Column | None = None,
    fallback_rates: Mapping[str, str] = FALLBACK_RATES,
) -> DataFrame:
    """Add `amount_original`, `exchange_rate`, `rate_source`, `rate_valid_from` and `amount_rub`.

    Uses the latest quote, or the one effective at `as_of`. Without a quote, uses the fallback rate
    or defaults to 1, as recorded in `rate_source`. Amounts that overflow become null.
    """
    if as_of is None:
        with_quotes = attach_latest_quote(events, rates)
    else:
        with_quotes = attach_quote_as_of(events, rates, as_of)
    currency = F.col("currency")
    quote = F.col("quote")
    is_base = currency == BASE_CURRENCY
    unit_rate = F.lit(1).cast(RATE)
    fallback = literal_map(fallback_rates)[currency].cast(RATE)
    with_rates = with_quotes.withColumns(
        {
            "amount_original": money.parse_amount("amount"),
            "exchange_rate": F.when(is_base, unit_rate).otherwise(
                F.coalesce(quote, fallback, unit_rate)
            ),
            "rate_source": F.when(is_base, "base")
            .when(quote.isNotNull(), "table")
            .when(fallback.isNotNull(), "fallback")
            .otherwise("default"),
            "rate_valid_from": F.when(~is_base, F.col("quoted_at")),
        }
    )
    amount_rub = money.converted(F.col("amount_original"), F.col("exchange_rate"))
    return with_rates.withColumn("amount_rub", amount_rub.try_cast(AMOUNT)).drop(
        "quote", "quoted_at"
    )


def get_latest_merchants(merchants: DataFrame) -> DataFrame:
    """Return the latest revision of each merchant to prevent join fan-out.

    A table without `valid_from` is unversioned and is returned unchanged.
    """
    if "valid_from" not in merchants.columns:
        return merchants
    return max_row_per_key(merchants, ["merchant_id"], ["valid_from", *MERCHANT_FIELDS])


def attach_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add `merchant_found` and the merchant's name and category.

    Invalid characters are stripped from the join key; `merchant_id` itself is unchanged.
    """
    merchant_lookup = get_latest_merchants(
        merchants.where("merchant_id <> ''")
    ).selectExpr(
        "merchant_id AS _clean_id",
        "0L AS _spread",
        "true AS merchant_found",
        *(f"nullif({name}, '') AS {name}" for name in MERCHANT_FIELDS),
    )
    # Events without a merchant id never match, so salt their join key to avoid skew.
    offset = F.col("log_offset") if "log_offset" in df.columns else F.lit(0)
    join_salt = F.when(F.col("merchant_id") != "", 0).otherwise(offset).cast("long")
    join_keys = {"_clean_id": _clean_merchant_id(), "_spread": join_salt}
    joined = lookup(df.withColumns(join_keys), merchant_lookup, list(join_keys))
    return joined.withColumn("merchant_found", F.isnotnull("merchant_found")).drop(
        *join_keys
    )


def normalize(
    events: DataFrame, rates: DataFrame, keep: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Apply every step of `enrich` except the merchant lookup, which versioning does not need."""
    raw_amount_rub = F.when(F.col("currency") == BASE_CURRENCY, F.col("amount"))
    normalized = convert_amounts(normalize_status(events), rates).withColumns(
        {
            "event_ts": from_millis("event_ts"),
            "processed_ts": F.col("arrived_at"),
            "currency_original": F.col("currency"),
            "amount_text": F.coalesce(
                raw_amount_rub, F.col("amount_rub").cast("string")
            ),
        }
    )
    fields = [name for name in ENRICHED_FIELDS if name not in MERCHANT_FIELDS]
    return normalized.withColumn("field_hash", content_hash(HASHED_FIELDS)).selectExpr(
        *keep, *fields, "amount_text"
    )


def enrich(
    events: DataFrame, dimensions: Dimensions, keep: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Enrich valid events, returning the `keep` columns, `ENRICHED_FIELDS` and `amount_text`.

    `amount_text` is the rouble amount used for hashing and publishing: the original string for
    rouble payments, otherwise the converted amount with four decimal places.
    """
    normalized = normalize(events, dimensions.rates, keep)
    return attach_merchant(normalized, dimensions.merchants).drop("merchant_found")


def enrichment_misses(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count unmapped statuses, missing rates and unknown merchants per day and source."""
    converted = convert_amounts(normalize_status(events), dimensions.rates)
    return (
        attach_merchant(converted, dimensions.merchants)
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "source_system")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(NOT is_mapped) AS unmapped_status"),
            F.expr("count_if(rate_source = 'fallback') AS fallback_rate"),
            F.expr("count_if(rate_source = 'default') AS default_rate"),
            F.expr(
                "count_if(merchant_id <> '' AND NOT merchant_found) AS unknown_merchant"
            ),
        )
    )


def tokenize(
    df: DataFrame, columns: Sequence[str] = PERSONAL_IDS, salt: str = ""
) -> DataFrame:
    """Mask identifiers. Pass a secret `salt` when the original values could be guessed."""
    return df.withColumns({name: token(name, salt) for name in columns})


def _clean_merchant_id() -> Column:
    return F.regexp_replace("merchant_id", r"[^\p{L}\p{N}_-]", "")
