"""Exchange rate lookups. A quote is valid until the next one; ties resolve to the highest rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.times import DAY, period_index
from paychron.operators.rows import max_row_per_key, lookup

# Quotes valid for more days than this use a range join instead of daily buckets.
LONG_QUOTE_DAYS = 31

# There are few currencies, so a shuffle by currency would leave most of a cluster idle. Rate tables
# up to this many rows are broadcast; for larger ones, Spark picks the join strategy and splits it.
MAX_BROADCAST_QUOTES = 50_000


def get_latest_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest `quote` and its `quoted_at` for each currency, even if future-dated."""
    latest_rates = max_row_per_key(rates, ["currency"], ["valid_from", "rate_to_rub"])
    return latest_rates.selectExpr(
        "currency", "rate_to_rub AS quote", "valid_from AS quoted_at"
    )


def attach_latest_quote(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest `quote` and its `quoted_at` for each row's currency; null if there is none.

    `rates` is the rate table, or a materialized `get_latest_quotes` result, whose size Spark knows.
    """
    if "quote" in rates.columns:
        return lookup(df, rates, ["currency"])
    quotes = get_latest_quotes(rates)
    return lookup(df, F.broadcast(quotes) if _is_small(rates) else quotes, ["currency"])


def attach_quote_as_of(
    df: DataFrame, rates: DataFrame, as_of: Column, currency_column: str = "currency"
) -> DataFrame:
    """Add the `quote` in effect at `as_of` and its `quoted_at`; null before the first quote.

    Short-lived quotes are exploded into daily buckets, so a row joins only its day's few quotes.
    The rare long-lived ones, such as each currency's latest, use only currency as the join key.
    """
    window = Window.partitionBy("currency").orderBy("valid_from")
    quotes = (
        max_row_per_key(rates, ["currency", "valid_from"], ["rate_to_rub"])
        .withColumn("valid_until", F.lead("valid_from").over(window))
        .withColumn("_quote", F.struct("*"))
    )
    first_day = period_index("valid_from", DAY)
    last_day = period_index("valid_until", DAY)
    is_short_lived = (last_day - first_day <= LONG_QUOTE_DAYS).eqNullSafe(True)
    daily_quotes = quotes.where(is_short_lived).select(
        F.col("_quote").alias("_short"),
        F.explode(F.sequence(first_day, last_day)).alias("_day"),
    )
    long_lived_quotes = quotes.where(~is_short_lived).select(
        F.col("_quote").alias("_long")
    )
    if _is_small(rates):
        daily_quotes = F.broadcast(daily_quotes)
        long_lived_quotes = F.broadcast(long_lived_quotes)

    def matches_quote(quote_column: str) -> Column:
        quote = F.col(quote_column)
        return (
            (F.col(currency_column) == quote["currency"])
            & (quote["valid_from"] <= as_of)
            & (quote["valid_until"].isNull() | (as_of < quote["valid_until"]))
        )

    matched_quote = F.coalesce("_short", "_long")
    return (
        df.join(
            daily_quotes,
            matches_quote("_short") & (period_index(as_of, DAY) == F.col("_day")),
            "left",
        )
        .join(long_lived_quotes, matches_quote("_long"), "left")
        .withColumns(
            {
                "quote": matched_quote["rate_to_rub"],
                "quoted_at": matched_quote["valid_from"],
            }
        )
        .drop("_short", "_day", "_long")
    )


def _is_small(rates: DataFrame) -> bool:
    return rates.count() <= MAX_BROADCAST_QUOTES
