"""Business reports over the stored logs. Each report deduplicates its log before filtering."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions import money
from paychron.functions.times import seconds_between, utc_date, utc_month
from paychron.operators.rates import attach_quote_as_of
from paychron.operators.resolving import (
    current_state,
    get_latest_versions,
    resolve_history,
    pair_successive_versions,
)
from paychron.operators.rows import max_row_per_key, salted_semi_join, union_all
from paychron.schemas import PAYMENT_KEY, TOTAL, VERSION_KEY
from paychron.sources.workspace import materialize
from paychron.vocabulary import BASE_CURRENCY, REPORTABLE_STATUSES


def current_payments_in_status(
    current_log: DataFrame, status: str, since: datetime
) -> DataFrame:
    """Return payments currently in `status` whose event time is at or after `since`."""
    columns = [*VERSION_KEY, "status_normalized", "event_ts", "amount_rub"]
    return current_state(current_log, columns).where(
        (F.col("status_normalized") == status) & (F.col("event_ts") >= F.lit(since))
    )


def filter_reportable_versions(
    log: DataFrame, statuses: Sequence[str] = REPORTABLE_STATUSES
) -> DataFrame:
    """Return the versions whose status is visible to reporting users."""
    return resolve_history(log).where(F.col("status_normalized").isin(*statuses))


def merchant_totals(history: DataFrame) -> DataFrame:
    """Count a resolved history's open versions and sum their roubles by merchant and event month."""
    return (
        history.where("effective_to IS NULL AND merchant_id <> ''")
        .groupBy("merchant_id", utc_month("event_ts").alias("event_month"))
        .agg(
            F.count("*").alias("open_versions"),
            money.sum_amounts("amount_rub").alias("total_rub"),
        )
    )


def merchant_period_report(
    log: DataFrame, merchant_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a merchant's daily and total open version counts and rouble sums for [start, end).

    The merchant and period filters are pushed down to the scan for candidate rows. A row from any
    merchant or month can supersede a candidate, but only if it was not written earlier, so the
    second scan is pruned by write time.
    """
    event_ts = F.col("event_ts")
    is_open = F.col("effective_to").isNull()
    in_period = (event_ts >= F.lit(start)) & (event_ts < F.lit(end))
    in_scope = (F.col("merchant_id") == merchant_id) & in_period & is_open
    candidates = log.where(in_scope)
    if "event_month" in log.columns:
        month_bounds = (f"{bound.astimezone(UTC):%Y-%m}" for bound in (start, end))
        candidates = candidates.where(F.col("event_month").between(*month_bounds))
    candidates = materialize(candidates.select(*VERSION_KEY, "processed_at"))
    (min_processed_micros,) = candidates.agg(
        F.min(F.unix_micros("processed_at"))
    ).first()
    since = F.timestamp_micros(F.lit(min_processed_micros).cast("long"))
    matched = salted_semi_join(
        log.where(F.col("processed_at") >= since), candidates, VERSION_KEY
    )

    daily_totals = (
        resolve_history(
            matched, ["event_ts", "effective_to", "amount_rub", "merchant_id"]
        )
        .where(in_scope)
        .groupBy("merchant_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("open_versions"),
            money.sum_amounts("amount_rub").alias("total_rub"),
        )
    )
    merchant_window = Window.partitionBy("merchant_id")
    return daily_totals.withColumns(
        {
            "period_versions": F.sum("open_versions").over(merchant_window),
            "period_rub": F.sum("total_rub").over(merchant_window).cast(TOTAL),
        }
    )


def status_reconciliation(
    log: DataFrame, current_log: DataFrame, published: DataFrame
) -> DataFrame:
    """Reconcile payment counts and rouble sums by status across the current table, history and feed.

    In a consistent store, `payments`, `open_versions` and `feed_payments` match, as do both sums.
    """
    group_keys = ["source_system", "status_normalized"]
    ranking = ["version", "published_at", "status_normalized", "amount_rub"]
    latest = max_row_per_key(
        published.where("effective_to IS NULL"), PAYMENT_KEY, ranking
    )
    tables = {
        "current": current_state(current_log, [*group_keys, "amount_rub"]),
        "history": resolve_history(log, [*group_keys, "effective_to"]),
        "feed": latest.select(
            *group_keys, money.parse_amount("amount_rub").alias("amount_rub")
        ),
    }
    combined = union_all(
        df.withColumn("table", F.lit(name)) for name, df in tables.items()
    )
    in_current, in_history, in_feed = (F.col("table") == name for name in tables)

    def sum_rub_if(condition: Column) -> Column:
        return money.sum_amounts(
            F.coalesce(F.when(condition, F.col("amount_rub")), F.lit(0))
        )

    return combined.groupBy(*group_keys).agg(
        F.count_if(in_current).alias("payments"),
        sum_rub_if(in_current).alias("total_rub"),
        F.count_if(in_history).alias("versions"),
        F.count_if(in_history & F.isnull("effective_to")).alias("open_versions"),
        F.count_if(in_feed).alias("feed_payments"),
        sum_rub_if(in_feed).alias("feed_rub"),
    )


def category_turnover(current_log: DataFrame) -> DataFrame:
    """Aggregate payments, rouble totals and distinct payers by day, merchant category and status."""
    columns = [
        "status_normalized",
        "event_ts",
        "amount_rub",
        "payer_id",
        "merchant_category",
    ]
    return (
        current_state(current_log, columns)
        .groupBy(
            utc_date("event_ts").alias("event_date"),
            F.expr(
                "coalesce(nullif(merchant_category, ''), 'UNKNOWN') AS merchant_category"
            ),
            "status_normalized",
        )
        .agg(
            F.count("*").alias("payments"),
            money.sum_amounts("amount_rub").alias("total_rub"),
            F.expr("count(DISTINCT nullif(payer_id, '')) AS payers"),
        )
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Compute status transition counts and durations. Mean and max exclude negative durations."""
    duration_s = seconds_between("effective_from", "next.effective_from")
    forward_duration_s = F.when(duration_s >= 0, duration_s)
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("source_system", "from_status")
    )
    return (
        pair_successive_versions(log, ["status_normalized", "effective_from"])
        .groupBy(
            "source_system",
            F.col("status_normalized").alias("from_status"),
            F.col("next.status_normalized").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(duration_s < 0).alias("backward"),
            F.avg(forward_duration_s).alias("mean_seconds"),
            F.max(forward_duration_s).alias("max_seconds"),
        )
        .withColumn("share", F.col("transitions") / total_outgoing)
    )


def history_growth(log: DataFrame) -> DataFrame:
    """Measure storage use in versions and log rows, by the month of each payment's first event."""
    payment_stats = log.groupBy(*PAYMENT_KEY).agg(
        F.min("event_ts").alias("first_event"),
        F.count_distinct("version").alias("versions"),
        F.count("*").alias("log_rows"),
    )
    return payment_stats.groupBy(utc_month("first_event").alias("first_month")).agg(
        F.expr("count(*) AS payments"),
        F.expr("sum(versions) AS versions"),
        F.expr("sum(log_rows) AS log_rows"),
        F.expr("avg(versions) AS versions_per_payment"),
        F.expr("max(versions) AS most_versions"),
    )


def revaluation(log: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare stored rouble amounts with conversions at event-time rates, by currency and month."""
    columns = ["event_ts", "amount_original", "currency_original", "amount_rub"]
    fx_payments = (
        get_latest_versions(log, columns)
        .where(F.col("currency_original") != BASE_CURRENCY)
        .dropna(subset=["amount_original", "amount_rub"])
    )
    quote = F.col("quote")

    def sum_if_quoted(amount: Column) -> Column:
        return F.sum(F.when(quote.isNotNull(), amount).otherwise(0)).cast(
            "decimal(37,4)"
        )

    stored = sum_if_quoted(F.col("amount_rub"))
    revalued = sum_if_quoted(money.converted(F.col("amount_original"), quote))
    totals = {
        "stored_rub": stored,
        "revalued_rub": revalued,
        "difference_rub": revalued - stored,
    }
    return (
        attach_quote_as_of(fx_payments, rates, F.col("event_ts"), "currency_original")
        .groupBy("currency_original", utc_month("event_ts").alias("event_month"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(quote.isNull()).alias("unquoted"),
            *(
                value.cast("decimal(38,4)").alias(name)
                for name, value in totals.items()
            ),
        )
    )
