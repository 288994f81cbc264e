"""Point-in-time queries over the payment history.

A version is valid over the half-open interval [effective_from, effective_to). Versions are numbered
in arrival order, so intervals may overlap, in which case the highest version takes precedence.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions import money
from paychron.functions.times import MICROSECOND, add_duration, utc_date
from paychron.operators.ordered import (
    KeyedOrder,
    partition_sum,
    build_hot_key_predicate,
    running_sum,
)
from paychron.operators.rows import max_row_per_key, lookup, union_all
from paychron.schemas import PAYMENT_KEY, VERSION_KEY
from paychron.sources.workspace import materialize


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the resolved version of each payment in effect at `as_of`."""
    as_of_ts = F.lit(as_of)
    effective_to = F.col("effective_to")
    effective_versions = history.where(
        (F.col("effective_from") <= as_of_ts)
        & (effective_to.isNull() | (effective_to > as_of_ts))
    )
    return max_row_per_key(
        effective_versions, PAYMENT_KEY, _columns_with_version_first(history)
    )


def join_state_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to the resolved version in effect at its `as_of` and add a `found` flag.

    A range join would pair every request for a stuck payment with every one of its versions.
    Instead, each payment's requested timestamps are numbered, so each version covers a range of
    slots. That range is split into aligned blocks of 1, 2, 4, ... slots, as in a segment tree. Each
    block keeps its highest version, and a request probes the block containing its slot per level.
    """
    request_key = [*PAYMENT_KEY, "as_of"]
    block_key = [*PAYMENT_KEY, "level", "block"]
    state_sql = f"struct({', '.join(_columns_with_version_first(history))}) AS answer"
    nonempty_intervals = history.where(
        "effective_to IS NULL OR effective_to > effective_from"
    )
    time_points = union_all(
        [
            requests.select(*request_key)
            .dropna()
            .distinct()
            .selectExpr("*", "1 AS asked"),
            nonempty_intervals.selectExpr(
                *VERSION_KEY,
                state_sql,
                "0 AS asked",
                "posexplode(array(effective_from, effective_to)) AS (is_end, as_of)",
            ).where("as_of IS NOT NULL"),
        ]
    )
    indexed_points = (
        KeyedOrder.of(
            materialize(time_points), PAYMENT_KEY, ["as_of", "asked", "version"]
        )
        .scan(asked_so_far=running_sum("asked"), slots=partition_sum("asked"))
        .rows()
    )
    slot_ranges = (
        indexed_points.where("asked = 0")
        .groupBy(*VERSION_KEY, "slots", "answer")
        .agg(
            F.expr("min(asked_so_far) AS first_slot"),
            F.expr("if(max(is_end) = 1, max(asked_so_far), slots) AS end_slot"),
        )
        .where("first_slot < end_slot")
    )
    blocks = max_row_per_key(_aligned_blocks(slot_ranges), block_key, ["answer"])
    probes = _explode_levels(indexed_points.where("asked = 1")).selectExpr(
        *request_key, "level", "shiftright(asked_so_far - 1, level) AS block"
    )
    matches = max_row_per_key(
        lookup(probes, blocks, block_key, "inner"), request_key, ["answer"]
    )
    is_hot_key = build_hot_key_predicate(requests, request_key)
    return lookup(requests, matches, request_key, is_heavy=is_hot_key).selectExpr(
        *requests.columns, "answer IS NOT NULL AS found", "answer.*"
    )


def month_end_balances(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count payments and sum roubles by source and status at each month start, `start` to `end`."""
    start_index, end_index = (ts.year * 12 + ts.month - 1 for ts in (start, end))

    def month_index_before(column: str) -> Column:
        day = utc_date(add_duration(column, -MICROSECOND))
        return F.year(day) * 12 + F.month(day) - 1

    spans = history.withColumns(
        {
            "first_month": F.greatest(
                month_index_before("effective_from") + 1, F.lit(start_index)
            ),
            "last_month": F.least(month_index_before("effective_to"), F.lit(end_index)),
        }
    ).where("first_month <= last_month")
    # Keep one version per month range, so the number of months bounds the list for any payment.
    state_columns = ["version", "status_normalized", "amount_rub"]
    month_columns = ["first_month", "last_month"]
    payments = (
        max_row_per_key(spans, [*PAYMENT_KEY, *month_columns], state_columns)
        .groupBy(*PAYMENT_KEY)
        .agg(F.collect_list(F.struct(*state_columns, *month_columns)).alias("spans"))
    )
    monthly_states = payments.selectExpr(
        "*",
        "explode(sequence(array_min(spans.first_month), array_max(spans.last_month))) AS month_no",
    ).selectExpr(
        "month_no",
        "source_system",
        "array_max(filter(spans, s -> month_no >= s.first_month AND month_no <= s.last_month))"
        " AS state",
    )
    return (
        monthly_states.groupBy("month_no", "source_system", "state.status_normalized")
        .agg(
            F.count("state").alias("payments"),
            money.sum_amounts("state.amount_rub").alias("total_rub"),
        )
        .where("payments > 0")
        .selectExpr(
            "make_timestamp(int(month_no div 12), month_no % 12 + 1, 1, 0, 0, 0, 'UTC') AS as_of",
            "* EXCEPT (month_no)",
        )
    )


def _columns_with_version_first(history: DataFrame) -> list[str]:
    return ["version", *(name for name in history.columns if name not in VERSION_KEY)]


def _explode_levels(df: DataFrame) -> DataFrame:
    """Emit one row per `level` whose block size, 2 ** level, fits in the payment's `slots`."""
    return df.selectExpr("*", "explode(sequence(0, length(bin(slots)) - 1)) AS level")


def _aligned_blocks(slot_ranges: DataFrame) -> DataFrame:
    """Return each range's first and last full block at every level, which together cover it."""
    return (
        _explode_levels(slot_ranges)
        .selectExpr(
            "*",
            "shiftright(first_slot - 1, level) + 1 AS first_block",
            "shiftright(end_slot, level) - 1 AS last_block",
        )
        .where("first_block <= last_block")
        .selectExpr(
            "*", "explode(array_distinct(array(first_block, last_block))) AS block"
        )
    )
