"""Exact quantiles that, unlike Spark's `percentile`, never collect a group's values in one task.

`rank_within_groups` counts each distinct value per group and computes its cumulative rank. The
other functions are aggregate expressions over its result:

    rank_within_groups(df, ["site"], "seconds").agg(size(), median(), nearest_rank(99))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paychron.operators.ordered import KeyedOrder, partition_sum, running_sum


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], value_column: str, like: DataFrame | None = None
) -> GroupedData:
    """Rank the non-null values of each group. For `like`, see `KeyedOrder.of`."""

    def select_values(source_df: DataFrame) -> DataFrame:
        return source_df.select(*keys, F.col(value_column).alias("_value")).where(
            "_value IS NOT NULL"
        )

    counts = select_values(df).groupBy(*keys, "_value").count()
    ordered = KeyedOrder.of(
        counts, keys, ["_value"], select_values(df if like is None else like)
    )
    ranks = ordered.scan(_rank=running_sum("count"), _size=partition_sum("count"))
    return ranks.rows().groupBy(*keys)


def size() -> Column:
    return F.max("_size")


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return (_value_at_rank("(_size + 1) div 2") + _value_at_rank("_size div 2 + 1")) / 2


def nearest_rank(percent: int) -> Column:
    """Return the smallest value with at least `percent`% of the values at or below it."""
    return _value_at_rank(f"({percent} * _size + 99) div 100")


def interpolated_percentile(percent: int) -> Column:
    """Return the percentile, linearly interpolated between the two closest ranks."""
    scaled_index = f"{percent} * (_size - 1)"
    lower = _value_at_rank(f"{scaled_index} div 100 + 1")
    upper = _value_at_rank(f"({scaled_index} + 99) div 100 + 1")
    return lower + (upper - lower) * F.expr(f"max({scaled_index} % 100) / 100")


def _value_at_rank(rank_sql: str) -> Column:
    return F.expr(f"min(_value) FILTER (WHERE _rank >= {rank_sql})")
