"""DataFrame helpers that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.times import from_epoch_micros
from paychron.operators.ordered import build_hot_key_predicate

# Maximum number of salt values that a hot key's rows are spread across.
MAX_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without Catalyst inlining them into every filter that uses them."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(values)))


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> dict:
    """Collect aggregates into a dict, with timestamps in UTC regardless of the local time zone."""
    summary = rows.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    ts_columns = [name for name, dtype in summary.dtypes if dtype == "timestamp"]
    values = (
        summary.withColumns({name: F.unix_micros(name) for name in ts_columns})
        .first()
        .asDict()
    )
    return values | {name: from_epoch_micros(values[name]) for name in ts_columns}


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str]
) -> DataFrame:
    """Return the maximum row per key, comparing the `ranking` columns in order, with nulls lowest.

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    """
    max_rows = rows.groupBy(*keys).agg(F.max(F.struct(*ranking)).alias("_best"))
    return max_rows.select(*keys, "_best.*")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Spark applies the limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    is_heavy: Column | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` that has one row per key.

    Spark broadcasts the table if it is small enough. Otherwise, hot keys matching `is_heavy` are
    salted with the row's input partition ID, which is stable when a task is recomputed.

    Adaptive query execution splits any other skewed partition, but only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A null-safe join
    ensures both, because Spark partitions it by expressions that no aggregate or window shares. As
    a result, null join keys match each other.
    """
    if is_heavy is not None:
        num_salts = F.when(is_heavy, MAX_SALTS).otherwise(1)
        salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(" AND ".join(f"{key} <=> {aliases[key]}" for key in keys))
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def salted_semi_join(
    stored: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Like `semi_join`, but salt the hot keys of `stored`, which should be cheap to sample."""
    return lookup(
        stored,
        other.select(*keys).distinct(),
        keys,
        how,
        build_hot_key_predicate(stored, keys),
    )


def salted_anti_join(
    stored: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted_semi_join(stored, other, keys, "left_anti")
