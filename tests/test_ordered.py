import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from paychron.operators import ordered, quantiles
from paychron.operators.ordered import KeyedOrder
from paychron.schemas import DOUBLE, LONG, STRING, build_schema
from tests.support import create_df, collect_tuples


def compute_steps_sequentially(rows):
    """Yield each row's ID and expected step values, given the sorted rows of a single key."""
    for index, row in enumerate(rows):
        preceding_values = [r["value"] for r in rows[:index] if r["value"] is not None]
        yield (
            row["id"],
            index + 1,
            sum(r["id"] for r in rows[: index + 1]),
            sum(r["id"] for r in rows),
            max(preceding_values, default=None),
            preceding_values[-1] if preceding_values else None,
            rows[index + 1]["id"] if index + 1 < len(rows) else None,
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_steps_match_sequential_computation_per_key(spark, either_path, keys):
    rng = random.Random(5)
    rows = [
        {
            "id": i,
            "key": rng.choice(["heavy", None, f"light-{rng.randrange(50)}"]),
            "time": rng.choice([None, 7, rng.randrange(1, 100)]),
            "value": rng.randrange(1000) if rng.random() < 0.05 else None,
        }
        for i in range(600)
    ]
    steps = {
        "position": ordered.position(),
        "so_far": ordered.running_sum("id"),
        "in_all": ordered.partition_sum("id"),
        "greatest": ordered.preceding_max("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("id"),
    }
    df = create_df(
        spark, build_schema(id=LONG, key=STRING, time=LONG, value=LONG), rows
    )
    result_df = KeyedOrder.of(df, keys, ["time", "id"]).scan(**steps).rows()

    def get_partition_key(row):
        return [str(row[name]) for name in keys]

    rows.sort(key=lambda row: (get_partition_key(row), row["time"] or 0, row["id"]))
    expected = [
        value
        for _, group in groupby(rows, get_partition_key)
        for value in compute_steps_sequentially(list(group))
    ]
    assert collect_tuples(result_df, "id", *steps) == sorted(expected)


def test_hot_key_is_split_evenly_despite_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id div 4) AS key")
    df = df.withColumn("time", F.timestamp_micros(F.lit(1_000_500)))
    keyed_order = KeyedOrder.of(df, ["key"], ["time", "id"])
    slice_sizes = [
        size
        for (size,) in collect_tuples(
            keyed_order.heavy.groupBy("key", "_slice").count(), "count"
        )
    ]
    assert sum(slice_sizes) == 100_000
    assert max(slice_sizes) < 2.5 * ordered.MIN_SLICE_ROWS
    assert (
        keyed_order.ordinary.groupBy("key").count().agg(F.max("count")).first()[0] <= 4
    )


def test_balanced_input_skips_skew_handling(spark):
    df = spark.range(100_000).selectExpr("id", "id div 3 AS key")
    assert KeyedOrder.of(df, ["key"], ["id"]).heavy is None


def test_quantiles_are_exact(spark, either_path):
    rng = random.Random(9)
    groups = {
        size: sorted(rng.choice([1.5, rng.random() * 100]) for _ in range(size))
        for size in [1, 2, 3, 100, 101, 300]
    }
    rows = [
        {"size": n, "value": value}
        for n, group in groups.items()
        for value in [*group, None]
    ]
    ranks = quantiles.rank_within_groups(
        create_df(spark, build_schema(size=LONG, value=DOUBLE), rows), ["size"], "value"
    )
    results = ranks.agg(
        quantiles.size(),
        quantiles.median(),
        quantiles.nearest_rank(99),
        quantiles.interpolated_percentile(99),
    ).collect()
    assert len(results) == len(groups)
    for size, count, median, nearest, interpolated in results:
        group, (lower_index, upper_weight) = groups[size], divmod(99 * (size - 1), 100)
        upper_index = min(lower_index + 1, size - 1)
        assert count == size
        assert median == (group[(size - 1) // 2] + group[size // 2]) / 2
        assert nearest == group[-(-99 * size // 100) - 1]
        weighted_sum = (
            group[lower_index] * (100 - upper_weight)
            + group[upper_index] * upper_weight
        )
        assert interpolated == pytest.approx(weighted_sum / 100)
