"""Skew-aware window functions that spread hot keys across multiple tasks.

A window sorts all rows of a key in one task, and one stuck payment can make up a third of a table.
`KeyedOrder` samples its input to detect these hot keys. Other keys use a regular window and cost
one shuffle. Each hot key is range-partitioned into slices of similar size. The window is evaluated
per slice, and state from the other slices is carried over through one summary row per slice.

Sampling only determines the slice boundaries, which do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paychron.functions.expressions import count_at_most
from paychron.sources.workspace import materialize

# Session setting for the row count below which a key is not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.paychron.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK = 4
# Caps the sample, boundary list and broadcast summaries. At the cap, slices get larger instead.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices."""

    # Evaluates the window function within one slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates one slice, given each row's sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried into a slice from the slice summaries of the same key.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the slice-local value and the carried value into the final result.
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row. `value` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        merge=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def partition_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum over all rows with the same key."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        merge=lambda local, carried: carried,
    )


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda max_values, window: F.max(max_values).over(
            _preceding_frame(window)
        ),
        merge=F.greatest,
    )


def previous(value: Column | str) -> SlicedWindowFunction:
    """Get the last non-null value before the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        carry=lambda last_values, window: F.last(last_values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=F.coalesce,
    )


def following(value: Column | str) -> SlicedWindowFunction:
    """Get the next row's value, or null for a key's last row. `value` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        merge=F.coalesce,
    )


@dataclass(frozen=True, eq=False)
class KeyedOrder:
    """Rows with a total order within each key. With no keys, the whole input is one hot key."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    heavy: DataFrame | None = None
    slice_no: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        row_count: int | None = None,
    ) -> KeyedOrder:
        """Build a `KeyedOrder`, sampling for hot keys. This triggers Spark jobs.

        If `df` is expensive to compute, pass its source table as `like` to sample that instead.
        `like` needs the key columns and leading order columns. Passing `row_count` saves a job.
        """
        boundaries = _find_slice_boundaries(
            df if like is None else like, keys, order, row_count
        )
        if not keys:
            return cls(
                keys, order, None, df, boundaries.slice_no if boundaries else F.lit(0)
            )
        if boundaries is None:
            return cls(keys, order, df.repartition(*keys))
        # Materialize the hot-key rows once, because every scan reads them twice.
        hot_df = materialize(
            df.where(boundaries.is_heavy).withColumn("_slice", boundaries.slice_no)
        )
        return cls(
            keys,
            order,
            df.where(~boundaries.is_heavy).repartition(*keys),
            hot_df,
            boundaries.slice_no,
        )

    def scan(self, **steps: SlicedWindowFunction) -> KeyedOrder:
        """Add one column per window function in `steps`, named after its keyword."""
        return self._apply(
            lambda df: df.withColumns(self._within(steps, self.keys)),
            lambda df: self._scan_slices(df, steps),
        )

    def scan_by(
        self, subgroup_keys: Sequence[str], **steps: SlicedWindowFunction
    ) -> KeyedOrder:
        """Run `scan` within subgroups of each key. Non-hot keys need no additional shuffle."""

        def scan_hot_keys(df: DataFrame) -> DataFrame:
            return (
                KeyedOrder.of(df.drop("_slice"), subgroup_keys, self.order)
                .scan(**steps)
                .rows()
            )

        window_columns = self._within(steps, subgroup_keys)
        return self._apply(lambda df: df.withColumns(window_columns), scan_hot_keys)

    def apart(self, flag_column: str) -> KeyedOrder:
        """Add `flag_column` to the window partition keys for subsequent scans."""
        return replace(self, keys=[*self.keys, flag_column])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> KeyedOrder:
        """Apply `func`, which must preserve the key and order columns and never mix keys.

        Non-hot keys need no additional shuffle, even if `func` groups or ranks within a key.
        """
        return self._apply(func, func)

    def where(self, condition: Column | str) -> KeyedOrder:
        return self.transform(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        if self.heavy is None:
            return self.ordinary
        hot_df = self.heavy.drop("_slice")
        return hot_df if self.ordinary is None else self.ordinary.unionByName(hot_df)

    def _apply(self, ordinary_func, hot_func) -> KeyedOrder:
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_func(self.ordinary),
            heavy=None if self.heavy is None else hot_func(self.heavy),
        )

    def _within(
        self, steps: dict[str, SlicedWindowFunction], partition_keys: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        return {name: step.within(window) for name, step in steps.items()}

    def _scan_slices(
        self, df: DataFrame, steps: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        if "_slice" not in df.columns:
            df = df.withColumn("_slice", self.slice_no)
        slice_key = [*self.keys, "_slice"]
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(*slice_key).agg(
            *(step.summary(sort_key).alias(name) for name, step in steps.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_columns = [
            step.carry(F.col(name), summary_window).alias(name)
            for name, step in steps.items()
        ]
        # At most one row per boundary plus one per hot key, so MAX_SLICES bounds the broadcast.
        carry_df = summaries.select(
            F.struct(*slice_key).alias("_carried_to"),
            F.struct(*carry_columns).alias("_carried"),
        )
        merged_columns = {
            name: steps[name].merge(local, F.col("_carried")[name])
            for name, local in self._within(steps, slice_key).items()
        }
        joined = df.join(
            F.broadcast(carry_df), F.struct(*slice_key) == F.col("_carried_to")
        )
        return joined.withColumns(merged_columns).drop("_carried_to", "_carried")


@dataclass(frozen=True, eq=False)
class _SliceBoundaries:
    is_heavy: Column
    slice_no: Column


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys in a sample of `df`, or None if there are none."""
    boundaries = _find_slice_boundaries(df, keys, [], row_count)
    return None if boundaries is None else boundaries.is_heavy


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int | None
) -> _SliceBoundaries | None:
    """Split a sorted sample evenly and keep the boundaries that follow a full slice of one key."""
    conf = df.sparkSession.conf
    num_slices = min(
        MAX_SLICES, SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    )
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))) if keys else 1
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = max(min_rows, row_count // num_slices + 1)
    if row_count <= rows_per_slice:
        return None

    # Exclude string columns so the sample points are bounded in size as well as in number.
    dtypes = dict(df.dtypes)
    order_prefix = takewhile(lambda name: dtypes.get(name, "string") != "string", order)
    # Boundaries are serialized as JSON, which would drop the microseconds from timestamps.
    sort_columns = (
        F.unix_micros(c).alias(c) if dtypes[c] == "timestamp" else c
        for c in order_prefix
    )
    key_hash = F.xxhash64(F.lit(0), *keys)
    point = F.struct(key_hash.alias("key_hash"), *sort_columns)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(point.alias("point")).sample(stride / rows_per_slice, seed=1)
    boundaries = sample.agg(
        F.sort_array(F.collect_list("point")).alias("points")
    ).selectExpr(
        f"filter(points, (p, i) -> i % {stride} = 0"
        f" AND get(points, i - {stride}).key_hash = p.key_hash) AS cuts"
    )
    boundary_count, hot_key_hashes, boundaries_json = boundaries.selectExpr(
        "size(cuts)", "array_distinct(cuts.key_hash)", "to_json(cuts)"
    ).first()
    if boundary_count == 0:
        return None
    boundaries_literal = F.from_json(
        F.lit(boundaries_json), boundaries.schema["cuts"].dataType
    )
    return _SliceBoundaries(
        is_heavy=key_hash.isin(hot_key_hashes),
        slice_no=count_at_most(boundaries_literal, boundary_count, point),
    )
