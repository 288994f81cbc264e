"""Use Spark's state store as a lookup table for logic that runs in `foreachBatch`.

A per-key stateful function would process each payment in Python, in a single task. These jobs run
the batch operators on each micro-batch instead, which stay in the JVM and split hot keys. The only
state those operators need is one value per key in the batch, which `recall` provides:

1. The job writes state updates to a journal, which is also one of its streaming sources.
2. A streaming aggregation keeps the max journal entry per key in checkpointed state.
3. The keys of new records pass through the same aggregation with a null entry. In update mode this
   makes Spark emit their state, so each batch includes exactly the state it needs.

Spark plans a batch only after the previous one has finished, so journal entries are always visible
in time. The cost per batch scales with the batch size rather than the history size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paychron.operators.rows import union_all


def recall(
    requests_df: DataFrame,
    entries_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Look up the max entry seen so far for each requested key, ordered by `order_cols`."""
    updates_df = entries_df.select(*key_cols, F.struct(*order_cols).alias("entry"))
    combined_df = union_all(
        [add_batch_timestamp(requests_df.select(*key_cols)), updates_df]
    )
    return answers(combined_df.groupBy(*key_cols)).select(*key_cols, "entry.*")


def shared(stream_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition an expensive stream so it is read and computed once for all parts of a bundle.

    Spark reuses a shuffle exchange that is identical for all consumers. Observing the whole row
    prevents their different filters and projections from being pushed down below the exchange.
    """
    repartitioned_df = stream_df.selectExpr("struct(*) AS row").repartition(
        *(f"row.{name}" for name in partition_cols)
    )
    return repartitioned_df.observe("shared", F.count("row").alias("rows")).select(
        "row.*"
    )


def bundle_frames(**parts: DataFrame) -> DataFrame:
    """Union DataFrames, one struct column each, so they share a micro-batch or an atomic write."""
    return union_all(
        df.selectExpr(f"struct(*) AS {name}") for name, df in parts.items()
    )


def bundle_with_schema(schema: StructType, **parts: DataFrame) -> DataFrame:
    """Bundle DataFrames, projecting each to the columns that `schema` defines for it."""
    return bundle_frames(
        **{field.name: parts[field.name].to(field.dataType) for field in schema}
    )


def part(bundled_df: DataFrame, name: str) -> DataFrame:
    return bundled_df.where(f"{name} IS NOT NULL").select(f"{name}.*")


def add_batch_timestamp(requests_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `asked_at`. A replayed batch gets the same value."""
    return requests_df.withColumn("asked_at", F.current_timestamp())


def answers(grouped: GroupedData) -> DataFrame:
    """Return the state of the keys this batch looks up, excluding keys it only updates."""
    state_df = grouped.agg(
        F.max("entry").alias("entry"), F.max("asked_at").alias("asked_at")
    )
    return state_df.where("entry IS NOT NULL AND asked_at >= current_timestamp()")
