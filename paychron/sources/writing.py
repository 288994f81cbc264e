"""Write helpers: monthly partitioning, JSON Lines output, concurrent writes and retries."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from paychron.functions.times import utc_month

logger = logging.getLogger(__name__)

# Spark's default JSON timestamp format drops microseconds.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Bloom filters, sized per row group, let lookups on these columns skip row groups. Parquet omits
# the filter for dictionary-encoded columns, and writers in the same JVM share that setting, so all
# tables written concurrently use the same options.
INDEXED_COLUMNS = ("payment_id", "merchant_id", "payer_id")
INDEXES = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{f"parquet.bloom.filter.enabled#{name}": "true" for name in INDEXED_COLUMNS},
    **{f"parquet.enable.dictionary#{name}": "false" for name in INDEXED_COLUMNS},
}

# Rows consist mostly of hexadecimal IDs, tokens and hashes, which Snappy cannot compress.
DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def build_partitioned_writer(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    in_place: bool = False,
) -> DataFrameWriter:
    """Build a writer partitioned by `partition_cols`, sorted by `order` across a partition's files.

    Range partitioning spreads a high-volume month over many tasks and keeps a low-volume month in
    one file. The source partition ID breaks ties between duplicate rows and is stable when a task
    is recomputed.

    With `in_place`, sampling and shuffling are skipped and rows are only sorted within each file.
    Use it for a batch of events, which spans only a partition or two, or to copy a stored table.
    """
    sort_cols = [*partition_cols, *order]
    if not in_place:
        tagged_df = rows.withColumn("_from", F.spark_partition_id())
        rows = tagged_df.repartitionByRange(*sort_cols, "_from").drop("_from")
    return rows.sortWithinPartitions(*sort_cols).write.partitionBy(*partition_cols)


def build_monthly_writer(
    rows: DataFrame,
    name: str,
    time_col: Column | str,
    order: Sequence[str],
    in_place: bool = False,
) -> DataFrameWriter:
    return build_partitioned_writer(
        rows.withColumn(name, utc_month(time_col)), [name], order, in_place
    )


def as_json_lines(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` for JSON Lines, keeping null fields so every record has every key."""
    return writer.format("json").option("ignoreNullFields", False)


def write_and_read_json(rows: DataFrame, target: str) -> DataFrame:
    """Write `rows` to a new directory as JSON Lines and read them back."""
    as_json_lines(rows.write).option("timestampFormat", INSTANT_FORMAT).save(target)
    return rows.sparkSession.read.json(
        target, rows.schema, timestampFormat=INSTANT_FORMAT
    )


def write_and_read_by_flag(rows: DataFrame, flag_col: str, target: str) -> DataFrame:
    """Write `rows` partitioned by boolean `flag_col` in one pass and read both partitions back."""
    rows.write.partitionBy(flag_col).parquet(target)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(target).select(*rows.columns)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries a failed write with exponential backoff and propagates the last attempt's error."""

    attempts: int = 5
    first_wait_s: float = 0.2
    longest_wait_s: float = 30.0

    def run(self, write_fn: Callable[..., None], *args) -> None:
        for attempt in range(1, self.attempts):
            try:
                return write_fn(*args)
            except Exception as error:
                delay = min(self.first_wait_s * 2 ** (attempt - 1), self.longest_wait_s)
                logger.warning(
                    "write attempt %d failed, next in %.1f s: %s", attempt, delay, error
                )
                time.sleep(delay)
        return write_fn(*args)
