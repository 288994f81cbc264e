"""Helpers for starting and stopping streaming queries.

A job stores its checkpoint under the same root as its outputs. Outputs are keyed by batch ID, so a
new checkpoint requires a new root.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paychron.sources.files import Files
from paychron.sources.logs import checkpoint_path
from paychron.sources.replay import LogReplayer
from paychron.sources.workspace import materialize, scratch_scope

CONTINUOUS_MICRO_BATCH_INTERVAL = "0 seconds"

# Session config for the size in bytes up to which shuffling a batch costs more than processing it.
SMALL_BATCH_CONFIG_KEY = "spark.paychron.smallBatchBytes"
SMALL_BATCH_BYTES = 2 * 2**20


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small single-directory table to one partition, so grouping avoids a shuffle."""
    spark, files = df.sparkSession, df.inputFiles()
    threshold_bytes = int(
        spark.conf.get(SMALL_BATCH_CONFIG_KEY, str(SMALL_BATCH_BYTES))
    )
    size_bytes = (
        Files(spark, files[0]).size(unquote(files[0].rpartition("/")[0]))
        if files
        else 0
    )
    return df.coalesce(1) if size_bytes <= threshold_bytes else df


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its ID.

    Each batch is materialized to a scratch table. This commits the state exactly once and moves the
    batch back to the main session, since the stream's own session disables adaptive execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(coalesce_if_small(materialize(batch_df, spark)), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.trigger(processingTime=trigger_interval).start(
        checkpointLocation=checkpoint_path(root)
    )


def start_parquet_sink(
    stream_df: DataFrame,
    output_path: str,
    root: str,
    trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL,
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table using Spark's built-in file sink."""
    writer = stream_df.writeStream.format("parquet").trigger(
        processingTime=trigger_interval
    )
    return writer.start(output_path, checkpointLocation=checkpoint_path(root))


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query, then process all available data and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


def run_replay(
    replayer: LogReplayer, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Start a job on a replayed log, process it one chunk at a time, and stop the job."""
    with running(replayer.start(start_job)) as query:
        while replayer.append_portion():
            query.processAllAvailable()
