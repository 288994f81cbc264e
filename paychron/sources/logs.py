"""Message log sources: a Kafka topic or an append-only directory of Parquet files.

Both expose each record's position and arrival time, plus `appended_at`, the wall-clock time at
which the record became available to readers.

A job resumes from its checkpoint if it has one. Otherwise it skips exactly the consumed positions
saved under its root: file paths for a directory, or offsets for a topic. The start position
applies only when neither exists.
"""

import json
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paychron.schemas import LONG, MESSAGES, STRING, build_schema
from paychron.sources.files import Files, write_once
from paychron.sources.tables import read_folder
from paychron.vocabulary import RAW_TOPIC

START_POSITIONS = ("latest", "earliest")

_POSITIONS = build_schema(log_partition=LONG, log_offset=LONG, log_file=STRING)


def checkpoint_path(job_root: str) -> str:
    return f"{job_root}/checkpoint"


def has_checkpoint(spark: SparkSession, job_root: str) -> bool:
    return Files(spark, job_root).exists(checkpoint_path(job_root))


@dataclass(frozen=True)
class FileLog:
    """File-based log that reads each file once, taking pending files in modification time order."""

    folder: str
    schema: StructType = field(default_factory=lambda: MESSAGES)
    files_per_batch: int | None = 1000

    def read(
        self, spark: SparkSession, job_root: str, start: str = "latest"
    ) -> DataFrame:
        """Stream the records that the job at `job_root` has not consumed yet."""
        _validate_start_position(start)
        if start == "latest" and not has_checkpoint(spark, job_root):
            files_df = spark.read.format("binaryFile").load(
                self.folder, recursiveFileLookup=True
            )
            self.note_as_read(files_df.select(_log_file()), job_root)
        records = self.read_from_start(spark)
        if not Files(spark, job_root).exists(_consumed_positions_path(job_root)):
            return records
        return records.join(
            _read_consumed_positions(spark, job_root), "log_file", "left_anti"
        )

    def note_as_read(self, records: DataFrame, job_root: str) -> None:
        """Mark the files of `records` as consumed so the job skips them. Needed after a rebuild."""
        _save_consumed_positions(records.select("log_file").distinct(), job_root)

    def read_from_start(self, spark: SparkSession) -> DataFrame:
        # By default, Spark ignores files more than a week older than the latest one it has seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._load(reader)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read the entire log as a batch DataFrame."""
        return self._load(spark.read.schema(self.schema))

    def _load(self, reader) -> DataFrame:
        records = reader.parquet(self.folder, recursiveFileLookup=True)
        appended_at = F.col("_metadata.file_modification_time").alias("appended_at")
        return records.select("*", appended_at, _log_file())


@dataclass(frozen=True)
class KafkaLog:
    """Log backed by a Kafka topic. Requires the Spark Kafka connector on the classpath."""

    servers: str
    topic: str = RAW_TOPIC
    records_per_batch: int = 10_000_000

    def read(
        self, spark: SparkSession, job_root: str, start: str = "latest"
    ) -> DataFrame:
        """Stream the records that the job at `job_root` has not consumed yet."""
        reader = spark.readStream.option("maxOffsetsPerTrigger", self.records_per_batch)
        return self._load(
            reader, get_starting_offsets(spark, job_root, self.topic, start)
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic up to the current time, so re-evaluation returns the same rows."""
        return self._load(
            spark.read.option("endingTimestamp", time.time_ns() // 10**6), "earliest"
        )

    def note_as_read(self, records: DataFrame, job_root: str) -> None:
        """Save offsets so the first run starts right after `records`. Needed after a rebuild."""
        max_offsets = records.groupBy("log_partition").agg(
            F.max("log_offset").alias("log_offset")
        )
        _save_consumed_positions(max_offsets, job_root)

    def publish(self, df: DataFrame, key: str) -> None:
        """Publish each row as a JSON record with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        to_kafka(df, key).write.format("kafka").options(**options).save()

    def _load(self, reader, offsets: str) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic}
        return from_kafka(
            reader.format("kafka").load(startingOffsets=offsets, **options)
        )


def get_starting_offsets(
    spark: SparkSession, job_root: str, topic: str, start: str
) -> str:
    """Build the Kafka `startingOffsets` option. The saved offsets hold one row per partition."""
    _validate_start_position(start)
    positions = _read_consumed_positions(spark, job_root).collect()
    offsets = {row.log_partition: row.log_offset + 1 for row in positions}
    return json.dumps({topic: offsets}) if offsets else start


def from_kafka(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "bigint(partition) AS log_partition",
        "offset AS log_offset",
        "timestamp AS arrived_at",
        "string(key) AS message_key",
        "string(value) AS payload",
        "timestamp AS appended_at",
    )


def to_kafka(df: DataFrame, key: str) -> DataFrame:
    value = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def _log_file() -> Column:
    """Return the source file path without its URI scheme, which differs in batch and streaming."""
    return F.regexp_replace("_metadata.file_path", "^[^/]*/+", "").alias("log_file")


def _consumed_positions_path(job_root: str) -> str:
    return f"{job_root}/already_read"


def _save_consumed_positions(positions: DataFrame, job_root: str) -> None:
    write_once(
        positions.sparkSession,
        positions.write.parquet,
        _consumed_positions_path(job_root),
    )


def _read_consumed_positions(spark: SparkSession, job_root: str) -> DataFrame:
    return read_folder(spark, _consumed_positions_path(job_root), _POSITIONS)


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
