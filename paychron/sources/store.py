"""Payment history tables, stored as plain append-only directories under a single root.

    history/event_month=yyyy-MM/        Parquet; all opening and closing rows
    archive/event_month=yyyy-MM/        Parquet; history rows past their retention period
    current/                            Parquet; all opening rows
    seen_ids/arrival_date=yyyy-MM-dd/   Parquet; event IDs accepted by any job
    dead_letters/failed_month=yyyy-MM/  JSON Lines
    feed/batch_id=N/                    JSON Lines; published changes, N < 0 for batch jobs
    late/batch_id=N/                    Parquet; valid late events diverted by a streaming job
    counters/batch_id=N/                streaming counters, written last as the batch commit marker
    handovers/, retired/                metadata passed from one job to the next

Writes are at-least-once. Readers deduplicate, so a write is always safe to retry.

Deletes are copy-on-write: the retained rows of the affected files are appended, then those files
are retired (tombstoned). Readers in this module never open a retired file again, and the store's
owner may delete it.
"""

import time
from collections.abc import Callable, Sequence
from copy import copy
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paychron.functions.times import from_millis
from paychron.operators.change_feed import to_feed_records
from paychron.operators.resolving import (
    to_current_rows,
    current_state,
    resolve_history,
    with_amount_text,
)
from paychron.schemas import (
    COUNTERS,
    CURRENT,
    DEAD_LETTERS,
    EVENTS,
    FEED_RECORD,
    HISTORY,
    LONG,
    PUBLISHED_CHANGES,
    HISTORY_WITH_AMOUNT_TEXT,
    STRING,
    VERSION_KEY,
    build_schema,
    drop_fields,
)
from paychron.sources.batch_table import BatchTable
from paychron.sources.files import Files, write_once
from paychron.sources.seen_ids import SeenIdStore
from paychron.sources.tables import create_empty_df, read_folder
from paychron.sources.workspace import new_scratch_path
from paychron.sources.writing import DENSE, INDEXES, build_monthly_writer, as_json_lines

DEAD_LETTER_KEY = ["original_topic", "original_partition", "original_offset"]

_MONTHLY_HISTORY = build_schema(
    HISTORY_WITH_AMOUNT_TEXT, batch_id=LONG, event_month=STRING
)
_TABLES = {
    "history": (_MONTHLY_HISTORY, "parquet"),
    "archive": (_MONTHLY_HISTORY, "parquet"),
    "current": (build_schema(CURRENT, batch_id=LONG), "parquet"),
    "dead_letters": (build_schema(DEAD_LETTERS, failed_month=STRING), "json"),
}


class PaymentStore:
    """Reads and appends to the tables under `root`. Supports only one writer job at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seen_ids = SeenIdStore(spark, self.path("seen_ids"))
        self.feed = BatchTable(spark, self.path("feed"), FEED_RECORD, "json")
        self.late = BatchTable(
            spark, self.path("late"), drop_fields(EVENTS, "metadata")
        )
        self.counters = BatchTable(spark, self.path("counters"), COUNTERS, "json")
        self._handovers = BatchTable(
            spark, self.path("handovers"), build_schema(), "json"
        )
        self._files = Files(spark, root)
        self._last_batch: int | None = None
        self._is_working_copy = False
        self._writes_in_place = False
        self._compression = DENSE

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "PaymentStore":
        """Create an empty store. Raise if `root` is not empty rather than overwriting it."""
        if Files(spark, root).children(root):
            raise FileExistsError(f"{root} is not empty")
        return cls(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "PaymentStore":
        """Open an existing store or raise, so a mistyped root isn't read as valid empty history."""
        store = cls(spark, root)
        if not store.has("history"):
            raise FileNotFoundError(f"{root} holds no history")
        return store

    @classmethod
    def working_copy(cls, spark: SparkSession, prefix: str) -> "PaymentStore":
        """Create an empty scratch store. This run owns its directory, so deletes retired files."""
        store = cls(spark, new_scratch_path(spark, prefix))
        store._is_working_copy = True
        return store

    def committed(self) -> "PaymentStore":
        """Return a view that excludes uncommitted batches, for reads while a stream is running."""
        view = copy(self)
        last_batch_id = self.counters.last_id()
        view._last_batch = -1 if last_batch_id is None else last_batch_id
        return view

    def in_place(self) -> "PaymentStore":
        """Return a view that appends history without a shuffle, for well-partitioned input."""
        view = copy(self)
        view._writes_in_place = True
        return view

    def lightly_compressed(self) -> "PaymentStore":
        """Return a view that writes with the session's codec, for latency-sensitive streams."""
        view = copy(self)
        view._compression = {}
        return view

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def history_log(self) -> DataFrame:
        """Return the raw, unresolved history rows. Filtering on `event_month` prunes partitions."""
        return self._rows("history").drop("file")

    def history(
        self, columns: Sequence[str] = HISTORY.names, few_rewrites: bool = False
    ) -> DataFrame:
        return resolve_history(self.history_log(), columns, few_rewrites)

    def archive_log(self) -> DataFrame:
        return self._rows("archive").drop("file")

    def whole_log(self) -> DataFrame:
        """Union history and archive. Jobs use this so retention does not affect their results."""
        history_df = self.history_log()
        return (
            history_df.union(self.archive_log()) if self.has("archive") else history_df
        )

    def current_log(self) -> DataFrame:
        return self._rows("current").drop("file")

    def current(self) -> DataFrame:
        return current_state(self.current_log())

    def dead_letters(self, since: datetime | None = None) -> DataFrame:
        """Return all dead letters, or failures at or after `since`, pruning older partitions."""
        df = self._rows("dead_letters")
        if since is not None:
            df = df.where(F.col("failed_month") >= f"{since.astimezone(UTC):%Y-%m}")
            df = df.where(F.col("failed_at_ts") >= F.unix_millis(F.lit(since)))
        return df.select(*DEAD_LETTERS.names)

    def published(self) -> DataFrame:
        """Return the change feed records, with the file modification time as `published_at`."""
        if self.feed.last_id() is None:
            return create_empty_df(self.spark, PUBLISHED_CHANGES)
        return _with_publication_time(self._committed_rows(self.feed.read()))

    def published_stream(self) -> DataFrame:
        return _with_publication_time(self.feed.read_stream())

    def tables(self) -> dict[str, DataFrame]:
        """Return the store's tables, keyed by the table names that plans use."""
        return {
            "payment_history": self.history_log(),
            "payment_current": self.current_log(),
            "dead_letters": self.dead_letters(),
            "published_changes": self.published(),
        }

    def append_history(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._append_by_month("history", df, batch_id)

    def append_archive(self, df: DataFrame) -> None:
        self._append_by_month("archive", df, None)

    def append_current(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append to `current`, unpartitioned as a payment's rows are resolved across all months."""
        out_df = df.selectExpr(*CURRENT.names).withColumn(
            "batch_id", F.lit(batch_id).cast(LONG)
        )
        writer = out_df.sortWithinPartitions(*VERSION_KEY).write.options(
            **self._options(batch_id)
        )
        writer.parquet(self.path("current"), mode="append")

    def append_changes(self, changes: DataFrame) -> None:
        self.append_history(changes)
        self.append_current(to_current_rows(changes))

    def append_dead_letters(self, df: DataFrame, in_place: bool = False) -> None:
        failed_at = from_millis("failed_at_ts")
        out_df = df.selectExpr(*DEAD_LETTERS.names)
        writer = build_monthly_writer(
            out_df, "failed_month", failed_at, DEAD_LETTER_KEY, in_place
        )
        as_json_lines(writer).save(self.path("dead_letters"), mode="append")

    def publish(self, changes: DataFrame) -> None:
        """Publish a batch job's opening and closing rows to the change feed."""
        self.feed.write(to_feed_records(changes), batch_id=-time.time_ns())

    def hand_over(self, **metadata) -> None:
        """Save handover metadata for the next writer job, superseding the previous entry."""
        last_id = self._handovers.last_id()
        self._handovers.write_note(metadata, 0 if last_id is None else last_id + 1)

    def handed_over(self) -> dict:
        return self._handovers.last_note()

    def files_with(
        self, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return root-relative paths of the table's files with rows selected by `filter_fn`."""
        return [
            r.file
            for r in filter_fn(self._rows(table)).select("file").distinct().collect()
        ]

    def rows_in(self, table: str, files: Sequence[str]) -> DataFrame:
        return self._rows(table).where(_is_in_files(files)).drop("file")

    def retire(self, files: Sequence[str]) -> None:
        """Atomically mark files as removed from their tables."""

        def write_manifest(directory: str) -> None:
            self._files.create(
                f"{directory}/files.txt", "".join(f"{f}\n" for f in files).encode()
            )

        if files:
            write_once(self.spark, write_manifest, self.path(f"retired/{uuid4().hex}"))
        if self._is_working_copy:
            self._remove_listed(self.root, {self.path(unquote(file)) for file in files})

    def retired_files(self) -> list[str]:
        paths = (
            f"{entry.path}/files.txt"
            for entry in self._files.children(self.path("retired"))
        )
        return [
            file
            for path in paths
            for file in self._files.read(path).decode().splitlines()
        ]

    def take_side_tables(self, previous_store: "PaymentStore") -> None:
        """Copy the seen IDs, dead letters and archive from the store that this one replaces."""
        self.seen_ids.append(previous_store.seen_ids.read().distinct())
        self.append_dead_letters(previous_store.dead_letters().distinct())
        if previous_store.has("archive"):
            self.append_archive(previous_store.archive_log())

    def _remove_listed(self, directory: str, paths: set[str]) -> None:
        """Delete `paths` by walking `directory`, so nothing outside it can be deleted."""
        for entry in self._files.children(directory):
            if not entry.is_folder and entry.path in paths:
                self._files.remove_own(entry.path)
            elif entry.is_folder and any(
                path.startswith(f"{entry.path}/") for path in paths
            ):
                self._remove_listed(entry.path, paths)

    def _append_by_month(self, table: str, df: DataFrame, batch_id: int | None) -> None:
        out_df = with_amount_text(df).selectExpr(*HISTORY_WITH_AMOUNT_TEXT.names)
        out_df = out_df.withColumn("batch_id", F.lit(batch_id).cast(LONG))
        in_place = self._writes_in_place or batch_id is not None
        writer = build_monthly_writer(
            out_df, "event_month", "event_ts", VERSION_KEY, in_place
        )
        writer.options(**self._options(batch_id)).parquet(
            self.path(table), mode="append"
        )

    def _options(self, batch_id: int | None) -> dict[str, str]:
        """Return writer options. Streaming writes (with a batch ID) always use the session codec."""
        return INDEXES | (self._compression if batch_id is None else {})

    def _rows(self, table: str) -> DataFrame:
        """Read a table with each row's source `file`. Filtering on that column prunes files."""
        schema, file_format = _TABLES[table]
        if not self.has(table):
            return create_empty_df(self.spark, build_schema(schema, file=STRING)).drop(
                "batch_id"
            )
        rel_path = F.substring_index(
            "_metadata.file_path", "/", -2 if table == "current" else -3
        )
        df = read_folder(self.spark, self.path(table), schema, file_format)
        df = df.select(*schema.names, rel_path.alias("file"))
        if retired := [
            path for path in self.retired_files() if path.startswith(f"{table}/")
        ]:
            df = df.where(~_is_in_files(retired))
        return self._committed_rows(df).drop("batch_id")

    def _committed_rows(self, df: DataFrame) -> DataFrame:
        if self._last_batch is None or "batch_id" not in df.columns:
            return df
        return df.where(f"batch_id IS NULL OR batch_id <= {self._last_batch}")


def _is_in_files(files: Sequence[str]) -> Column:
    # A SQL expression sends a long list to the JVM in one call instead of one call per item.
    return F.expr(f"file IN ({', '.join(map(repr, files))})") if files else F.lit(False)


def _with_publication_time(records: DataFrame) -> DataFrame:
    written_at = F.col("_metadata.file_modification_time")
    return records.select(*FEED_RECORD.names, written_at.alias("published_at"))
