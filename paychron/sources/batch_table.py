"""An idempotent streaming sink that stores each micro-batch exactly once."""

import json
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paychron.schemas import LONG, build_schema
from paychron.sources.files import Files, write_once
from paychron.sources.tables import create_empty_df, read_folder
from paychron.sources.writing import as_json_lines

_METADATA_FILE = "note.json"


class BatchTable:
    """A table with one `batch_id=N` partition per micro-batch. On replay, the first write wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self._files = Files(spark, path)

    def holds(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.selectExpr(*self._schema.names).write
        writer = (
            as_json_lines(writer)
            if self._format == "json"
            else writer.format(self._format)
        )
        self._write_once(writer.save, batch_id)

    def write_note(self, metadata: dict, batch_id: int) -> None:
        """Write batch metadata as one JSON record, which needs no Spark job to write or read."""
        json_line = f"{json.dumps(metadata)}\n".encode()
        self._write_once(
            lambda directory: self._files.create(
                f"{directory}/{_METADATA_FILE}", json_line
            ),
            batch_id,
        )

    def last_note(self, before: int | None = None) -> dict:
        """Return the latest batch's metadata (with ID below `before`, if set), or an empty dict."""
        latest_id = self.last_id(before)
        return (
            {}
            if latest_id is None
            else json.loads(
                self._files.read(f"{self._folder(latest_id)}/{_METADATA_FILE}")
            )
        )

    def last_id(self, before: int | None = None) -> int | None:
        if before is not None and self.holds(before - 1):
            return before - 1
        batch_ids = (
            int(entry.name.partition("=")[2])
            for entry in self._files.children(self._path)
        )
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` partition column."""
        schema = build_schema(self._schema, batch_id=LONG)
        return read_folder(self._spark, self._path, schema, self._format)

    def read_batch(self, batch_id: int) -> DataFrame:
        return read_folder(
            self._spark, self._folder(batch_id), self._schema, self._format
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch (with ID below `before`, if set)."""
        latest_id = self.last_id(before)
        return (
            create_empty_df(self._spark, self._schema)
            if latest_id is None
            else self.read_batch(latest_id)
        )

    def read_stream(self) -> DataFrame:
        self._files.make_folder(self._path)
        reader = self._spark.readStream.schema(self._schema).format(self._format)
        return reader.option("recursiveFileLookup", True).load(self._path)

    def _write_once(self, write_fn: Callable[[str], None], batch_id: int) -> None:
        write_once(self._spark, write_fn, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"


class Journal(BatchTable):
    """State persisted between micro-batches. Old entries are purged to keep file listing cheap.

    Only entries written by this instance are purged, so a restart leaves the last few behind.
    """

    KEPT_ENTRIES = 10

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._written: deque[str] = deque()

    def _write_once(self, write_fn: Callable[[str], None], batch_id: int) -> None:
        if self.holds(batch_id):
            return
        super()._write_once(write_fn, batch_id)
        self._written.append(self._folder(batch_id))
        if len(self._written) > self.KEPT_ENTRIES:
            self._files.remove_own(self._written.popleft())
