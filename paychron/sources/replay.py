"""Replay an archived table into a streaming job in its original order, for tests and drills."""

import math
import time
from collections import deque
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.schemas import ARRIVAL_ORDER
from paychron.sources.files import FileEntry, Files
from paychron.sources.logs import FileLog

ROWS_PER_FILE = 250_000


def chunk_index(time_col: str, splits: Sequence[datetime]) -> Column:
    """Return each row's chunk index: the number of `splits` at or before `time_col`."""
    return sum(
        ((F.col(time_col) >= F.lit(split)).cast("int") for split in splits), F.lit(0)
    )


class LogReplayer:
    """Splits `rows` into chunks on the first `order` column and appends them to `log` one by one.

    Rows are range-partitioned into files by `order`, so rows with equal sort keys share a file.
    Each micro-batch reads one file per core, which bounds the batch size for any table and gives
    even a small table two batches. With `whole_portions`, each chunk is exactly one micro-batch
    instead, and no sorting is needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        work_dir: str,
        order: Sequence[str] = ARRIVAL_ORDER,
        splits: Sequence[datetime] = (),
        whole_portions: bool = False,
    ):
        self._spark = rows.sparkSession
        self._files = Files(self._spark, work_dir)
        self._waiting = f"{work_dir}/waiting"
        self._last_modified_ms = 0

        num_cores = self._spark.sparkContext.defaultParallelism
        self.log = FileLog(
            f"{work_dir}/log", rows.schema, None if whole_portions else num_cores
        )
        min_files = math.ceil(rows.count() / ROWS_PER_FILE)
        self._useful_partitions = max(num_cores, min_files)
        if not whole_portions:
            rows = rows.repartitionByRange(max(2 * num_cores, min_files), *order)
        chunks_df = rows.withColumn("portion", chunk_index(order[0], splits))
        chunks_df.write.option("maxRecordsPerFile", 0).partitionBy("portion").parquet(
            self._waiting
        )
        self._portions = deque(
            self._files_of(chunk_id) for chunk_id in range(len(splits) + 1)
        )
        self._files.make_folder(self.log.folder)

    def start(
        self, job: Callable[[DataFrame], StreamingQuery], job_root: str | None = None
    ) -> StreamingQuery:
        """Start `job` on the log, skipping files marked as consumed under `job_root`, if given.

        A streaming query commits every state partition in every micro-batch and never coalesces
        them, so the job runs in its own session with shuffle partitions capped at the number the
        replay can use.
        """
        conf = self._spark.conf.getAll
        session = self._spark.newSession()
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        conf["spark.sql.shuffle.partitions"] = str(
            min(num_partitions, self._useful_partitions)
        )
        for key, value in conf.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        if job_root is None:
            return job(self.log.read_from_start(session))
        return job(self.log.read(session, job_root, "earliest"))

    def append_portion(self) -> bool:
        """Atomically append the next chunk to the log. Return False if there was none to append."""
        if not self._portions:
            return False
        if chunk_files := self._portions.popleft():
            for file in chunk_files:
                self._last_modified_ms = max(
                    self._last_modified_ms + 1, time.time_ns() // 10**6
                )
                self._files.set_modified(file.path, self._last_modified_ms)
            chunk_dir = chunk_files[0].path.rpartition("/")[0]
            self._files.rename(chunk_dir, f"{self.log.folder}/{uuid4().hex}")
        return True

    def _files_of(self, chunk_id: int) -> list[FileEntry]:
        """List a chunk's files, sorted by write task index (the N in part-N)."""
        files = self._files.children(f"{self._waiting}/portion={chunk_id}")
        return sorted(files, key=lambda file: int(file.name.split("-")[1]))
