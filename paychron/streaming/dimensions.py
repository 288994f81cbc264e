"""Rate and merchant dimension snapshots for long-running jobs, refreshed when stale."""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from paychron.functions.times import MINUTE
from paychron.operators.enrichment import Dimensions, get_latest_merchants
from paychron.operators.rates import get_latest_quotes
from paychron.sources.files import Files
from paychron.sources.workspace import new_scratch_path
from paychron.sources.writing import run_concurrently

REFRESH_INTERVAL = 30 * MINUTE

# A merchant dimension larger than this is filtered to each batch's merchants before the join.
SMALL_DIMENSION_BYTES = 8 * 2**20


class DimensionSnapshot:
    """Snapshot of the latest row per currency and merchant, isolated from source table changes."""

    def __init__(
        self,
        loader: Callable[[], Dimensions],
        refresh_every: timedelta = REFRESH_INTERVAL,
    ):
        self._load = loader
        self._refresh_every_s = refresh_every.total_seconds()
        self._copy: Dimensions | None = None
        self._folder: str | None = None
        self._is_small = False
        self._stale_at = float("-inf")

    def for_batch(self, events: DataFrame) -> Dimensions:
        if time.monotonic() >= self._stale_at:
            self._refresh()
        return self._copy if self._is_small else self._copy.narrowed_to(events)

    def _refresh(self) -> None:
        stale_at = time.monotonic() + self._refresh_every_s
        rates, merchants = self._load()
        spark = rates.sparkSession
        snapshot_dir = new_scratch_path(spark, "dimensions")

        def create_snapshot(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{snapshot_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{snapshot_dir}/{name}")

        snapshots = run_concurrently(
            spark,
            lambda: create_snapshot(get_latest_quotes(rates), "rates"),
            lambda: create_snapshot(
                get_latest_merchants(merchants).drop("valid_from"), "merchants"
            ),
        )
        fs = Files(spark, snapshot_dir)
        fs.remove_own(snapshot_dir, at_exit=True)
        if self._folder is not None:
            fs.remove_own(self._folder)
        self._copy, self._folder, self._stale_at = (
            Dimensions(*snapshots),
            snapshot_dir,
            stale_at,
        )
        self._is_small = fs.size(f"{snapshot_dir}/merchants") <= SMALL_DIMENSION_BYTES
