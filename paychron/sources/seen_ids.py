"""Storage for the event IDs a job has accepted, whether or not they produced a version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from paychron.functions.times import utc_date
from paychron.schemas import ACCEPTED_IDS, EVENT_KEY, build_schema
from paychron.sources.tables import read_folder
from paychron.sources.writing import DENSE, INDEXES, build_partitioned_writer


class SeenIdStore:
    """Parquet table of accepted IDs, partitioned by UTC arrival date. Writes are at-least-once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(self, events: DataFrame, in_place: bool = False) -> None:
        ids_df = events.select(
            *ACCEPTED_IDS.names, utc_date("arrived_at").alias("arrival_date")
        )
        if not in_place:
            ids_df = ids_df.hint("rebalance", "arrival_date")
        writer = build_partitioned_writer(
            ids_df, ["arrival_date"], EVENT_KEY, in_place=True
        )
        writer.options(**INDEXES, **DENSE).parquet(self._path, mode="append")

    def read(self) -> DataFrame:
        return self._dated().drop("arrival_date")

    def between(self, start_time: datetime, end_time: datetime) -> DataFrame:
        """Return the IDs that arrived in an inclusive time range, pruning other date partitions."""
        start, end = F.lit(start_time), F.lit(end_time)
        ids_df = self._dated().where(
            F.col("arrival_date").between(utc_date(start), utc_date(end))
        )
        return ids_df.where(F.col("arrived_at").between(start, end)).drop(
            "arrival_date"
        )

    def _dated(self) -> DataFrame:
        return read_folder(
            self._spark, self._path, build_schema(ACCEPTED_IDS, arrival_date=DateType())
        )
