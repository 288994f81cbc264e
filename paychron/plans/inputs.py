"""Shared input readers and the default as-of timestamp for time-dependent plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paychron.operators.enrichment import Dimensions
from paychron.operators.validation import valid_events
from paychron.sources.tables import read_table

# Last load time of the stored tables. Pass `now` to a plan to run it as of another time.
LAST_LOAD = datetime(2026, 3, 30, 12, tzinfo=UTC)


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions(
        read_table(spark, data_dir, "exchange_rates"),
        read_table(spark, data_dir, "merchants"),
    )


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "payment_events"))
