"""Input tables, each a Parquet file or directory named NAME.parquet in a single data directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paychron import schemas
from paychron.sources.files import Files

SCHEMAS = {
    "payment_events": schemas.EVENTS,
    "payment_messages": schemas.MESSAGES,
    "week_messages": schemas.MESSAGES,
    "cdc_envelopes": schemas.CDC_ENVELOPES,
    "payment_history": schemas.HISTORY,
    "payment_current": schemas.CURRENT,
    "published_changes": schemas.PUBLISHED_CHANGES,
    "dead_letters": schemas.DEAD_LETTERS,
    "audit_requests": schemas.AUDIT_REQUESTS,
    "merchants": schemas.MERCHANTS,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "metric_samples": schemas.METRIC_SAMPLES,
    "load_sends": schemas.LOAD_SENDS,
    "stage_spans": schemas.STAGE_SPANS,
}


@dataclass(frozen=True)
class Overlay:
    """Data directory substitute that serves a store's `tables` and falls back to `folder`."""

    tables: Mapping[str, DataFrame]
    folder: str | None = None


def table_path(data_dir: str | Overlay, name: str) -> str:
    if isinstance(data_dir, Overlay):
        if data_dir.folder is None or name in data_dir.tables:
            raise FileNotFoundError(
                f"this plan needs the table {name} in a data folder"
            )
        data_dir = data_dir.folder
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | Overlay, name: str) -> DataFrame:
    if isinstance(data_dir, Overlay) and name in data_dir.tables:
        return data_dir.tables[name].select(*SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output table, returning an empty DataFrame if it does not exist yet."""
    if not Files(spark, path).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).format(file_format).load(path)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `length` and `modificationTime` of each data file without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("length", "modificationTime")
