"""Test data builders and comparison helpers. All payments, parties and merchants are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from paychron import schemas
from paychron.operators.enrichment import Dimensions, enrich
from paychron.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2026, 3, 7, 12, tzinfo=UTC)
HOUR_S = 3600


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_millis(seconds: float) -> int:
    return (at(seconds) - EPOCH) // timedelta(milliseconds=1)


def create_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def collect_tuples(df, *columns, by=None):
    """Collect `columns` as tuples, ordered by `by` (default: the selected columns)."""
    sorted_df = df.orderBy(*(by or columns)).selectExpr(*columns)
    return list(zip(*(column.to_pylist() for column in sorted_df.toArrow().columns)))


def values(df, column, by=("log_offset",)):
    return [value for (value,) in collect_tuples(df, column, by=by)]


def event(event_id="e1", arrived=0, happened=None, **fields):
    """Build a valid event. Times are seconds after START; event time defaults to arrival time."""
    return {
        "arrived_at": at(arrived),
        "event_id": event_id,
        "payment_id": "PAY-1",
        "source_system": "ACQUIRING",
        "event_type": "CREATED",
        "event_ts": to_epoch_millis(arrived if happened is None else happened),
        "ingestion_ts": to_epoch_millis(arrived),
        "amount": "1500.0",
        "currency": "RUB",
        "status": "NEW",
    } | fields


def with_offsets(records, first_offset=0):
    """Assign partition 0 and consecutive offsets, preserving any values already set."""
    numbered = enumerate(records, first_offset)
    return [
        {"log_partition": 0, "log_offset": offset} | record
        for offset, record in numbered
    ]


def events(spark, records):
    return create_df(spark, schemas.EVENTS, with_offsets(records))


def payload(record) -> str:
    return json.dumps(
        {k: v for k, v in record.items() if k not in schemas.LOG_RECORD.names}
    )


def message(record):
    return record | {"payload": payload(record)}


def quote(currency, rate, since=-86400):
    return {"currency": currency, "rate_to_rub": Decimal(rate), "valid_from": at(since)}


def merchant(merchant_id, name, category="FOOD", since=0):
    return dict(zip(schemas.MERCHANTS.names, [merchant_id, name, category, at(since)]))


def dimensions(spark, quotes=(), merchants=()):
    return Dimensions(
        create_df(spark, schemas.EXCHANGE_RATES, quotes),
        create_df(spark, schemas.MERCHANTS, merchants),
    )


def create_enriched_events(spark, records):
    return enrich(events(spark, records), dimensions(spark))


def version(number, start, end=None, payment_id="PAY-1", written=None, **fields):
    """Build a history row. The write time defaults to `end`, or `start` for an open version."""
    written = written if written is not None else start if end is None else end
    return {
        "payment_id": payment_id,
        "source_system": "ACQUIRING",
        "version": number,
        "event_id": f"{payment_id}/{number}",
        "event_type": "CREATED",
        "status_normalized": "PENDING",
        "event_ts": at(start),
        "effective_from": at(start),
        "effective_to": None if end is None else at(end),
        "processed_ts": at(start),
        "amount_original": Decimal(10),
        "currency_original": "RUB",
        "amount_rub": Decimal(10),
        "exchange_rate": Decimal(1),
        "is_current": int(end is None),
        "field_hash": f"hash-{number}",
        "processed_at": at(written),
    } | fields


def history(spark, rows):
    return create_df(spark, schemas.HISTORY, rows)


def sample(metric, seconds, reading, **labels):
    series = dict.fromkeys(schemas.SERIES_KEY, "") | {"site": "a", "metric": metric}
    return series | {"sampled_at": at(seconds), "reading": reading} | labels


def read_json_records(directory: Path) -> list[dict]:
    """Read the JSON Lines part files under `directory` in path order."""
    files = sorted(directory.rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert tables match, ignoring row order and float error caused by summation order."""

    def sort_rows(table):
        def normalize(value):
            return sorted(value) if isinstance(value, list) else value

        rows = zip(*(map(normalize, column.to_pylist()) for column in table.columns))
        return sorted(
            rows, key=lambda row: str([v for v in row if not isinstance(v, float)])
        )

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-10) if isinstance(value, float) else value

    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip_longest(
        sort_rows(actual), sort_rows(expected), fillvalue=()
    ):
        assert actual_row == tuple(map(approx_if_float, expected_row))
