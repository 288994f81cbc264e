"""Test plans on a week of raw messages against Python's JSON parser and a reference model."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from paychron.operators.decoding import REQUIRED_KEYS, TIME_KEYS
from paychron.operators.dedupe import DEDUP_TTL
from paychron.plans import history_sql, intake, intake_sql, streams
from paychron.schemas import EVENT_FIELDS, EVENT_KEY, LOG_RECORD, build_schema
from paychron.vocabulary import SOURCES
from tests import model
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def parse_strict_json_objects(data_dir, **json_options):
    for row in pq.read_table(data_dir / "week_messages.parquet").to_pylist():
        try:
            payload = json.loads(
                row["payload"] or "", parse_constant=int, **json_options
            )
        except ValueError:
            continue
        if isinstance(payload, dict):
            yield row, payload


def decode_events(data_dir):
    for row, payload in parse_strict_json_objects(
        data_dir, parse_int=str, parse_float=str
    ):
        if set(REQUIRED_KEYS) <= set(payload) and all(
            str(payload[k]).isdigit() for k in TIME_KEYS
        ):
            yield payload | row | {key: int(payload[key]) for key in TIME_KEYS}


def test_schema_drift_report_counts_all_keys_in_valid_json_objects(spark, data_dir):
    expected = Counter()
    for _, payload in parse_strict_json_objects(data_dir):
        source = (
            payload.get("source_system")
            if payload.get("source_system") in SOURCES
            else "OTHER"
        )
        field_types = {key: JSON_TYPES[type(value)] for key, value in payload.items()}
        field_types = dict.fromkeys(REQUIRED_KEYS, "absent") | field_types
        expected.update((source, *pair) for pair in field_types.items())
    report_df = intake.schema_drift_report(spark, str(data_dir))
    actual = collect_tuples(
        report_df, "source_group", "field_name", "json_type", "messages"
    )
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_stream_resumes_from_rebuilt_tables(spark, data_dir):
    connection = connect_duckdb(data_dir)
    arrow_schema = to_arrow_schema(build_schema(LOG_RECORD, EVENT_FIELDS))
    connection.register(
        "decoded", pa.Table.from_pylist(list(decode_events(data_dir)), arrow_schema)
    )
    valid_table = connection.sql(
        f"FROM {intake_sql.filter_valid_sql('decoded')}"
    ).to_arrow_table()

    last_accepted_at, accepted = {}, []
    for event in sorted(valid_table.to_pylist(), key=model.arrival):
        key = tuple(event[name] for name in EVENT_KEY)
        arrived_at = event["arrived_at"]
        if key not in last_accepted_at or arrived_at >= max(
            streams.REBUILT_AT, last_accepted_at[key] + DEDUP_TTL
        ):
            last_accepted_at[key] = arrived_at
            accepted.append(event)
    connection.register("accepted", pa.Table.from_pylist(accepted, valid_table.schema))
    versions_sql = history_sql.build_versions_sql(intake_sql.enrich_sql("accepted"))
    expected = connection.sql(
        f"SELECT {history_sql.FULL_COLUMNS} FROM {versions_sql}"
    ).to_arrow_table()
    assert_same_rows(
        streams.stream_from_rebuilt_tables(spark, str(data_dir)).toArrow(), expected
    )
