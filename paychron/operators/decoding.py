"""Decode JSON messages and change data capture (CDC) envelopes into typed payment events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from paychron.functions import json_objects as js
from paychron.functions.expressions import let
from paychron.operators.rows import with_columns_evaluated_once
from paychron.schemas import EVENT_FIELDS, STRING, build_schema

OPTIONAL_KEYS = ("payer_id", "payee_id", "merchant_id", "card_token")
REQUIRED_KEYS = tuple(name for name in EVENT_FIELDS.names if name not in OPTIONAL_KEYS)
TIME_KEYS = ("event_ts", "ingestion_ts")

# CDC operations that carry a new event: insert and update.
WRITE_OPERATIONS = ("c", "u")


def decode_events(messages: DataFrame, added_fields: Sequence[str] = ()) -> DataFrame:
    """Add the event fields, `metadata` and `decoded` to every message.

    A `payload` decodes if it is a single strict JSON object with all required keys and two integer
    timestamps. Otherwise every field is null; malformed payloads never fail the job. Non-string
    values in string fields are read as JSON text, preserving the original number formatting.

    Schema evolution is limited to adding optional string fields. List them in `added_fields`, oldest
    first, to read them and add `schema_version`: 1 plus the 1-based index of the newest one present.
    """
    payload, event = F.col("payload"), F.col("_event")
    parsed = js.parse_object_preserving_numbers(
        payload, _build_raw_schema("metadata", *added_fields)
    )
    df = with_columns_evaluated_once(messages, _event=_to_typed_event(parsed, payload))

    derived = {"metadata": js.parse_nested_map(payload, "metadata", event["metadata"])}
    if added_fields:
        versions = enumerate(added_fields, 2)
        derived["schema_version"] = F.greatest(
            F.lit(1),
            *(
                F.when(js.has_keys(payload, event, [name]), version)
                for version, name in versions
            )
        )
    derived_if_decoded = {
        name: F.when(event.isNotNull(), value) for name, value in derived.items()
    }
    return _flatten_event(df).withColumns(derived_if_decoded).drop("_event")


def open_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode the `after` image of each CDC envelope, adding `op` and `ts_ms`.

    Tombstones and parseable envelopes for other operations, such as deletes and snapshot reads, carry
    no event and are dropped. Malformed envelopes are kept with `decoded` false for dead-lettering.
    """
    payload = F.col("payload")
    envelope = F.col("_envelope")
    schema = build_schema(op=STRING, ts_ms=VariantType(), after=_build_raw_schema())
    parsed = js.parse_object_preserving_numbers(payload, schema)
    is_write = envelope["op"].isin(*WRITE_OPERATIONS)
    writes = with_columns_evaluated_once(
        envelopes.where(payload.isNotNull()), _envelope=parsed
    ).where(is_write | envelope["op"].isNull())
    after_json = F.from_json(payload, "after string")["after"]
    df = with_columns_evaluated_once(
        writes, _event=_to_typed_event(F.when(is_write, envelope["after"]), after_json)
    )
    cdc_columns = {
        "op": envelope["op"],
        "ts_ms": js.variant_value_if_type(envelope["ts_ms"], "BIGINT"),
    }
    return _flatten_event(df).withColumns(cdc_columns).drop("_envelope", "_event")


def _build_raw_schema(*extra_fields: str) -> StructType:
    """Build an all-string schema so that both quoted and unquoted timestamps can be parsed."""
    return build_schema(**dict.fromkeys([*EVENT_FIELDS.names, *extra_fields], STRING))


def _to_typed_event(parsed: Column, raw_json: Column) -> Column:
    """Return the struct parsed from `raw_json` with integer timestamps, or null if incomplete."""

    def cast_timestamps(fields: Column) -> Column:
        typed = fields
        for name in TIME_KEYS:
            typed = typed.withField(name, js.as_integer(fields[name]))
        return typed

    def null_if_incomplete(event: Column) -> Column:
        has_timestamps = (
            event["event_ts"].isNotNull() & event["ingestion_ts"].isNotNull()
        )
        return F.when(
            has_timestamps & js.has_keys(raw_json, event, REQUIRED_KEYS), event
        )

    return let(let(parsed, cast_timestamps), null_if_incomplete)


def _flatten_event(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "_event IS NOT NULL AS decoded", "_event.*")
