"""Tests for payload decoding. All malformed and adversarial payloads are synthetic."""

import json
import random
import re

import pytest

from paychron import schemas
from paychron.operators.decoding import REQUIRED_KEYS, decode_events, open_envelopes
from paychron.operators.drift import schema_drift
from tests.support import (
    at,
    event,
    create_df,
    with_offsets,
    payload,
    collect_tuples,
    values,
)

VALID_PAYLOAD = payload(event())


def with_members(members: str) -> str:
    """Append JSON members to a valid payload so they override earlier members with the same key."""
    return f"{VALID_PAYLOAD[:-1]}, {members}}}"


def without_key(key: str) -> str:
    return payload({name: value for name, value in event().items() if name != key})


def messages(spark, payloads):
    rows = [{"payload": text, "arrived_at": at(i)} for i, text in enumerate(payloads)]
    return create_df(spark, schemas.MESSAGES, with_offsets(rows))


def test_decode_rejects_malformed_or_incomplete_payloads(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "{}",
        "gateway busy",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + " junk",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD}]}}",
        f'1],"items":[1,{VALID_PAYLOAD}',
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("currency", "Currency"),
        with_members(""),
        with_members('"x": NaN'),
        with_members('"x": 01'),
        with_members('"x": "a\tb"'),
        with_members(r'"x": "\q"'),
        *(
            with_members(f'"event_ts": {ts}')
            for ts in ["null", "1.0", "1e3", '"soon"', "true"]
        ),
        with_members(f'"ingestion_ts": {2**63}'),
        *map(without_key, REQUIRED_KEYS),
    ]
    decoded_df = decode_events(messages(spark, invalid_payloads))
    assert collect_tuples(
        decoded_df,
        "decoded",
        *schemas.EVENT_FIELDS.names,
        "metadata",
        by=["log_offset"],
    ) == [(False, *[None] * 14)] * len(invalid_payloads)


def test_decode_preserves_value_text(spark):
    cases = [
        ('"amount": 4260', "4260"),
        ('"amount": 1500.00', "1500.00"),
        ('"amount" :\n12345678901234.5678', "12345678901234.5678"),
        ('"amount": 123456789012345678901234567890', "123456789012345678901234567890"),
        ('"amount": true', "true"),
        ('"amount": {"units":[1,2]}', '{"units":[1,2]}'),
        ('"amount": null', None),
        ('"amount": ""', ""),
        (r'"amount": " т\n😀"', " т\n😀"),
        (r'"amount": "\"amount\": 1.50,"', '"amount": 1.50,'),
        ('"unknown": {"amount": 7.0}', "1500.0"),
    ]
    decoded_df = decode_events(
        messages(spark, [f" \n{with_members(members)}\r\n" for members, _ in cases])
    )
    assert collect_tuples(decoded_df, "decoded", "amount", by=["log_offset"]) == [
        (True, v) for _, v in cases
    ]


# Each case is (raw JSON members, field name, expected text).
UNQUOTED_NUMBER_CASES = [
    (r'"amount":1500.00', "amount", "1500.00"),
    (r'"amount":12345678901234.5678', "amount", "12345678901234.5678"),
    ('"amount": 1.50, "amount": 2.50E+2 ', "amount", "2.50E+2"),
    ('"merchant_id":12345678.90', "merchant_id", "12345678.90"),
    ('"merchant_id":-0', "merchant_id", "-0"),
    ('"payer_id": {"amount": 1.5}', "payer_id", '{"amount":1.5}'),
    ('"payer_id": [ 1.10 , "2.0]" ]', "payer_id", '[1.10,"2.0]"]'),
    (r'"x": "\\", "payer_id": "\"a\":1.0,", "amount": 1.0', "payer_id", '"a":1.0,'),
]


@pytest.mark.parametrize(
    "read, around", [(decode_events, "%s"), (open_envelopes, '{"op":"c","after":%s}')]
)
def test_unquoted_numbers_are_preserved_for_any_key_and_depth(spark, read, around):
    messages_df = messages(
        spark,
        [around % with_members(members) for members, _, _ in UNQUOTED_NUMBER_CASES],
    )
    rows = read(messages_df).orderBy("log_offset").collect()
    for row, (_, field_name, expected) in zip(rows, UNQUOTED_NUMBER_CASES, strict=True):
        assert row[field_name] == expected


def test_decode_handles_large_payload(spark):
    note = json.dumps('"\\' * 200_000)
    large_payload = with_members(
        f'"x": [{"1.0, {}, " * 50_000}0], "note": {note}, "amount": 7.70'
    )
    assert values(decode_events(messages(spark, [large_payload])), "amount") == ["7.70"]


def test_decode_accepts_quoted_and_unquoted_timestamps(spark):
    payloads = [with_members(f'"event_ts": {ts}') for ts in ['"17"', "-5", 2**63 - 1]]
    assert values(decode_events(messages(spark, payloads)), "event_ts") == [
        17,
        -5,
        2**63 - 1,
    ]


def test_metadata_is_empty_unless_it_is_an_object(spark):
    cases = [
        ('{"a": "1", "b": 2, "c": null, "a": "3"}', {"a": "3", "b": "2", "c": None}),
        (r'{"к": {"d": "x"}}', {"к": '{"d":"x"}'}),
        (
            '{"fee":{"amount":1.5}, "big": 1e400}',
            {"fee": '{"amount":1.5}', "big": "1e400"},
        ),
        ("null", {}),
        ('[{"a": "1"}]', {}),
        (r'"{\"a\": \"1\"}"', {}),
    ]
    payloads = [
        VALID_PAYLOAD,
        *(with_members(f'"metadata": {text}') for text, _ in cases),
    ]
    maps = values(decode_events(messages(spark, payloads)), "metadata")
    assert [sorted(entries) for entries in maps] == [
        [],
        *(sorted(m.items()) for _, m in cases),
    ]


def test_added_fields_are_detected_only_at_top_level(spark):
    members = [
        '"channel": "pos"',
        '"channel": null',
        '"Channel": 1',
        '"x": {"channel": "pos"}',
    ]
    decoded_df = decode_events(
        messages(spark, map(with_members, members)), added_fields=["channel"]
    )
    assert collect_tuples(
        decoded_df, "schema_version", "channel", by=["log_offset"]
    ) == [
        (2, "pos"),
        (2, None),
        (1, None),
        (1, None),
    ]


def decode_strictly(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_constant=reject_constant,
            parse_int=str,
            parse_float=lambda _: "0.0",
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict) or not set(REQUIRED_KEYS) <= set(parsed):
        return None
    timestamps = parsed["event_ts"], parsed["ingestion_ts"]
    return (
        parsed if all(re.fullmatch("-?[0-9]+", str(ts)) for ts in timestamps) else None
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_decode_matches_strict_parser_on_fuzzed_payloads(spark, seed):
    rng = random.Random(seed)
    base_payload = with_members('"extra": [1.5, {"a": null}], "note": "x"')

    def mutate_payload():
        text = base_payload
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"{}[]\":,\\ \n0-.ex'/"])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        return text

    payloads = [mutate_payload() for _ in range(4000)]
    expected = [decode_strictly(text) for text in payloads]
    assert 100 < sum(parsed is not None for parsed in expected) < 3900
    messages_df = messages(spark, payloads)
    assert collect_tuples(
        decode_events(messages_df), "decoded", "event_id", "status", by=["log_offset"]
    ) == [
        (True, parsed["event_id"], parsed["status"]) if parsed else (False, None, None)
        for parsed in expected
    ]


def test_cdc_envelopes_decode_only_valid_inserts_and_updates(spark):
    def build_envelope(op='"c"', after=VALID_PAYLOAD, ts_ms="5"):
        return f'{{"before": {VALID_PAYLOAD}, "after": {after}, "op": {op}, "ts_ms": {ts_ms}}}'

    payloads = [
        build_envelope(),
        build_envelope('"u"', with_members('"status": null'), ts_ms='"5"'),
        build_envelope(ts_ms="5.0"),
        build_envelope(after=json.dumps(VALID_PAYLOAD)),
        build_envelope(after="null"),
        build_envelope(after=without_key("status")),
        build_envelope()[:-1],
        build_envelope(op="null"),
        *(build_envelope(op) for op in ['"d"', '"r"', '"C"']),
        None,
    ]
    decoded_df = open_envelopes(messages(spark, payloads))
    assert values(decoded_df, "decoded") == [True] * 3 + [False] * 5
    assert collect_tuples(
        decoded_df.where("decoded"), "op", "ts_ms", "status", by=["log_offset"]
    ) == [
        ("c", 5, "NEW"),
        ("u", None, None),
        ("c", None, "NEW"),
    ]


def test_schema_drift_uses_last_value_of_each_top_level_key(spark):
    payloads = [
        with_members(r'"amount": 15, "channel": "1.5", "metadata": {"amount": 1.5}'),
        with_members(
            f'"amount": 1e2, "event_ts": "5", "payer_id": null, "ingestion_ts": {10**30}'
        ),
        with_members(
            '"metadata": "{}", "status": [], "currency": true, "source_system": "NEW"'
        ),
        without_key("status"),
        VALID_PAYLOAD + " junk",
    ]
    report_df = schema_drift(messages(spark, payloads))
    drifted_df = report_df.where("verdict <> 'conforms'")
    assert collect_tuples(
        drifted_df, "source_group", "field_name", "json_type", "verdict"
    ) == [
        ("ACQUIRING", "amount", "integer", "retyped"),
        ("ACQUIRING", "amount", "number", "retyped"),
        ("ACQUIRING", "channel", "string", "added"),
        ("ACQUIRING", "event_ts", "string", "retyped"),
        ("ACQUIRING", "status", "absent", "removed"),
        ("OTHER", "currency", "boolean", "retyped"),
        ("OTHER", "metadata", "string", "retyped"),
        ("OTHER", "status", "array", "retyped"),
    ]
    event_id_df = report_df.where(
        "field_name = 'event_id' AND source_group = 'ACQUIRING'"
    )
    assert collect_tuples(event_id_df, "messages", "first_seen_at", "last_seen_at") == [
        (3, at(0), at(3))
    ]
