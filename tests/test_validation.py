from decimal import Decimal

from pyspark.sql import functions as F

from paychron.functions.money import parse_amount
from paychron.operators.validation import (
    ValidationRule,
    count_rule_failures,
    build_structural_rules,
    valid_events,
    validate,
)
from paychron.vocabulary import DEFAULT_VOCABULARY
from tests.support import event, events, to_epoch_millis, collect_tuples, values

THIRTY_DAYS_S = 30 * 86400


def test_first_failing_rule_determines_error(spark):
    future_ts = to_epoch_millis(60.001)
    stale_ts = to_epoch_millis(-THIRTY_DAYS_S - 0.001)
    cases = [
        (
            {"event_id": None, "currency": ""},
            "E002",
            "Required field 'event_id' is null or empty",
        ),
        ({"payment_id": ""}, "E002", "Required field 'payment_id' is null or empty"),
        ({"payment_id": " \t  \n"}, "E002", "payment_id is blank"),
        (
            {"source_system": "acq", "currency": "ZZZ"},
            "E004",
            "Unknown source_system: 'acq'",
        ),
        ({"currency": "%s'", "amount": "abc"}, "E003", "Unknown currency: '%s''"),
        ({"amount": "-1.0"}, "E001", "amount must be > 0, got '-1.0'"),
        ({"amount": "0.00004"}, "E001", "amount must be > 0, got '0.00004'"),
        ({"amount": "abc"}, "E001", "amount is not a valid decimal: 'abc'"),
        ({"amount": "-1e14"}, "E001", "amount is not a valid decimal: '-1e14'"),
        (
            {"event_ts": future_ts},
            "E001",
            f"event_ts is too far in future: {future_ts}",
        ),
        (
            {"event_ts": 2**63 - 1},
            "E001",
            f"event_ts is too far in future: {2**63 - 1}",
        ),
        (
            {"event_ts": stale_ts, "status": None},
            "E001",
            f"event_ts is older than 30 days: {stale_ts}",
        ),
        ({"status": None}, "E002", "Required field 'status' is null or empty"),
        ({"status": "", "payer_id": "", "event_type": "ANYTHING"}, None, None),
    ]
    events_df = events(spark, [event(**overrides) for overrides, _, _ in cases])
    results = collect_tuples(
        validate(events_df),
        "is_valid",
        "error_code",
        "error_message",
        by=["log_offset"],
    )
    assert results == [(code is None, code, message) for _, code, message in cases]
    assert values(valid_events(events_df), "log_offset") == [len(cases) - 1]


def test_event_time_bounds_are_inclusive_at_microsecond_precision(spark):
    records = [
        event(happened=60),
        event(arrived=-0.000001, happened=60),
        event(happened=-THIRTY_DAYS_S),
        event(arrived=0.000001, happened=-THIRTY_DAYS_S),
    ]
    failed_rules = values(validate(events(spark, records)), "failed_rule")
    assert failed_rules == [None, "future_event", None, "stale_event"]


def test_amounts_are_ascii_decimals_rounded_half_up(spark):
    valid_amounts = {
        " 250.00\t\n": "250",
        "+.5": "0.5",
        "5.": "5",
        "1E+3": "1000",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0." + "3" * 60: "0.3333",
        "0" * 50 + "7": "7",
        "1" + "0" * 50 + "e-49": "10",
        "1e-000002": "0.01",
        "99999999999999.99994": "99999999999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_amounts = [
        "",
        ".",
        "e3",
        "1 250,40",
        "1_000",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "١٢",
    ]
    invalid_amounts += [
        " 1",
        "1\x00",
        "99999999999999.99995",
        "1e999999999",
        "1e99999999999",
        None,
    ]
    events_df = events(
        spark, [event(amount=text) for text in [*valid_amounts, *invalid_amounts]]
    )
    parsed = values(events_df.withColumn("parsed", parse_amount("amount")), "parsed")
    assert parsed == [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]


def test_vocabularies_and_rules_can_be_extended(spark):
    payer_rule = ValidationRule(
        "no_payer", "E002", "DQ-001", F.col("payer_id") != "", "payer is missing"
    )
    rules = [
        *build_structural_rules(DEFAULT_VOCABULARY.extended(currencies=["BYN"])),
        payer_rule,
    ]
    events_df = events(
        spark, [event(currency="BYN", payer_id="p"), event(), event(currency="INR")]
    )
    assert values(validate(events_df, rules), "failed_rule") == [
        None,
        "no_payer",
        "unknown_currency",
    ]


def test_counts_all_rule_failures_without_double_counting_empty_fields(spark):
    records = [
        event(source_system="X", currency="ZZZ", amount="0", happened=61),
        event(source_system=None, currency="", amount=None, payment_id=""),
    ]
    counts_df = count_rule_failures(events(spark, records))
    assert collect_tuples(counts_df, "source_group", "events") == [("OTHER", 2)] * 6
    assert values(counts_df, "failures", by=["rule_code"]) == [1, 0, 1, 1, 1, 1]
