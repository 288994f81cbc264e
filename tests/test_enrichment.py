import hashlib
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paychron.operators.enrichment import (
    attach_merchant,
    convert_amounts,
    enrich,
    normalize_status,
    tokenize,
)
from paychron.operators.rates import attach_quote_as_of
from tests.support import (
    dimensions,
    create_enriched_events,
    event,
    events,
    merchant,
    quote,
    collect_tuples,
    values,
)


def test_normalize_status_uses_exact_match_with_uppercase_fallback(spark):
    cases = [
        ("MOBILE_APP", "processing", "PENDING", True),
        ("MOBILE_APP", "PROCESSING", "PROCESSING", False),
        ("ACQUIRING", "REVERSED", "REFUNDED", True),
        ("BATCH_TRANSFER", "REVERSED", "REVERSED", False),
        ("ACQUIRING", " NEW", " NEW", False),
        (None, "проверка ß", "ПРОВЕРКА SS", False),
        ("ACQUIRING", None, None, False),
    ]
    events_df = events(
        spark,
        [event(source_system=source, status=status) for source, status, *_ in cases],
    )
    actual = collect_tuples(
        normalize_status(events_df), "status_normalized", "is_mapped", by=["log_offset"]
    )
    assert actual == [case[2:] for case in cases]


def test_convert_amounts_uses_latest_rate_then_fallback_then_default(spark):
    quotes = [quote("RUB", "2"), quote("USD", "99"), quote("jpy", "5")]
    quotes += [quote("USD", rate, since=999) for rate in ["90.5", "90.5", "90.1"]]
    cases = [
        ("RUB", "1500.0", "base", Decimal("1500")),
        ("USD", "100.00", "table", Decimal("9050")),
        ("CNY", "0.0001", "fallback", Decimal("0.0013")),
        ("JPY", "7", "default", Decimal("7")),
        ("USD", "99999999999999.99", "table", None),
    ]
    events_df = events(
        spark,
        [event(currency=currency, amount=amount) for currency, amount, *_ in cases],
    )
    converted_df = convert_amounts(events_df, dimensions(spark, quotes).rates)
    assert collect_tuples(
        converted_df, "rate_source", "amount_rub", by=["log_offset"]
    ) == [case[2:] for case in cases]


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "too large to broadcast"])
def test_as_of_join_finds_effective_quote_across_gaps(
    spark, settings, monkeypatch, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("paychron.operators.rates.MAX_BROADCAST_QUOTES", limit)
    rng = random.Random(3)
    days = [-400, -399.5, -100, -3, -2, -1.75, -1.5, 0, 70, 2_000_000]
    quotes = [
        quote(rng.choice("AB"), rng.randint(1, 99), rng.choice(days) * 86400)
        for _ in range(25)
    ]
    rows = [
        event(arrived=day * 86400 + offset, currency=currency)
        for day in [-500, -200, *days]
        for offset in [-0.000001, 0, 50_000]
        for currency in "ABC"
    ]

    def get_expected_quote(row):
        currency_quotes = [q for q in quotes if q["currency"] == row["currency"]]
        candidates = [
            q for q in currency_quotes if q["valid_from"] <= row["arrived_at"]
        ]
        return max(
            ((q["valid_from"], q["rate_to_rub"]) for q in candidates),
            default=(None, None),
        )

    rates_df = dimensions(spark, quotes).rates
    joined_df = attach_quote_as_of(events(spark, rows), rates_df, F.col("arrived_at"))
    assert collect_tuples(joined_df, "quoted_at", "quote", by=["log_offset"]) == list(
        map(get_expected_quote, rows)
    )


def test_attach_merchant_ignores_invalid_characters_in_join_key(spark):
    merchants = [
        merchant("MCH-001", "Old name", since=-5),
        merchant("MCH-001", "Пекарня d'Or", ""),
        merchant("MCH-001", "Bakery"),
        merchant("ТСП_2", ""),
        merchant("", "Nameless"),
    ]
    cases = [
        ("MCH-0 01;", True, "Пекарня d'Or", None),
        (" ТСП_2\t", True, None, "FOOD"),
        *(
            (unknown_id, False, None, None)
            for unknown_id in ["mch-001", "???", "", None]
        ),
    ]
    events_df = events(spark, [event(merchant_id=case[0]) for case in cases])
    full_dims = dimensions(spark, merchants=merchants)
    for dims in (full_dims, full_dims.narrowed_to(events_df)):
        joined_df = attach_merchant(events_df, dims.merchants)
        columns = [
            "merchant_id",
            "merchant_found",
            "merchant_name",
            "merchant_category",
        ]
        assert collect_tuples(joined_df, *columns, by=["log_offset"]) == cases


def test_field_hash_is_sha256_of_concatenated_tracked_fields(spark):
    (digest,) = values(
        create_enriched_events(spark, [event(payment_id="PAY-001")]), "field_hash"
    )
    assert (
        digest == hashlib.sha256(b"PAY-001|PENDING|CREATED|1500.0|None|RUB").hexdigest()
    )


def test_field_hash_changes_only_with_tracked_field_text(spark):
    cases = [
        ({"amount": "100.0"}, {"amount": "100.00"}, True),
        (
            {"amount": "100.0", "currency": "USD"},
            {"amount": "100.00", "currency": "USD"},
            False,
        ),
        ({"merchant_id": None}, {"merchant_id": ""}, True),
        (
            {},
            {"event_id": "e2", "payer_id": "a", "card_token": "b", "arrived": 9},
            False,
        ),
    ]
    events_df = events(
        spark, [event(**fields) for *pair, _ in cases for fields in pair]
    )
    hashes = values(
        enrich(events_df, dimensions(spark, [quote("USD", "91")])), "field_hash"
    )
    assert [a != b for a, b in zip(hashes[::2], hashes[1::2])] == [
        case[2] for case in cases
    ]


def test_tokens_are_stable_across_columns_and_change_with_the_salt(spark):
    events_df = events(
        spark, [event(payer_id="Иван", payee_id="Иван", card_token=""), event()]
    )
    token = "TOK-" + hashlib.sha256("Иван".encode()).hexdigest()[:16].upper()
    masked = collect_tuples(
        tokenize(events_df), "payer_id", "payee_id", "card_token", by=["log_offset"]
    )
    assert masked == [(token, token, ""), (None, None, None)]
    # The salt is a dummy value for this test.
    assert values(tokenize(events_df, salt="pepper"), "payer_id")[0] != token
