"""Tests for batch write jobs. All malformed payloads and corrupt dead letters are synthetic."""

import base64
from decimal import Decimal

import duckdb
import pytest

from paychron import schemas
from paychron.jobs import load, merge, repair
from paychron.operators.dead_letters import parse_dead_letters
from paychron.sources.store import PaymentStore
from paychron.vocabulary import DEFAULT_VOCABULARY
from tests import model
from tests.model import collect_versions
from tests.support import (
    at,
    dimensions,
    event,
    events,
    create_df,
    history,
    with_offsets,
    read_json_records,
    message,
    to_epoch_millis,
    payload,
    collect_tuples,
    version,
)


def letter(offset, error_code, raw_payload: bytes):
    return {
        "original_topic": "payments.raw",
        "original_partition": 0,
        "original_offset": offset,
        "error_code": error_code,
        "failed_at_ts": to_epoch_millis(100 + offset),
        "original_payload_b64": base64.b64encode(raw_payload).decode(),
    }


def test_quarantine_preserves_original_bytes_and_partitions_by_month(spark, tmp_path):
    invalid_payload = "не JSON\n" * 40
    records = [
        message(event()),
        event() | {"payload": invalid_payload},
        event(arrived=40 * 86400),
    ]
    store = PaymentStore.create(spark, str(tmp_path))
    load.quarantine(create_df(spark, schemas.MESSAGES, with_offsets(records)), store)

    (march,) = read_json_records(tmp_path / "dead_letters" / "failed_month=2026-03")
    (april,) = read_json_records(tmp_path / "dead_letters" / "failed_month=2026-04")
    assert list(march) == schemas.DEAD_LETTERS.names
    assert (
        march["original_payload_b64"]
        == base64.b64encode(invalid_payload.encode()).decode()
    )
    assert april["original_payload_b64"] == ""
    valid_df = spark.read.parquet(store.path("valid_events"))
    assert (valid_df.schema, valid_df.count()) == (schemas.EVENTS, 1)


def test_parse_dead_letters_retains_unparseable_records(spark):
    payloads = [
        b'{"event_id": ""}',
        b'{"event_id": 7}',
        b'{"event_id": "e"} x',
        b"",
        b"\xff",
    ]
    rows = [
        letter(offset, "E001", raw_payload)
        for offset, raw_payload in enumerate(payloads)
    ]
    for invalid_b64 in ["QQ", "Q Q==", "QQ==\n", "Q===", "-_8="]:
        rows.append(
            letter(len(rows), "E001", b"") | {"original_payload_b64": invalid_b64}
        )
    parsed_df = parse_dead_letters(create_df(spark, schemas.DEAD_LETTERS, rows))
    assert collect_tuples(parsed_df, "event_id", "payload", by=["received_at"]) == [
        ("", '{"event_id": ""}'),
        *((None, raw_payload.decode()) for raw_payload in payloads[1:4]),
        *[(None, None)] * 6,
    ]


def test_rebuild_writes_sorted_history_with_bloom_filters_and_never_overwrites(
    spark, tmp_path
):
    records = model.generate_random_events(seed=7)
    messages_df = create_df(spark, schemas.MESSAGES, map(message, records))
    check_results_df = load.rebuild(messages_df, dimensions(spark), str(tmp_path))
    store = PaymentStore(spark, str(tmp_path))

    assert collect_versions(store.history()) == model.versions(model.accepted(records))
    # These checks fail because the random events reuse IDs across payments and have one-letter statuses.
    assert collect_tuples(check_results_df.where("NOT passed"), "check_code") == [
        ("DQ-020",),
        ("DQ-027",),
    ]
    files = f"'{tmp_path}/history/event_month=2026-03/*.parquet'"
    stored_keys = duckdb.sql(
        f"SELECT payment_id, source_system, version FROM {files}"
    ).fetchall()
    assert stored_keys == sorted(stored_keys)
    bloom_filter_sql = (
        f"FROM parquet_metadata({files}) WHERE bloom_filter_offset IS NOT NULL"
    )
    columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema {bloom_filter_sql} ORDER BY 1"
    ).fetchall()
    assert columns == [("merchant_id",), ("payer_id",), ("payment_id",)]
    with pytest.raises(FileExistsError):
        load.rebuild(messages_df, dimensions(spark), str(tmp_path))


def test_incremental_merges_match_full_merge_after_partial_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    records = sorted(model.generate_random_events(seed=8), key=model.arrival)
    store = PaymentStore.create(spark, str(tmp_path))

    def merge_batch(batch):
        return merge.merge_events(store, events(spark, batch), dimensions(spark))

    merge_batch([*records[:150], event(amount="none")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "append_history", lambda df: 1 / 0)
        merge_batch(records[150:])
    merge_batch(records[150:])

    assert merge_batch(records).isEmpty()
    expected = model.versions(model.accepted(records))
    assert collect_versions(store.history()) == expected
    assert collect_tuples(store.current(), *schemas.VERSION_KEY) == [
        v[:3] for v in expected if not v[-1]
    ]
    assert spark.read.parquet(store.path("rejected_events")).count() == 1


def test_merge_records_each_accepted_id_once_including_no_op_events(
    spark, tmp_path, either_path
):
    records = sorted(model.generate_random_events(seed=9), key=model.arrival)
    store = PaymentStore.create(spark, str(tmp_path))
    for batch in (records[:150], records[100:]):
        merge.merge_events(store, events(spark, batch), dimensions(spark))

    accepted = model.accepted(records)
    assert collect_versions(store.history()) == model.versions(accepted)
    expected_ids = sorted(
        tuple(record[name] for name in schemas.EVENT_KEY) for record in accepted
    )
    assert collect_tuples(store.seen_ids.read(), *schemas.EVENT_KEY) == expected_ids


def test_cdc_load_populates_store_and_merge_deduplicates_against_it(spark, tmp_path):
    records = [
        event("e1"),
        event("e2", 5),
        event("e3", 9, status="SETTLED"),
        event("e4", amount="0"),
    ]
    updates = [
        row | {"payload": f'{{"op": "u", "after": {payload(row)}}}'} for row in records
    ]
    deletion = event() | {"payload": '{"op": "d", "after": null}'}
    envelopes_df = create_df(
        spark, schemas.CDC_ENVELOPES, with_offsets([*updates, deletion])
    )
    store = load.ingest_envelopes(envelopes_df, dimensions(spark), str(tmp_path))

    stored_rows = collect_tuples(
        store.history_log(), "version", "event_id", "effective_to", "event_month"
    )
    assert stored_rows == [(1, "e1", at(9), "2026-03"), (2, "e3", None, "2026-03")]
    assert collect_tuples(store.current_log(), "version", "status_normalized") == [
        (2, "COMPLETED")
    ]
    source_offsets = collect_tuples(
        store.dead_letters(), "original_topic", "original_offset"
    )
    assert source_offsets == [("payments.cdc", 3)]
    assert merge.merge_events(
        store, events(spark, [event("e2", 20)]), dimensions(spark)
    ).isEmpty()
    assert store.published().isEmpty()


def test_resubmit_merges_recoverable_dead_letters_once_and_quarantines_the_rest(
    spark, tmp_path
):
    def build_dead_letter(offset, error_code, **fields):
        return letter(offset, error_code, payload(event(**fields)).encode())

    recoverable = build_dead_letter(
        0, "E003", event_id="cured", happened=50, currency="BYN"
    )
    rows = [
        recoverable,
        recoverable,
        build_dead_letter(1, "E003", event_id="PAY-1/1", currency="BYN"),
        build_dead_letter(2, "E003", currency="ZZZ"),
        build_dead_letter(3, "E001"),
    ]
    store = merge.copy_history(history(spark, [version(1, 0)]), str(tmp_path / "store"))
    quarantine_store = PaymentStore.create(spark, str(tmp_path / "rest"))
    dlq_df = create_df(spark, schemas.DEAD_LETTERS, rows)
    vocabulary = DEFAULT_VOCABULARY.extended([], ["BYN"])

    merge.resubmit(store, dlq_df, dimensions(spark), vocabulary, quarantine_store)
    assert collect_tuples(store.history(), "version", "event_id", "effective_to") == [
        (1, "PAY-1/1", at(50)),
        (2, "cured", None),
    ]
    assert collect_tuples(quarantine_store.dead_letters(), "original_offset") == [
        (2,),
        (3,),
    ]
    assert merge.resubmit(
        store, dlq_df, dimensions(spark), vocabulary, quarantine_store
    ).isEmpty()


def test_restore_preserves_stored_fields_and_is_idempotent(spark, tmp_path):
    def build_change(number, start, end=None, amount="12.34565"):
        timestamps = {
            "event_ts": to_epoch_millis(start),
            "effective_from": to_epoch_millis(start),
        }
        feed_fields = {
            "effective_to": end and to_epoch_millis(end),
            "amount_rub": amount,
            "published_at": at(9),
        }
        return version(number, start) | timestamps | feed_fields

    history_df = history(spark, [version(1, 0, written=5000, payer_id="payer")])
    store = merge.copy_history(history_df, str(tmp_path))
    records = [
        build_change(1, 0),
        build_change(1, 0, end=8),
        build_change(2, 8, amount="n/a"),
    ]
    feed_df = create_df(spark, schemas.PUBLISHED_CHANGES, records * 2)

    assert collect_tuples(merge.restore(store, feed_df), "version", "action") == [
        (1, "close"),
        (2, "insert"),
    ]
    assert collect_tuples(
        store.history(), "version", "effective_to", "amount_rub", "payer_id"
    ) == [
        (1, at(8), Decimal("12.3457"), "payer"),
        (2, None, None, None),
    ]
    assert merge.restore(store, feed_df).isEmpty()


def test_upsert_never_downgrades_version(spark, tmp_path):
    store = PaymentStore.create(spark, str(tmp_path))
    store.append_current(
        history(spark, [version(2, 0, payment_id=key) for key in "abc"])
    )
    incoming_rows = [
        version(number, 9, payment_id=key) for key, number in zip("abcd", [1, 2, 3, 1])
    ]
    changes_df = history(spark, [*incoming_rows, version(9, 0, end=1, payment_id="a")])
    upserted_df = merge.upsert_current(store, changes_df)
    assert collect_tuples(upserted_df, "payment_id", "action") == [
        ("c", "updated"),
        ("d", "inserted"),
    ]
    assert collect_tuples(store.current(), "payment_id", "version") == list(
        zip("abcd", [2, 2, 3, 1])
    )
    assert merge.upsert_current(store, changes_df).isEmpty()


def test_repair_replaces_only_affected_payments_and_is_idempotent(spark, tmp_path):
    unaffected_rows = [
        version(3, 0, payment_id="other"),
        version(3, 0, end=5, payment_id="other"),
    ]
    history_df = history(spark, [version(1, 10), version(1, 10), *unaffected_rows])
    late_df = events(spark, [event("late", arrived=900, happened=1)])

    repair.repair(
        history_df, late_df, dimensions(spark), at(100), str(tmp_path / "once")
    )
    store = PaymentStore(spark, str(tmp_path / "once"))
    assert collect_tuples(store.history_log(), "payment_id", "version", "event_id") == [
        ("PAY-1", 1, "late"),
        ("PAY-1", 2, "PAY-1/1"),
        *[("other", 3, "other/3")] * 2,
    ]
    assert collect_tuples(store.current(), "payment_id", "version") == [
        ("PAY-1", 2),
        ("other", 3),
    ]
    rerun_path = str(tmp_path / "twice")
    assert repair.repair(
        store.history_log(), late_df, dimensions(spark), at(100), rerun_path
    ).isEmpty()


def test_backfill_rewrites_only_affected_files_and_is_idempotent(spark, tmp_path):
    store = PaymentStore.create(spark, str(tmp_path))
    store.append_changes(history(spark, [version(1, 0, payment_id="other")]))
    unaffected_files = set(store.files_with("history", lambda df: df))
    rows = [version(1, 10), version(1, 10, end=30), version(5, 30)]
    store.append_changes(history(spark, [*rows, version(1, 0, payment_id="near")]))
    late_df = events(
        spark, [event("late", arrived=25, happened=20), event("PAY-1/5", 900, 1)]
    )

    replaced_df = repair.backfill_late_events(store, late_df, dimensions(spark))
    assert collect_tuples(replaced_df, "version", "old_version") == [
        (1, 1),
        (2, None),
        (3, 5),
    ]
    assert collect_tuples(
        store.history_log(), "payment_id", "version", "event_id", "effective_to"
    ) == [
        ("PAY-1", 1, "PAY-1/1", at(20)),
        ("PAY-1", 2, "late", at(30)),
        ("PAY-1", 3, "PAY-1/5", None),
        ("near", 1, "near/1", None),
        ("other", 1, "other/1", None),
    ]
    assert collect_tuples(store.current_log(), "payment_id", "version")[:2] == [
        ("PAY-1", 3),
        ("near", 1),
    ]
    retired = store.retired_files()
    assert unaffected_files.isdisjoint(retired) and all(
        (tmp_path / file).exists() for file in retired
    )
    assert repair.backfill_late_events(store, late_df, dimensions(spark)).isEmpty()
    assert store.retired_files() == retired
