from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from paychron.functions.times import MICROSECOND, months_before
from paychron.jobs import maintenance
from paychron.schemas import DEAD_LETTERS
from paychron.sources.store import PaymentStore
from tests.support import (
    create_df,
    history,
    read_json_records,
    collect_tuples,
    values,
    version,
)

NOW = datetime(2026, 3, 30, 12, tzinfo=UTC)


def create_history_at_times(spark, timestamps):
    return history(
        spark, [version(i, 0, event_ts=ts) for i, ts in enumerate(timestamps)]
    )


def test_months_before_clamps_to_last_day_of_shorter_month():
    assert [f"{months_before(NOW, months):%F %H}" for months in (0, 1, 3, 25, 36)] == [
        "2026-03-30 12",
        "2026-02-28 12",
        "2025-12-30 12",
        "2024-02-29 12",
        "2023-03-30 12",
    ]


def test_rows_expire_at_start_of_day_their_retention_period_ends():
    assert maintenance.history_cutoff(NOW) == datetime(2023, 3, 31, tzinfo=UTC)
    assert maintenance.dead_letter_cutoff(NOW) == datetime(2026, 3, 1, tzinfo=UTC)


@pytest.mark.parametrize("is_working_copy", [False, True])
def test_retention_rewrites_only_files_with_expired_rows(
    spark, tmp_path, is_working_copy
):
    cutoff = maintenance.history_cutoff(NOW)
    history_df = create_history_at_times(
        spark, [months_before(NOW, 40), cutoff - MICROSECOND, cutoff, NOW, None]
    )
    history_df = history_df.withColumn(
        "event_ts", F.expr("coalesce(event_ts, timestamp_seconds(1e12))")
    )
    dlq_cutoff_ms = int(maintenance.dead_letter_cutoff(NOW).timestamp()) * 1000
    dead_letters = [{"failed_at_ts": dlq_cutoff_ms + delta_ms} for delta_ms in (-1, 0)]
    persistent_store = PaymentStore(spark, str(tmp_path))
    store = (
        PaymentStore.working_copy(spark, "test")
        if is_working_copy
        else persistent_store
    )
    store.append_history(history_df)
    store.append_dead_letters(create_df(spark, DEAD_LETTERS, dead_letters))

    def list_data_files():
        root = Path(urlparse(store.root).path)
        return {str(path.relative_to(root)) for path in root.glob("*/*/part-*")}

    files_before = list_data_files()
    retired = set(maintenance.retain(store, NOW))
    files_after = list_data_files()
    assert collect_tuples(store.history_log(), "version") == [(2,), (3,), (4,)]
    assert collect_tuples(store.archive_log(), "version", "field_hash") == [
        (0, "hash-0"),
        (1, "hash-1"),
    ]
    assert collect_tuples(store.dead_letters(), "failed_at_ts") == [(dlq_cutoff_ms,)]
    assert {file.split("/")[1][-7:] for file in retired} == {
        "2022-11",
        "2023-03",
        "2026-02",
    }
    assert files_before - files_after == (retired if is_working_copy else set())
    assert maintenance.retain(store, NOW) == [] and list_data_files() == files_after


def test_tiering_uses_exact_age_boundaries_and_is_idempotent(spark, tmp_path):
    cutoffs = [months_before(NOW, months) for months in (3, 12, 36)]
    history_df = create_history_at_times(
        spark, [ts for cutoff in cutoffs for ts in (cutoff + MICROSECOND, cutoff)]
    )
    for _ in range(2):
        tiers = values(
            maintenance.tier(history_df, NOW, str(tmp_path)), "tier", by=["version"]
        )
        assert tiers == ["hot", "warm", "warm", "cold", "cold", "archive"]


def test_compaction_deduplicates_across_month_partitions(spark, tmp_path):
    history_df = history(
        spark, [version(1, 0), version(1, 0, written=1, event_ts=months_before(NOW, 2))]
    )
    store = maintenance.compact(history_df, history_df, str(tmp_path))
    assert collect_tuples(store.history_log(), "event_month") == [("2026-01",)]
    assert store.current_log().count() == 1


def test_export_includes_all_fields_and_formats_values_as_plain_text(spark, tmp_path):
    row = version(
        1, 0.9999, exchange_rate=Decimal(0), merchant_name='"Щи"\n', is_current=0
    )
    maintenance.export(
        history(spark, [row | {"amount_rub": None}]), str(tmp_path / "export")
    )
    (exported,) = read_json_records(tmp_path / "export")
    assert len(exported) == 22
    assert {
        "event_ts": "2026-03-07 12:00:00.999",
        "effective_to": None,
        "amount_original": "10.0000",
        "amount_rub": "",
        "exchange_rate": "0.000000",
        "merchant_name": '"Щи"\n',
        "payer_id": "",
        "is_current": 1,
    }.items() <= exported.items()
