"""Test joins where one key holds a third of the rows, with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from paychron.operators import audit, rows, versioning
from paychron.operators.enrichment import attach_merchant
from paychron.operators.ordered import MIN_SLICE_ROWS_SETTING
from paychron.schemas import HISTORY, MERCHANTS
from paychron.streaming import id_memory
from paychron.streaming.id_memory import Arrivals, SeenIdTracker
from tests.support import at

ROWS = 60_000


@pytest.fixture
def skewed(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
            MIN_SLICE_ROWS_SETTING: "1000",
        }
    )
    key_expr = "string(if(id % 3 = 0, 0, id))"
    return spark.range(ROWS, numPartitions=32).selectExpr(
        f"{key_expr} AS payment_id",
        "'ACQUIRING' AS source_system",
        f"{key_expr} AS event_id",
        f"nullif({key_expr}, '0') AS merchant_id",
        "id AS version",
        "0L AS log_partition",
        "id AS log_offset",
        f"timestamp_seconds({at(0).timestamp():.0f}) AS arrived_at",
    )


@pytest.fixture
def joins(monkeypatch):
    """Capture the result of each lookup join performed by an operator."""
    results, original_lookup = [], rows.lookup

    def lookup_spy(*args, **kwargs):
        results.append(original_lookup(*args, **kwargs))
        return results[-1]

    for module in (rows, id_memory):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    return results


def assert_balanced(joined_df):
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert len(partition_sizes) == 16 and max(partition_sizes) < 2 * ROWS / 16


def test_requested_payments_join_is_balanced(skewed):
    assert_balanced(audit.filter_requested_payments(skewed, skewed))


def test_head_version_lookup_is_balanced(skewed, joins):
    versioning.get_head_versions(skewed.to(HISTORY), skewed)
    assert_balanced(joins[-1])


def test_streaming_deduplication_lookup_is_balanced(skewed, joins):
    seen_ids_df = skewed.select("payment_id", "source_system", "event_id", "arrived_at")
    deduplicated_df = SeenIdTracker(None).drop_repeats(
        skewed, Arrivals(ROWS, at(0), at(0)), seen_ids_df, None
    )
    assert deduplicated_df.isEmpty()
    assert_balanced(joins[-1].where("_accepted IS NOT NULL OR version < 0"))


def test_merchant_join_is_balanced_with_null_keys(skewed):
    enriched_df = attach_merchant(skewed, skewed.select("merchant_id").to(MERCHANTS))
    assert_balanced(enriched_df.where("merchant_found OR merchant_id IS NULL"))
