"""Check Spark's explain output for physical plan properties that keep queries efficient at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paychron.operators import audit, reports
from paychron.operators.enrichment import attach_merchant
from paychron.plans import history, intake, monitoring, quality, reads
from paychron.schemas import DEAD_LETTERS
from paychron.sources.store import PaymentStore
from tests import support
from tests.support import at, version


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def plans_of(explained, monkeypatch, settings):
    """Return a helper that captures the physical plans of a result and its intermediate writes."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plans(build_df):
        write_plans = []
        original_write = DataFrameWriter.parquet

        def write_spy(writer, *args, **kwargs):
            write_plans.append(explained(writer._df))
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            result_df = build_df()
        return "".join([*write_plans, explained(result_df)])

    return capture_plans


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_deduplication_and_versioning_share_one_shuffle(spark, data_dir, explained):
    plan = explained(history.scd2_arrival_history(spark, data_dir))
    assert plan.count("Exchange hashpartitioning(payment_id") == 1
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_validation_filter_is_pushed_down_and_large_columns_are_pruned(
    spark, data_dir, explained
):
    plan = explained(intake.convert_to_rub(spark, data_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(currency, ", plan)
    assert "metadata" not in plan


def test_history_resolution_prunes_columns_after_last_requested_column(
    spark, data_dir, explained
):
    plan = explained(monitoring.latency_gauge(spark, data_dir), "formatted")
    assert "processed_ts" in plan
    assert not re.search("merchant_name|field_hash|card_token", plan)


def test_cdc_envelope_is_parsed_once_despite_filters_on_its_fields(
    spark, data_dir, explained
):
    plan = explained(intake.unwrap_cdc(spark, data_dir))
    assert plan.count("from_json(StructField(items") == 1


def test_status_transitions_use_one_scan_and_one_payment_shuffle(
    spark, data_dir, explained
):
    plan = explained(reads.status_transitions(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(payment_id") == 1


def test_hot_merchant_triggers_aqe_skew_join_when_broadcast_is_disabled(
    spark, settings, explained
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    merchants_df = spark.range(5000).selectExpr(
        "string(id) AS merchant_id",
        "timestamp_seconds(id) AS valid_from",
        "string(id) AS merchant_name",
        "'FOOD' AS merchant_category",
    )
    events_df = spark.range(60_000).selectExpr(
        "sha2(string(id), 256) AS event_id",
        "string(if(id % 3 = 0, 0, id % 5000)) AS merchant_id",
    )
    result_df = attach_merchant(events_df, merchants_df).agg(
        F.count("merchant_name"), F.max("event_id")
    )
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in explained(result_df)


@pytest.mark.parametrize(
    "plan, scans",
    [
        (intake.validate_events, {"payment_events": 1}),
        (monitoring.throughput_per_minute, {"payment_events": 1}),
        (monitoring.latency_percentiles, {"payment_history": 1}),
        (monitoring.lag_alerts, {"metric_samples": 2}),
        (quality.dq_violation_examples, {"payment_history": 2, "payment_current": 1}),
    ],
)
def test_input_tables_have_no_redundant_scans(spark, data_dir, plans_of, plan, scans):
    plans = plans_of(lambda: plan(spark, data_dir))
    assert {table: plans.count(f"/{table}.parquet") for table in scans} == scans


def test_store_reads_use_predicate_pushdown_and_partition_pruning(
    spark, tmp_path, plans_of
):
    store = PaymentStore.create(spark, str(tmp_path))
    store.append_changes(support.history(spark, [version(1, 0, merchant_id="M")]))
    store.append_dead_letters(
        support.create_df(spark, DEAD_LETTERS, [{"failed_at_ts": 0}])
    )
    history_df = store.history_log()
    current_df = store.current_log()

    audit_plans = plans_of(
        lambda: audit.audit_payment(history_df, current_df, "PAY-1", "ACQUIRING", at(1))
    )
    assert audit_plans.count("EqualTo(payment_id,PAY-1)") == 2
    merchant_plans = plans_of(
        lambda: reports.merchant_period_report(history_df, "M", at(0), at(1))
    )
    assert "EqualTo(merchant_id,M)" in merchant_plans
    assert "GreaterThanOrEqual(processed_at," in merchant_plans
    assert re.search(r"PartitionFilters: [^]]*event_month", merchant_plans)
    dead_letter_plans = plans_of(lambda: store.dead_letters(at(0)))
    assert re.search(r"PartitionFilters: [^]]*failed_month", dead_letter_plans)
