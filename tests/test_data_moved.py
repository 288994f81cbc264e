"""Tests for the shuffle and output volume of write jobs. All payments, IDs and tokens are synthetic."""

from types import SimpleNamespace

import pytest

from paychron.jobs.merge import merge_events
from paychron.plans import history, maintenance, streams
from paychron.plans.inputs import LAST_LOAD
from paychron.sources.store import PaymentStore
from paychron.sources.tables import SCHEMAS
from tests.support import dimensions, event, events, create_df

EVENT_COUNT = 30_000
STORED_COUNT = 15_000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write three days of events and an earlier history, each with three changes per payment."""
    tables_dir = tmp_path_factory.mktemp("tables")
    start_epoch_s = int(LAST_LOAD.timestamp())
    common_exprs = [
        "left(md5(string(id div 3)), 16) AS payment_id",
        "'ACQUIRING' AS source_system",
        "md5(string(-id)) AS event_id",
        "'CREATED' AS event_type",
        "sha1(string(id div 3)) AS card_token",
    ]
    events_df = spark.range(EVENT_COUNT).selectExpr(
        *common_exprs,
        "0L AS log_partition",
        "id AS log_offset",
        f"timestamp_seconds({start_epoch_s} + 8 * id) AS arrived_at",
        "unix_millis(arrived_at) AS event_ts",
        "string(id + 1) AS amount",
        "'RUB' AS currency",
        "'NEW' AS status",
    )
    history_df = spark.range(EVENT_COUNT, EVENT_COUNT + STORED_COUNT).selectExpr(
        *common_exprs,
        "id % 3 + 1 AS version",
        "sha2(string(id), 256) AS field_hash",
        f"timestamp_seconds({start_epoch_s} - 86400 + id) AS event_ts",
        "event_ts AS processed_at",
    )
    tables = {"payment_events": events_df, "payment_history": history_df}
    for name in ("payment_current", "dead_letters", "merchants", "exchange_rates"):
        tables[name] = create_df(spark, SCHEMAS[name], [])
    for name, df in tables.items():
        df.to(SCHEMAS[name]).write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.fixture
def moved_by(spark, data_dir):
    """Return a plan runner that reports result rows, plus shuffle and output bytes per event."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        job = spark.sparkContext._jsc.parallelize([0], 1).countAsync()
        job.get()
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(job.jobIds()[0]).stageIds[0]

    def measure_plan(plan) -> SimpleNamespace:
        first_stage_id = run_marker_stage()
        rows = plan(spark, data_dir).toArrow()
        # In a long session, Spark quickly evicts skipped stages from its status store.
        retained_stage_ids = filter(
            tracker.getStageInfo, range(first_stage_id, run_marker_stage())
        )
        stages = [
            context.statusStore().lastStageAttempt(stage_id)
            for stage_id in retained_stage_ids
        ]
        return SimpleNamespace(
            rows=rows,
            shuffled=sum(stage.shuffleWriteBytes() for stage in stages) / EVENT_COUNT,
            written=sum(stage.outputBytes() for stage in stages) / EVENT_COUNT,
        )

    return measure_plan


def test_merge_with_retention_shuffles_full_events_once(moved_by):
    result = moved_by(maintenance.retain_live_store)
    assert len(result.rows) == EVENT_COUNT + STORED_COUNT
    assert result.shuffled < 500
    assert result.written < 1000


def test_reading_merged_history_does_not_shuffle_new_versions(moved_by):
    result = moved_by(history.merge_event_increment)
    assert len(result.rows) == EVENT_COUNT + STORED_COUNT
    assert sum(result.rows["is_new"].to_pylist()) == EVENT_COUNT
    assert result.shuffled < 500


def test_publish_batch_changes_shuffles_full_events_once(moved_by):
    result = moved_by(history.publish_batch_changes)
    assert len(result.rows) == EVENT_COUNT // 3 * 5
    assert result.shuffled < 400


def test_merge_writes_one_seen_ids_file_per_day(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [event(arrived=i % 10 * 86400, payment_id=f"PAY-{i}") for i in range(200)]
    merge_events(
        PaymentStore(spark, str(tmp_path)), events(spark, records), dimensions(spark)
    )
    assert len(list(tmp_path.glob("seen_ids/*/part-*"))) == 10


def test_event_time_stream_shuffles_full_events_once_per_batch(moved_by):
    result = moved_by(streams.stream_event_time_history)
    assert len(result.rows) == EVENT_COUNT
    assert result.shuffled < 800
