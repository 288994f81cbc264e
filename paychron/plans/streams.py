"""Run each streaming job to completion by replaying an archived table in its original order."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paychron.functions.times import DAY, HOUR
from paychron.jobs import load, repair
from paychron.operators.lateness import ALLOWED_LATENESS, with_old_versions
from paychron.operators.reports import status_reconciliation
from paychron.operators.resolving import VERSION_SUMMARY, current_state, resolve_history
from paychron.operators.rows import union_all
from paychron.plans.history import FEED_ROW, FULL_VERSION, ROUTED_EVENT
from paychron.plans.inputs import LAST_LOAD, read_dimensions
from paychron.plans.intake import CONVERSION
from paychron.schemas import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    EXCHANGE_RATES,
    LOG_POSITION,
    MESSAGES,
    PAYMENT_KEY,
    VERSION_KEY,
)
from paychron.sources.logs import START_POSITIONS
from paychron.sources.replay import LogReplayer, chunk_index
from paychron.sources.store import PaymentStore
from paychron.sources.tables import read_folder, read_table
from paychron.sources.workspace import materialize, new_scratch_path
from paychron.streaming.alerts import AlertStream
from paychron.streaming.conversion import ConversionStream
from paychron.streaming.dedupe import DedupeStream
from paychron.streaming.event_time import EventTimeHistoryStream, LateEventRouter
from paychron.streaming.monitors import StatusTotalsStream, ThroughputStream
from paychron.streaming.payment_history import PaymentHistoryStream
from paychron.streaming.running import run_replay, running, start_parquet_sink
from paychron.streaming.storing import FaultInjectingStore, store_changes

ORIGINAL_ORDER = {
    "payment_messages": ARRIVAL_ORDER,
    "week_messages": ARRIVAL_ORDER,
    "payment_events": ARRIVAL_ORDER,
    "payment_history": ["processed_at"],
    "published_changes": ["published_at"],
    "metric_samples": ["sampled_at"],
}

# Split points for the raw feeds, which cover the three days after the last load.
DAILY = (LAST_LOAD + DAY, LAST_LOAD + 2 * DAY)
MIDWAY = datetime(2026, 4, 1, tzinfo=UTC)
STOP_AT = datetime(2026, 3, 31, 15, tzinfo=UTC)
REBUILT_AT = datetime(2026, 4, 5, 12, tzinfo=UTC)


def stream_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the raw messages and return the stored history."""
    return _run_main_job(spark, data_dir).store.history().selectExpr(*FULL_VERSION)


def publish_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the opening and closing records from its change feed."""
    return _run_main_job(spark, data_dir).store.published().selectExpr(*FEED_ROW)


def live_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return throughput and log-to-commit latency per micro-batch.

    The whole table is appended to the log at once, so later batches reflect backlog wait time.
    """
    counters = _run_main_job(spark, data_dir).store.counters.read()
    return counters.selectExpr("batch_id", "* EXCEPT (batch_id)")


def live_store_report(
    spark: SparkSession, data_dir: str, report_at: Sequence[datetime] = DAILY
) -> DataFrame:
    """Reconcile the running main job's tables and change feed by status, daily and at the end."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_messages", report_at)
    job = PaymentHistoryStream(spark, root, partial(read_dimensions, spark, data_dir))
    reports = []
    with running(replayer.start(job.start)) as query:
        while replayer.append_portion():
            query.processAllAvailable()
            snapshot = PaymentStore(spark, root).committed()
            report = status_reconciliation(
                snapshot.history_log(), snapshot.current_log(), snapshot.published()
            )
            reports.append(
                materialize(report.selectExpr(f"{len(reports) + 1} AS report_no", "*"))
            )
    return union_all(reports)


def stream_from_rebuilt_tables(
    spark: SparkSession, data_dir: str, rebuilt_at: datetime = REBUILT_AT
) -> DataFrame:
    """Rebuild the tables from a week's log up to `rebuilt_at`, then resume streaming from them."""
    root, replayer = _prepare_replay(spark, data_dir, "week_messages", [rebuilt_at])
    replayer.append_portion()
    initial_messages = replayer.log.read_all(spark)
    load.rebuild(initial_messages, read_dimensions(spark, data_dir), root)
    replayer.log.note_as_read(initial_messages, root)

    job = PaymentHistoryStream(spark, root, partial(read_dimensions, spark, data_dir))
    replayer.append_portion()
    with running(replayer.start(job.start, root)):
        pass
    return job.store.history().selectExpr(*FULL_VERSION)


def stream_with_late_correction(
    spark: SparkSession,
    data_dir: str,
    id_memory: timedelta = 12 * HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_ends: Sequence[datetime] = DAILY,
) -> DataFrame:
    """Run the main job with late events routed to a side output, then backfill them in batch."""
    _, replayer = _prepare_replay(
        spark, data_dir, "payment_messages", batch_ends, whole_portions=True
    )
    store = PaymentStore.working_copy(spark, "corrected")
    load_dimensions = partial(read_dimensions, spark, data_dir)
    options = {"id_memory": id_memory, "divert_after": lateness}
    run_replay(
        replayer,
        PaymentHistoryStream(spark, store.root, load_dimensions, **options).start,
    )
    replaced = repair.backfill_late_events(store, store.late.read(), load_dimensions())
    columns = [*VERSION_SUMMARY, "merchant_category", "field_hash"]
    return with_old_versions(resolve_history(store.history_log(), columns), replaced)


def resume_payment_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Simulate a failover by restarting the main job, then count each payment's versions."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_messages", [stop_at])

    def run_next_chunk() -> PaymentHistoryStream:
        job = PaymentHistoryStream(
            spark, root, partial(read_dimensions, spark, data_dir)
        )
        replayer.append_portion()
        with running(replayer.start(job.start)):
            return job

    history_by_payment = run_next_chunk().store.history_log().groupBy(*PAYMENT_KEY)
    counts_before_stop = materialize(
        history_by_payment.agg(
            F.count_distinct("version").alias("versions_before_stop")
        )
    )
    store = run_next_chunk().store
    version_counts = (
        resolve_history(store.history_log(), [*PAYMENT_KEY, "effective_to"])
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.expr("count(*) AS history_versions"),
            F.expr("count_if(effective_to IS NULL) AS open_versions"),
        )
    )
    state_columns = [
        *VERSION_KEY,
        "event_type",
        "status_normalized",
        "event_ts",
        "amount_rub",
    ]
    return (
        current_state(store.current_log(), state_columns)
        .join(version_counts, PAYMENT_KEY, "full")
        .join(counts_before_stop, PAYMENT_KEY, "left")
        .fillna({"versions_before_stop": 0})
    )


def stream_start_position(
    spark: SparkSession, data_dir: str, started_at: datetime = MIDWAY
) -> DataFrame:
    """Compare messages consumed per partition when starting from the earliest or latest offsets."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_messages", [started_at])

    def start_reader(start_mode: str):
        messages = replayer.log.read(spark, f"{root}/{start_mode}", start_mode)
        return running(
            start_parquet_sink(
                messages, f"{root}/{start_mode}/messages", f"{root}/{start_mode}"
            )
        )

    def read_consumed_messages(start_mode: str) -> DataFrame:
        messages = read_folder(spark, f"{root}/{start_mode}/messages", MESSAGES)
        return messages.withColumn("start_mode", F.lit(start_mode))

    replayer.append_portion()
    with start_reader("earliest"), start_reader("latest"):
        replayer.append_portion()
    consumed_messages = union_all(map(read_consumed_messages, START_POSITIONS))
    return consumed_messages.groupBy("start_mode", "log_partition").agg(
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream's valid events by payment and event ID with a 24-hour TTL."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_events")
    job = DedupeStream(spark, root)
    run_replay(replayer, job.start)
    payload_columns = ["event_ts", "amount", "status"]
    return job.accepted.read().select(
        *LOG_POSITION, "arrived_at", *EVENT_KEY, *payload_columns
    )


def stream_store_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write change rows with an injected partial write failure, then count the stored versions."""
    splits = [LAST_LOAD - 30 * DAY, LAST_LOAD - DAY]
    root, replayer = _prepare_replay(
        spark, data_dir, "payment_history", splits, whole_portions=True
    )
    store = FaultInjectingStore(spark, root)
    run_replay(replayer, partial(store_changes, store=store))
    version_counts = (
        resolve_history(store.history_log(), [*PAYMENT_KEY, "effective_to"])
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count("effective_to").alias("closed_versions"),
        )
    )
    max_version = F.max("version").alias("current_version")
    current_versions = store.current_log().groupBy(*PAYMENT_KEY).agg(max_version)
    return version_counts.join(current_versions, PAYMENT_KEY, "left")


def stream_route_late(
    spark: SparkSession, data_dir: str, batch_ends: Sequence[datetime] = DAILY
) -> DataFrame:
    """Split a stream into on-time and late events using a ten-minute watermark and return both."""
    root, replayer = _prepare_replay(
        spark, data_dir, "payment_events", batch_ends, whole_portions=True
    )
    router = LateEventRouter(spark, root)
    run_replay(replayer, router.start)
    routed_events = router.on_time.read().union(router.late.read())
    return routed_events.withColumn("event_ts", F.timestamp_millis("event_ts")).select(
        *ROUTED_EVENT
    )


def stream_event_time_history(
    spark: SparkSession, data_dir: str, batch_ends: Sequence[datetime] = DAILY
) -> DataFrame:
    """Build history in event-time order, routing events behind the watermark to a side output."""
    root, replayer = _prepare_replay(
        spark, data_dir, "payment_events", batch_ends, whole_portions=True
    )
    job = EventTimeHistoryStream(spark, root, partial(read_dimensions, spark, data_dir))
    run_replay(replayer, job.start)
    job.finish()
    return job.store.history([*VERSION_SUMMARY, "merchant_category"])


def stream_rate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming currency conversion while appending exchange rates one day at a time."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_events", DAILY)
    rates = read_table(spark, data_dir, "exchange_rates")
    rates_path = f"{root}/rates"
    job = ConversionStream(
        spark, root, partial(read_folder, spark, rates_path, EXCHANGE_RATES)
    )
    with running(replayer.start(job.start)) as query:
        for day_index in range(len(DAILY) + 1):
            daily_rates = rates.where(chunk_index("valid_from", DAILY) == day_index)
            daily_rates.write.parquet(rates_path, mode="append")
            replayer.append_portion()
            query.processAllAvailable()
    return job.converted.read().select(*LOG_POSITION, *CONVERSION)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the throughput job and return event and rejection rates per one-minute sliding window."""
    root, replayer = _prepare_replay(spark, data_dir, "payment_events")
    job = ThroughputStream(spark, root)
    run_replay(replayer, job.start)
    return job.windows()


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the change feed and return payment counts and RUB totals by current status."""
    splits = [LAST_LOAD - DAY]
    root, replayer = _prepare_replay(
        spark, data_dir, "published_changes", splits, whole_portions=True
    )
    job = StatusTotalsStream(spark, root)
    run_replay(replayer, job.start)
    return job.totals.read_last()


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the latency gauge stream and return the firing and resolved alert notifications."""
    root, replayer = _prepare_replay(spark, data_dir, "metric_samples")
    job = AlertStream(spark, root)
    run_replay(replayer, job.start)
    return job.notices.read().drop("batch_id")


def _prepare_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    splits: Sequence[datetime] = (),
    whole_portions: bool = False,
) -> tuple[str, LogReplayer]:
    """Return a new job root path and a replayer for `table`."""
    source_df = read_table(spark, data_dir, table)
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/job", LogReplayer(
        source_df, scratch_dir, ORIGINAL_ORDER[table], splits, whole_portions
    )


def _run_main_job(spark: SparkSession, data_dir: str) -> PaymentHistoryStream:
    root, replayer = _prepare_replay(spark, data_dir, "payment_messages")
    job = PaymentHistoryStream(spark, root, partial(read_dimensions, spark, data_dir))
    run_replay(replayer, job.start)
    return job
