import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paychron import schemas
from paychron.jobs.load import rebuild
from paychron.jobs.merge import copy_history, merge_events
from paychron.operators.dedupe import DEDUP_TTL
from paychron.sources.batch_table import Journal
from paychron.sources.logs import FileLog
from paychron.sources.replay import LogReplayer
from paychron.sources.writing import RetryPolicy
from paychron.streaming.alerts import AlertStream
from paychron.streaming.conversion import ConversionStream
from paychron.streaming.dedupe import DedupeStream
from paychron.streaming.event_time import EventTimeHistoryStream
from paychron.streaming.monitors import StatusTotalsStream, ThroughputStream
from paychron.streaming.payment_history import PaymentHistoryStream
from paychron.streaming.running import run_replay, running, start_parquet_sink
from paychron.streaming.storing import FaultInjectingStore, store_changes
from tests import model
from tests.model import collect_versions
from tests.support import (
    HOUR_S,
    at,
    dimensions,
    event,
    events,
    create_df,
    history,
    with_offsets,
    read_json_records,
    message,
    quote,
    sample,
    collect_tuples,
    values,
    version,
)


def create_batched_replay(df, tmp_path, split_seconds, clock="arrived_at"):
    """Create a replay split into micro-batches at the given time offsets, in seconds."""
    return LogReplayer(
        df, str(tmp_path / "replay"), [clock], list(map(at, split_seconds)), True
    )


def messages(spark, records):
    return create_df(spark, schemas.MESSAGES, map(message, with_offsets(records)))


def test_history_stream_matches_reference_model(spark, tmp_path, small_slices):
    records = model.generate_random_events(seed=12)
    replay = create_batched_replay(
        messages(spark, records), tmp_path, [20 * HOUR_S, 70 * HOUR_S]
    )
    job = PaymentHistoryStream(spark, str(tmp_path / "job"), lambda: dimensions(spark))
    run_replay(replay, job.start)

    expected = model.versions(model.accepted(records, DEDUP_TTL))
    assert collect_versions(job.store.history()) == expected
    assert (
        job.store.published().count() == 2 * len(expected) - job.store.current().count()
    )


def generate_lagging_partition_events(hours_behind):
    """Generate duplicates around the 24-hour TTL, tagging each event with its delivery hour."""
    lagging_arrivals = [
        (0, "a"),
        (1, "b"),
        (23.6, "a"),
        (24, "a"),
        (24.5, "b"),
        (47, "a"),
    ]
    records = [
        event(
            event_id,
            hour * HOUR_S,
            status=str(hour),
            log_partition=1,
            hour=hour + hours_behind,
        )
        for hour, event_id in lagging_arrivals
    ]
    for hour in [0, 2, 23, 25, 49, 52, 73, 75, 120]:
        on_time_event = event("c", hour * HOUR_S, status=str(hour), payment_id="PAY-2")
        records.append(on_time_event | {"hour": hour})
    return with_offsets(records)


def create_arrival_order_replay(df, records, tmp_path, hours_behind):
    """Create a replay ordered by delivery `hour`, with lagging duplicates in later batches."""
    hours = F.lit([float(record["hour"]) for record in records])
    hour = F.get(hours, F.col("log_offset").cast("int"))
    delivered_at = F.timestamp_seconds(at(0).timestamp() + hour * HOUR_S)
    split_seconds = [(hour + hours_behind) * HOUR_S for hour in (23.5, 24.4)]
    return create_batched_replay(
        df.withColumn("delivered_at", delivered_at),
        tmp_path,
        split_seconds,
        "delivered_at",
    )


@pytest.mark.parametrize("hours_behind", [2, 50])
def test_partition_lag_does_not_affect_results(spark, tmp_path, hours_behind):
    records = generate_lagging_partition_events(hours_behind)
    accepted = model.accepted(records, DEDUP_TTL)
    history_job = PaymentHistoryStream(
        spark, str(tmp_path / "main"), lambda: dimensions(spark)
    )
    dedupe_job = DedupeStream(spark, str(tmp_path / "dedupe"))
    throughput_job = ThroughputStream(spark, str(tmp_path / "traffic"))
    for i, (job, create_input) in enumerate(
        [(history_job, messages), (dedupe_job, events), (throughput_job, events)]
    ):
        replay = create_arrival_order_replay(
            create_input(spark, records), records, tmp_path / str(i), hours_behind
        )
        run_replay(replay, job.start)

    assert collect_versions(history_job.store.history()) == model.versions(accepted)
    assert values(dedupe_job.accepted.read(), "log_offset") == sorted(
        r["log_offset"] for r in accepted
    )
    assert throughput_job.windows().agg(F.sum("events")).first()[0] == 4 * len(records)


def test_unversioned_event_ids_are_deduplicated_across_batch_and_streaming_jobs(
    spark, tmp_path
):
    def create_duplicates(seconds, *event_ids):
        return [
            event(event_id, seconds, status="would make a version")
            for event_id in event_ids
        ]

    root = str(tmp_path / "job")
    dims = dimensions(spark)
    rebuild(messages(spark, [event("e1"), event("rebuilt", 1)]), dims, root)
    live_events = [
        event("streamed", 2),
        event("e2", 3, status="SETTLED"),
        *create_duplicates(4, "rebuilt"),
    ]
    replay = create_batched_replay(
        messages(spark, live_events + create_duplicates(9, "merged")), tmp_path, [9]
    )
    job = PaymentHistoryStream(spark, root, lambda: dims)
    with running(replay.start(job.start)) as query:
        replay.append_portion()
    batch_events = [
        event("merged", 5, status="SETTLED"),
        *create_duplicates(6, "rebuilt", "streamed"),
    ]
    merge_events(job.store, events(spark, batch_events), dims)
    run_replay(replay, job.start)

    assert values(job.store.history(), "event_id", by=["version"]) == ["e1", "e2"]
    assert collect_tuples(job.store.published(), "version", "amount_rub") == [
        (1, "1500.0"),
        (2, "1500.0"),
    ]
    source_progress = (
        source for progress in query.recentProgress for source in progress.sources
    )
    assert sum(
        s.numInputRows for s in source_progress if "replay" in s.description
    ) == len(live_events)


def test_partially_failed_batch_replays_unchanged_and_next_batch_uses_new_rates(
    spark, tmp_path
):
    records = [
        event(f"e{i}", arrived=i, status=f"S{i}", currency="USD") for i in range(3)
    ]
    replay = create_batched_replay(
        messages(spark, [*records, event(amount="-1")]), tmp_path, [2]
    )

    def create_job(rate, **options):
        dims = dimensions(spark, [quote("USD", rate)])
        return PaymentHistoryStream(
            spark, str(tmp_path / "job"), lambda: dims, **options
        )

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_replay(
            replay,
            create_job(
                "2", retry=RetryPolicy(attempts=1), feed_sinks=[lambda df: 1 / 0]
            ).start,
        )
    job = create_job("3")
    assert not job.store.history_log().isEmpty()
    tables = job.store.committed().tables()
    assert all(df.isEmpty() for name, df in tables.items() if name != "dead_letters")
    run_replay(replay, job.start)

    assert collect_tuples(
        job.store.history(), "version", "amount_rub", "effective_to"
    ) == [
        (1, Decimal(3000), at(1)),
        (2, Decimal(3000), at(2)),
        (3, Decimal(4500), None),
    ]
    feed = read_json_records(tmp_path / "job" / "feed")
    assert all(list(record) == schemas.FEED_RECORD.names for record in feed)
    assert [(record["version"], record["effective_to"] is None) for record in feed] == [
        (1, True),
        (1, False),
        (2, True),
        (2, False),
        (3, True),
    ]
    assert collect_tuples(job.store.dead_letters().distinct(), "original_offset") == [
        (3,)
    ]


def test_history_stream_resumes_from_versions_written_by_batch_jobs(spark, tmp_path):
    store = copy_history(history(spark, [version(1, 0)]), str(tmp_path / "job"))
    records = [
        event("PAY-1/1", arrived=8, status="resent"),
        event("new", 9),
        event("newer", 30),
    ]
    replay = create_batched_replay(messages(spark, records), tmp_path, [30])
    job = PaymentHistoryStream(spark, store.root, lambda: dimensions(spark))
    with running(replay.start(job.start)):
        replay.append_portion()

    store.append_history(history(spark, [version(3, 20)]))
    job.adopt_stored_history()
    run_replay(replay, job.start)
    event_ids = values(store.history(), "event_id", by=["version"])
    assert event_ids == ["PAY-1/1", "new", "PAY-1/3", "newer"]


def test_history_stream_fails_when_outputs_exist_without_checkpoint(spark, tmp_path):
    (tmp_path / "counters").mkdir()
    job = PaymentHistoryStream(spark, str(tmp_path), lambda: dimensions(spark))
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.start(messages(spark, []))


def test_dedup_state_survives_journal_cleanup_and_restart_until_ttl(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Journal, "KEPT_ENTRIES", 1)
    records = [event(f"old-{i}") for i in range(20)]
    records += [event("again", arrived=hour * HOUR_S) for hour in [0, 14, 24, 47, 200]]
    replay = create_batched_replay(
        events(spark, [*records, event("other", arrived=1)]), tmp_path, [1, 2]
    )
    for num_batches in (2, 1):
        job = DedupeStream(spark, str(tmp_path / "job"))
        with running(replay.start(job.start)) as query:
            for _ in range(num_batches):
                replay.append_portion()
                query.processAllAvailable()
        assert not (tmp_path / "job" / "journal" / "batch_id=0").exists()

    accepted_times = values(
        job.accepted.read().where("event_id = 'again'"), "arrived_at"
    )
    assert accepted_times == [at(hour * HOUR_S) for hour in [0, 24, 200]]
    state_row_counts = [
        p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.numInputRows
    ]
    assert state_row_counts[0] > 20
    assert state_row_counts[-1] <= 2


def test_events_are_buffered_until_watermark_and_late_events_do_not_affect_state(
    spark, tmp_path
):
    records = [
        event("first", arrived=5000, happened=1000, status="A"),
        event("held", arrived=5000, happened=5000, status="A"),
        event("on the watermark", arrived=6000, happened=4400, status="B"),
        event("late", arrived=6000, happened=4399, status="C"),
        event("first", arrived=6000, happened=4500, status="D"),
        event("releases the others", arrived=7000, payment_id="PAY-2"),
        event("late", arrived=8000, happened=6900, status="C"),
    ]
    job = EventTimeHistoryStream(
        spark, str(tmp_path / "job"), lambda: dimensions(spark)
    )
    run_replay(
        create_batched_replay(events(spark, records), tmp_path, [6000, 7000, 8000]),
        job.start,
    )

    emitted_ids = ["first", "on the watermark", "held"]
    assert values(job.router.late.read(), "log_offset") == [3]
    assert values(job.store.history(), "event_id", by=["version"]) == emitted_ids
    final_ids = values(job.history(), "event_id", by=["payment_id", "version"])
    assert final_ids == [*emitted_ids, "late", "releases the others"]
    job.finish()
    assert (
        values(job.store.history(), "event_id", by=["payment_id", "version"])
        == final_ids
    )
    with pytest.raises(RuntimeError, match="no more"):
        job.start(events(spark, []))


def test_batch_is_not_lost_when_write_retries_are_exhausted(spark, tmp_path):
    history_df = history(spark, [version(1, 0), version(1, 0, end=5), version(2, 5)])
    replay = create_batched_replay(history_df, tmp_path, [], clock="processed_at")
    store = FaultInjectingStore(spark, str(tmp_path / "job"))
    retry = RetryPolicy(2, first_wait_s=0)
    store.outages = 3

    with pytest.raises(StreamingQueryException, match="unavailable"):
        run_replay(replay, lambda changes_df: store_changes(changes_df, store, retry))
    assert store.current_log().isEmpty()
    run_replay(replay, lambda changes_df: store_changes(changes_df, store, retry))
    assert store.history_log().count() == 4 * 3
    assert collect_tuples(store.history(), "version", "effective_to") == [
        (1, at(5)),
        (2, None),
    ]
    assert collect_tuples(store.current(), "version") == [(2,)]


@pytest.mark.parametrize(
    "first, consumed", [("latest", [1, 2]), ("earliest", [0, 1, 2])]
)
def test_starting_offsets_apply_only_to_first_run(spark, tmp_path, first, consumed):
    replay = create_batched_replay(
        messages(spark, [event(arrived=t) for t in range(3)]), tmp_path, [1, 2]
    )
    root = str(tmp_path / "job")
    output_path = str(tmp_path / "consumed")
    for starting_offsets in [first, "latest", "earliest"]:
        replay.append_portion()
        with running(
            start_parquet_sink(
                replay.log.read(spark, root, starting_offsets), output_path, root
            )
        ):
            pass
    assert values(spark.read.parquet(output_path), "log_offset") == consumed


def test_file_moved_into_log_is_read_regardless_of_modification_time(spark, tmp_path):
    messages_df = messages(spark, [event(), event()])
    messages_df.where("log_offset = 0").write.parquet(str(tmp_path / "staged"))
    messages_df.where("log_offset = 1").write.parquet(str(tmp_path / "log" / "present"))
    for file in (tmp_path / "staged").iterdir():
        os.utime(file, (0, at(-400 * 86400).timestamp()))
    root = str(tmp_path / "job")
    output_path = str(tmp_path / "consumed")
    stream_df = FileLog(str(tmp_path / "log")).read(spark, root)
    with running(start_parquet_sink(stream_df, output_path, root)) as query:
        query.processAllAvailable()
        (tmp_path / "staged").rename(tmp_path / "log" / "renamed")
    assert values(spark.read.parquet(output_path), "log_offset") == [0]


def test_window_counts_accumulate_across_batches(spark, tmp_path):
    records = [
        event(arrived=0),
        event(arrived=14, amount="0"),
        event(arrived=15),
        event(arrived=60),
    ]
    job = ThroughputStream(spark, str(tmp_path / "job"))
    run_replay(create_batched_replay(events(spark, records), tmp_path, [10]), job.start)
    expected_counts = [(2, 1), (3, 1), (3, 1), (3, 1), (2, 0), (1, 0), (1, 0), (1, 0)]
    assert collect_tuples(
        job.windows(), "window_start", "events", "rejected", "events_per_s"
    ) == [
        (at(start), n, rejected, n / 60)
        for start, (n, rejected) in zip(range(-45, 75, 15), expected_counts)
    ]


def test_running_jobs_pick_up_new_rates(spark, tmp_path):
    records = [event(f"e{i}", arrived=i, currency="USD", amount="2") for i in range(2)]

    def create_rising_rate_loader():
        return (dimensions(spark, [quote("USD", rate)]) for rate in ("3", "5")).__next__

    load_dimensions = create_rising_rate_loader()
    conversion_job = ConversionStream(
        spark, str(tmp_path / "plain"), lambda: load_dimensions().rates
    )
    run_replay(
        create_batched_replay(events(spark, records), tmp_path / "1", [1]),
        conversion_job.start,
    )
    assert values(conversion_job.converted.read(), "amount_rub") == [6, 10]
    history_job = PaymentHistoryStream(
        spark,
        str(tmp_path / "main"),
        create_rising_rate_loader(),
        refresh_every=timedelta(),
    )
    run_replay(
        create_batched_replay(messages(spark, records), tmp_path / "2", [1]),
        history_job.start,
    )
    assert values(history_job.store.history(), "amount_rub", by=["version"]) == [6, 10]


def test_status_totals_track_payment_status_transitions(spark, tmp_path):
    def create_open_version(seconds, payment_id, version_number, status, amount):
        key = {
            "payment_id": payment_id,
            "source_system": "ACQUIRING",
            "version": version_number,
        }
        attributes = {"status_normalized": status, "amount_rub": amount}
        return key | attributes | {"published_at": at(seconds)}

    feed = [
        create_open_version(0, "a", 1, "PENDING", "10"),
        create_open_version(0, "b", 2, "FAILED", "n/a"),
        create_open_version(1, "a", 2, "COMPLETED", "11"),
        create_open_version(1, "b", 1, "PENDING", "5"),
        create_open_version(1, "b", 3, "REFUNDED", "5") | {"effective_to": 1},
    ]
    job = StatusTotalsStream(spark, str(tmp_path / "job"))
    feed_df = create_df(spark, schemas.PUBLISHED_CHANGES, feed * 2)
    run_replay(
        create_batched_replay(feed_df, tmp_path, [1], clock="published_at"), job.start
    )
    columns = ["status_normalized", "payments", "total_rub"]
    assert collect_tuples(
        job.totals.read(), *columns, by=["batch_id", "status_normalized"]
    ) == [
        ("FAILED", 1, 0),
        ("PENDING", 1, 10),
        ("COMPLETED", 1, 11),
        ("FAILED", 1, 0),
    ]


def test_alerts_notify_once_when_breach_spans_batches(spark, tmp_path):
    readings = {
        0: 31,
        200: 32,
        300: 33,
        400: 34,
        500: 35,
        801: 36,
        1101: 37,
        1200: 30,
        1300: 99,
    }
    records = [
        sample("e2e_latency_seconds", t, float(value)) for t, value in readings.items()
    ]
    samples_df = create_df(spark, schemas.METRIC_SAMPLES, records * 2)
    job = AlertStream(spark, str(tmp_path / "job"))
    run_replay(
        create_batched_replay(
            samples_df, tmp_path, [250, 450, 1150], clock="sampled_at"
        ),
        job.start,
    )
    assert collect_tuples(
        job.notices.read(), "notified_at", "state", "started_at", "reading"
    ) == [
        (at(300), "firing", at(0), 33),
        (at(801), "resolved", at(0), 36),
        (at(1101), "firing", at(801), 37),
        (at(1200), "resolved", at(801), 30),
    ]


def test_alert_stream_routes_late_samples_to_ignored_table(spark, tmp_path):
    records = [sample("e2e_latency_seconds", seconds, 40.0) for seconds in (100, 50)]
    samples_df = create_df(spark, schemas.METRIC_SAMPLES, records)
    delivered_at = F.when(F.col("sampled_at") == at(50), at(200)).otherwise(at(100))
    job = AlertStream(spark, str(tmp_path / "job"))
    run_replay(
        create_batched_replay(
            samples_df.withColumn("sent", delivered_at), tmp_path, [150], "sent"
        ),
        job.start,
    )
    assert collect_tuples(job.ignored.read(), "sampled_at") == [(at(50),)]
