from paychron.operators import lateness
from tests import model
from tests.support import (
    at,
    create_enriched_events,
    event,
    events,
    history,
    collect_tuples,
    values,
    version,
)


def flag_late_events(spark, records):
    return lateness.flag_late(lateness.with_event_timestamp(events(spark, records)))


def test_only_events_strictly_behind_the_watermark_are_late(spark):
    records = [
        event(arrived=1000, happened=event_time)
        for event_time in [0, 900, 300, 299.999]
    ]
    assert collect_tuples(
        flag_late_events(spark, records), "watermark_at", "is_late", by=["log_offset"]
    ) == [
        (None, False),
        (at(-600), False),
        (at(300), False),
        (at(300), True),
    ]


def test_watermark_is_global_across_payments_and_partitions(spark):
    records = model.generate_random_events(seed=6)
    max_event_ts = 0
    late_offsets = []
    for record in sorted(records, key=model.arrival):
        if record["event_ts"] < max_event_ts - 600_000:
            late_offsets.append(record["log_offset"])
        max_event_ts = max(max_event_ts, record["event_ts"])
    assert values(
        flag_late_events(spark, records).where("is_late"), "log_offset"
    ) == sorted(late_offsets)


def test_late_events_sort_by_time_in_timeline_but_insert_after_highest_started_version(
    spark,
):
    history_df = history(
        spark, [version(1, 10, end=40), version(2, 40, end=20), version(4, 20)]
    )
    records = [
        event("first", 900, happened=5),
        event("tied", 901, happened=10),
        event("between", 902, happened=30),
        event("between", 903, happened=1),
        event("PAY-1/2", 904, happened=2),
        event("on time", 905, happened=100),
    ]
    late_df = lateness.find_new_late_events(
        create_enriched_events(spark, records), history_df, watermark=at(100)
    )
    timeline_ids = values(
        lateness.build_timeline(history_df, late_df), "event_id", by=["timeline_no"]
    )
    assert timeline_ids == ["first", "PAY-1/1", "tied", "PAY-1/4", "between", "PAY-1/2"]
    repaired_df = lateness.insert_late(history_df, late_df)
    assert collect_tuples(
        repaired_df, "version", "event_id", "old_version", "effective_to"
    ) == [
        (1, "first", None, at(10)),
        (2, "PAY-1/1", 1, at(10)),
        (3, "tied", None, at(40)),
        (4, "PAY-1/2", 2, at(20)),
        (5, "PAY-1/4", 4, at(30)),
        (6, "between", None, None),
    ]
