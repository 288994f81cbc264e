from datetime import timedelta

import pytest

from paychron.operators.dedupe import DEDUP_TTL, flag_duplicates
from paychron.operators.resolving import resolve_history
from paychron.operators.versioning import (
    build_history,
    build_change_rows,
    classify,
    extend_history,
    get_head_versions,
)
from paychron.schemas import EVENT_ORDER, HISTORY, VERSION_KEY
from tests import model
from tests.model import collect_versions
from tests.support import (
    HOUR_S,
    at,
    create_enriched_events,
    event,
    events,
    history,
    collect_tuples,
    values,
    version,
)


def test_lifecycles(spark):
    cases = {
        "new payment": ("e1:A", "A"),
        "status changes": ("e1:A e2:B e3:C", "ABC"),
        "repeated id": ("e1:A e1:A", "A"),
        "repeated id with other content": ("e1:A e1:B", "A"),
        "repeated content": ("e1:A e2:B e3:B", "AB"),
        "content comes back": ("e1:A e2:A e3:B e4:A", "ABA"),
        "id that made no version": ("e1:A e2:A e3:B e2:A", "AB"),
    }
    records = [
        event(step[:2], arrived=i, payment_id=name, status=step[-1])
        for name, (steps, _) in cases.items()
        for i, step in enumerate(steps.split())
    ]
    history_df = build_history(create_enriched_events(spark, records))
    assert collect_tuples(
        history_df, "payment_id", "version", "status_normalized", "is_current"
    ) == sorted(
        (name, version_number, status, int(version_number == len(expected_statuses)))
        for name, (_, expected_statuses) in cases.items()
        for version_number, status in enumerate(expected_statuses, 1)
    )


def test_out_of_order_event_inverts_validity_interval_only_in_arrival_order(spark):
    event_times = {"B": 3, "A": 0, "C": 300}
    events_df = create_enriched_events(
        spark,
        [
            event(name, 400, seconds, status=name)
            for name, seconds in event_times.items()
        ],
    )
    columns = ["version", "event_id", "effective_from", "effective_to"]
    assert collect_tuples(build_history(events_df), *columns) == [
        (1, "B", at(3), at(0)),
        (2, "A", at(0), at(300)),
        (3, "C", at(300), None),
    ]
    assert collect_tuples(build_history(events_df, EVENT_ORDER), *columns) == [
        (1, "A", at(0), at(3)),
        (2, "B", at(3), at(300)),
        (3, "C", at(300), None),
    ]


def test_history_matches_reference_model(spark, either_path):
    records = model.generate_random_events(seed=1)
    events_df = create_enriched_events(spark, records)
    deduplicated = model.accepted(records)
    by_event_time = sorted(deduplicated, key=lambda record: record["event_ts"])
    assert collect_versions(build_history(events_df)) == model.versions(deduplicated)
    assert collect_versions(build_history(events_df, EVENT_ORDER)) == model.versions(
        by_event_time
    )


def test_classification_labels_match_history(spark, either_path):
    records = model.generate_random_events(seed=2)
    deduplicated = model.accepted(records)
    labels = collect_tuples(
        classify(create_enriched_events(spark, records)),
        *VERSION_KEY,
        "event_id",
        "outcome"
    )
    assert len(labels) == len(records)
    assert sum(label[-1] != "id_duplicate" for label in labels) == len(deduplicated)
    assert [label[:4] for label in labels if label[-1] == "new_version"] == [
        row[:4] for row in model.versions(deduplicated)
    ]


def test_change_rows_round_trip_to_history(spark):
    records = model.generate_random_events(seed=3)
    expected = model.versions(model.accepted(records))
    changes_df = build_change_rows(
        build_history(create_enriched_events(spark, records))
    )
    assert changes_df.count() == 2 * len(expected) - len({row[:2] for row in expected})
    assert collect_versions(resolve_history(changes_df.union(changes_df))) == expected


def test_closes_head_version_even_if_already_closed_or_future_dated(spark):
    history_df = history(spark, [version(1, 0), version(7, 50, end=60, written=9999)])
    incoming_df = create_enriched_events(spark, [event(arrived=100, happened=40)])
    changes_df = build_change_rows(
        extend_history(get_head_versions(history_df, incoming_df), incoming_df)
    )
    merged_df = resolve_history(history_df.union(changes_df.select(*HISTORY.names)))
    assert collect_tuples(merged_df, "version", "effective_to") == [
        (1, None),
        (7, at(40)),
        (8, None),
    ]


def test_rejected_duplicates_do_not_reset_dedup_ttl(spark):
    hours = [0, 14, 28, 42, 52, 52]
    flagged_df = flag_duplicates(
        events(spark, [event(arrived=hour * HOUR_S) for hour in hours])
    )
    assert values(flagged_df, "accepted") == [True, False, True, False, True, False]
    assert values(flagged_df, "remembered_since") == [
        at(h * HOUR_S) for h in [0, 0, 28, 28, 52, 52]
    ]


@pytest.mark.parametrize(
    "memory, max_listed",
    [(DEDUP_TTL, 1000), (timedelta(hours=7), 5)],
    ids=["listed", "crowded"],
)
def test_dedup_ttl_expiry_matches_reference_model(
    spark, small_slices, memory, max_listed
):
    records = model.generate_random_events(seed=4)
    flagged_df = flag_duplicates(events(spark, records), memory, max_listed=max_listed)
    accepted_offsets = {
        record["log_offset"] for record in model.accepted(records, memory)
    }
    assert values(flagged_df, "accepted") == [
        record["log_offset"] in accepted_offsets for record in records
    ]
