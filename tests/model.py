"""Sequential reference implementation of the versioning rules, and a random event generator."""

import random
from collections import defaultdict

from paychron.schemas import VERSION_KEY
from tests.support import HOUR_S, event, with_offsets, collect_tuples


def arrival(record):
    return record["arrived_at"], record["log_partition"], record["log_offset"]


def accepted(records, dedup_ttl=None):
    """Deduplicate by (payment, source, event id) in arrival order, with an optional key TTL."""
    last_accepted_at, deduplicated = {}, []
    for record in sorted(records, key=arrival):
        key = record["payment_id"], record["source_system"], record["event_id"]
        if key not in last_accepted_at or (
            dedup_ttl and record["arrived_at"] - last_accepted_at[key] >= dedup_ttl
        ):
            last_accepted_at[key] = record["arrived_at"]
            deduplicated.append(record)
    return deduplicated


def versions(records):
    """Return (payment, source, version, event id, start, end) per status change in ordered events."""
    changes_by_payment = defaultdict(list)
    for record in records:
        changes = changes_by_payment[record["payment_id"], record["source_system"]]
        if not changes or changes[-1]["status"] != record["status"]:
            changes.append(record)
    return sorted(
        (
            *payment_key,
            version,
            record["event_id"],
            record["event_ts"],
            next_record and next_record["event_ts"],
        )
        for payment_key, changes in changes_by_payment.items()
        for version, (record, next_record) in enumerate(
            zip(changes, [*changes[1:], None]), 1
        )
    )


def collect_versions(history_df):
    """Collect a history DataFrame as tuples in the format returned by `versions`."""
    timestamp_exprs = ["unix_millis(effective_from)", "unix_millis(effective_to)"]
    return collect_tuples(
        history_df, *VERSION_KEY, "event_id", *timestamp_exprs, by=VERSION_KEY
    )


def generate_random_events(seed, count=300, hours=120):
    """Generate events with timestamp ties, duplicate ids and content, and a hot key holding about half."""
    rng = random.Random(seed)

    def make_event():
        arrival_time = rng.randrange(hours) * HOUR_S + rng.choice([0, 0, 0.000001, 300])
        return event(
            event_id=f"e{rng.choice([0, rng.randrange(60), rng.randrange(60)])}",
            arrived=arrival_time,
            happened=arrival_time
            - rng.choice([0, 0, 300, 600, 900, 5 * HOUR_S, 60 * HOUR_S]),
            payment_id=rng.choice(["STUCK", f"PAY-{rng.randrange(40)}"]),
            source_system=rng.choice(["ACQUIRING"] * 5 + ["MOBILE_APP"]),
            status=rng.choice("AAB" if rng.random() < 0.8 else "ABC"),
            log_partition=rng.randrange(3),
        )

    return with_offsets([make_event() for _ in range(count)])
