"""Event volume and processing outcome metrics. The input is typed, unvalidated events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from paychron.operators.enrichment import normalize
from paychron.operators.lateness import flag_late, with_event_timestamp
from paychron.operators.rows import union_all
from paychron.operators.validation import passes_all, valid_events
from paychron.operators.versioning import REQUIRED_COLUMNS, build_history
from paychron.schemas import ARRIVAL_ORDER, EVENT_KEY, PAYMENT_KEY
from paychron.sources.workspace import materialize

MAX_REJECT_PCT = 1

# Watermark delays to compare, in minutes.
CANDIDATE_LATENESS = (0, 1, 5, 10, 30, 60, 1440)

# HyperLogLog precision (lgConfigK): 2^14 registers give a standard error of 0.8%.
LATENESS_THRESHOLDS = 14


def compute_hourly_counters(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Count each hour's events by outcome: rejected, duplicate or new version."""
    outcomes = _compute_outcomes(_validate_and_hash(events, rates))
    return (
        outcomes.groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(is_valid) AS events_seen"),
            F.expr("count_if(NOT is_valid) AS rejected"),
            F.expr("count_if(is_valid) - count(version) AS duplicates"),
            F.expr("count(version) AS new_versions"),
        )
        .selectExpr(
            "*",
            "rejected / events_seen AS reject_ratio",
            "100 * (rejected / events_seen) AS reject_pct",
            f"100 * rejected > {MAX_REJECT_PCT} * events_seen AS over_limit",
        )
    )


def compute_rates_per_minute(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute raw, rejected, late, versioned and published records per second, for each minute."""
    validated = _validate_and_hash(events, rates)
    late_flags = flag_late(validated.where("is_valid"))
    outcomes = union_all(
        [_compute_outcomes(validated), late_flags.select("arrived_at", "is_late")]
    )
    count_exprs = {
        "raw": "count(is_valid)",
        "dead_letter": "count_if(NOT is_valid)",
        "late": "count_if(is_late)",
        "new_versions": "count(version)",
        "processed": "count(version) + count_if(version > 1)",
    }
    return outcomes.groupBy(
        period_start("arrived_at", MINUTE).alias("minute_start")
    ).agg(
        *(
            F.expr(f"({count}) / 60 AS {name}_per_s")
            for name, count in count_exprs.items()
        )
    )


def daily_load(events: DataFrame) -> DataFrame:
    """Compute each day's mean event rate and its peak minute, which drives capacity planning.

    The mean is over `covered_s`: the part of the day between the feed's first and last minute.
    """
    minute_counts = events.groupBy(
        period_start("arrived_at", MINUTE).alias("minute")
    ).count()
    daily_stats = minute_counts.groupBy(utc_date("minute").alias("arrival_date")).agg(
        F.expr("sum(count) AS events"),
        F.expr("min(unix_seconds(minute)) AS first_s"),
        F.expr("max(unix_seconds(minute)) + 60 AS last_s"),
        F.expr("max(count) / 60 AS peak_per_s"),
        F.expr("min_by(minute, struct(-count, minute)) AS peak_minute"),
    )
    global_window = Window.partitionBy()
    seconds_per_day = DAY // SECOND
    day_start = F.unix_date("arrival_date").cast("long") * seconds_per_day
    start = F.greatest(day_start, F.min("first_s").over(global_window))
    end = F.least(day_start + seconds_per_day, F.max("last_s").over(global_window))
    return daily_stats.withColumn("covered_s", end - start).selectExpr(
        "arrival_date",
        "events",
        "covered_s",
        "events / covered_s AS mean_per_s",
        "peak_per_s",
        "peak_minute",
    )


def lateness_profile(
    events: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_LATENESS
) -> DataFrame:
    """Count each source's valid events that would be late under each watermark delay."""
    valid = with_event_timestamp(valid_events(events))
    lateness = micros_between("event_ts", "watermark_at")
    late_counts = (
        F.count_if(lateness > to_micros(delay * MINUTE)).alias(str(delay))
        for delay in delay_minutes
    )
    return (
        flag_late(valid, lateness=timedelta(0), like=events)
        .groupBy("source_system")
        .agg(F.count("*").alias("events"), *late_counts)
        .unpivot(["source_system", "events"], None, "delay", "late")
        .selectExpr(
            "source_system",
            "int(delay) AS allowed_minutes",
            "late",
            "late / events AS late_share",
        )
    )


def compute_sliding_rates(
    counts: DataFrame, width: timedelta, slide: timedelta
) -> DataFrame:
    """Compute event and reject rates per sliding window by summing `count_per_slide` rows."""
    window = F.window(
        "slide_start", f"{width // SECOND} seconds", f"{slide // SECOND} seconds"
    )
    return (
        counts.groupBy(window)
        .agg(F.expr("sum(events) AS events"), F.expr("sum(rejected) AS rejected"))
        .selectExpr(
            "window.start AS window_start",
            "events",
            "rejected",
            f"events / {width // SECOND} AS events_per_s",
            "rejected / events AS reject_ratio",
        )
    )


def count_per_slide(validated: DataFrame, slide: timedelta) -> DataFrame:
    """Count validated events and rejects per slide interval. Counts are additive across batches."""
    return validated.groupBy(
        period_start("arrived_at", slide).alias("slide_start")
    ).agg(F.expr("count(*) AS events"), F.expr("count_if(NOT is_valid) AS rejected"))


def find_arrival_gaps(events: DataFrame, min_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Find periods of at least `min_gap` in which no events arrived.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    arrival are compared. That table is bounded at about 100,000 rows a year, regardless of volume.
    """
    buckets = events.groupBy(period_index("arrived_at", min_gap)).agg(
        F.min("arrived_at").alias("resumed_at"), F.max("arrived_at").alias("last_at")
    )
    gap_start = F.lag("last_at").over(Window.orderBy("resumed_at"))
    return (
        buckets.select(gap_start.alias("silent_from"), "resumed_at")
        .withColumn("silent_s", seconds_between("silent_from", "resumed_at"))
        .where(F.col("silent_s") >= min_gap.total_seconds())
    )


def active_payments(events: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate the distinct payments and event IDs among the valid events of each trailing window.

    HyperLogLog sketches are built once per hour, and only those are replicated across windows.
    """

    def build_sketch(keys: list[str]) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*keys), LATENESS_THRESHOLDS)

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))

    hourly = (
        valid_events(events)
        .groupBy(period_index("arrived_at", HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("events"),
            build_sketch(PAYMENT_KEY).alias("payments"),
            build_sketch(EVENT_KEY).alias("ids"),
        )
    )
    return (
        hourly.selectExpr(
            "*", f"explode(sequence(hour_no + 1, hour_no + {hours})) AS end_no"
        )
        .groupBy(
            F.timestamp_micros(F.col("end_no") * to_micros(HOUR)).alias("window_end")
        )
        .agg(
            F.sum("events").alias("events"),
            estimate_distinct("payments").alias("active_payments"),
            estimate_distinct("ids").alias("remembered_ids"),
        )
    )


def _validate_and_hash(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Validate and hash events once, materializing only the columns needed downstream."""
    flagged = events.withColumn("is_valid", passes_all().eqNullSafe(True))
    hashed = normalize(flagged, rates, keep=[*ARRIVAL_ORDER, "is_valid"])
    return materialize(hashed.select(*REQUIRED_COLUMNS, "is_valid"))


def _compute_outcomes(validated: DataFrame) -> DataFrame:
    versions = build_history(validated.where("is_valid")).select(
        "arrived_at", "version"
    )
    return union_all([validated.select("arrived_at", "is_valid"), versions])
