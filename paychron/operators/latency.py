"""End-to-end latency metrics: seconds from event time to processing time for each version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    seconds_between,
    utc_date,
)
from paychron.operators import quantiles
from paychron.operators.resolving import resolve_history
from paychron.schemas import VERSION_KEY
from paychron.sources.workspace import materialize

# SLA thresholds, in seconds.
P50_LIMIT_S = 5
P99_LIMIT_S = 30

# Upper bounds of the heat map's buckets, in seconds.
BUCKET_BOUNDS_S = (1, 2, 5, 10, 30, 60, 120)


def version_latencies(log: DataFrame) -> DataFrame:
    """Compute `latency_s` per version, excluding negative values caused by clock skew."""
    return _with_latency(
        resolve_history(log, ["source_system", "event_ts", "processed_ts"])
    )


def gauge(log: DataFrame) -> DataFrame:
    """Return the latest and maximum latency per source and minute."""
    last_latency = F.max(F.struct("processed_ts", "latency_s"))["latency_s"]
    return (
        version_latencies(log)
        .groupBy(
            "source_system", period_start("processed_ts", MINUTE).alias("minute_start")
        )
        .agg(
            F.count("*").alias("versions"),
            last_latency.alias("last_latency_s"),
            F.max("latency_s").alias("max_latency_s"),
        )
    )


def daily_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact percentiles per source and day and check them against the SLA."""
    processed_date = utc_date("processed_ts").alias("processed_date")
    latencies = materialize(
        version_latencies(log).select("source_system", processed_date, "latency_s")
    )
    ranks = quantiles.rank_within_groups(
        latencies, ["source_system", "processed_date"], "latency_s"
    )
    return ranks.agg(
        quantiles.size().alias("versions"),
        quantiles.median().alias("p50_s"),
        quantiles.nearest_rank(99).alias("p99_s"),
    ).withColumn(
        "sla_met", F.expr(f"p50_s <= {P50_LIMIT_S} AND p99_s <= {P99_LIMIT_S}")
    )


def stage_percentiles(events: DataFrame, log: DataFrame) -> DataFrame:
    """Compute latency percentiles for the source, transport and storage stages.

    Storage latency runs from processing to the first write of each version's open row. This library's
    own jobs stamp rows with processing time and report write durations in their counters instead.
    """
    upstream_durations = events.selectExpr(
        "source_system",
        "stack(2, 'source', double(ingestion_ts) - event_ts,"
        " 'transport', unix_micros(arrived_at) / 1000 - ingestion_ts) AS (stage, took_ms)",
    )
    first_write = F.min(F.struct("processed_at", "processed_ts")).alias("first")
    opening_writes = (
        log.where("effective_to IS NULL").groupBy(*VERSION_KEY).agg(first_write)
    )
    storage_ms = micros_between("first.processed_ts", "first.processed_at") / 1000
    durations = upstream_durations.union(
        opening_writes.select("source_system", F.lit("storage"), storage_ms)
    )
    return _duration_percentiles(durations, ["source_system", "stage"])


def span_percentiles(spans: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per job stage and hour, flagging the slowest stage.

    Spans are deduplicated and grouped by start hour. Unfinished or negative spans are excluded.
    """
    durations = spans.distinct().select(
        period_start("started_at", HOUR).alias("hour_start"),
        F.lower("stage").alias("stage"),
        (micros_between("started_at", "ended_at") / 1000).alias("took_ms"),
    )
    is_slowest = F.col("p99_ms") == F.max("p99_ms").over(
        Window.partitionBy("hour_start")
    )
    return _duration_percentiles(durations, ["hour_start", "stage"]).withColumn(
        "slowest", is_slowest
    )


def approx_percentiles(log: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles per source and overall within `rank_error`, using mergeable sketches."""
    # Merging sketches adds to their error, hence the tenfold margin.
    sketch = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], int(10 / rank_error))
    return (
        version_latencies(log)
        .rollup("source_system")
        .agg(
            (F.grouping("source_system") == 1).alias("is_total"),
            F.count("*").alias("versions"),
            sketch.alias("estimates"),
        )
        .where("versions > 0")
        .selectExpr(
            "if(is_total, 'all', 'source') AS scope",
            "if(is_total, 'ALL', source_system) AS source_system",
            "versions",
            "estimates[0] AS p50_s",
            "estimates[1] AS p95_s",
            "estimates[2] AS p99_s",
        )
    )


def histogram(log: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS_S) -> DataFrame:
    """Return counts and cumulative counts per source, hour and bucket, given ascending `bounds`."""
    bucket_index = sum((F.col("latency_s") > bound).cast("int") for bound in bounds)
    labels = F.lit([*map(str, bounds), "+Inf"])
    cumulative_window = Window.partitionBy("source_system", "hour_start").orderBy(
        "bucket_no"
    )
    return (
        version_latencies(log)
        .groupBy(
            "source_system",
            period_start("processed_ts", HOUR).alias("hour_start"),
            bucket_index.alias("bucket_no"),
        )
        .agg(F.count("*").alias("versions"))
        .select(
            "source_system",
            "hour_start",
            labels[F.col("bucket_no")].alias("bucket"),
            "versions",
            F.sum("versions").over(cumulative_window).alias("cumulative"),
        )
    )


def _with_latency(df: DataFrame) -> DataFrame:
    latency = seconds_between("event_ts", "processed_ts")
    return df.withColumn("latency_s", latency).where("latency_s >= 0")


def _duration_percentiles(durations: DataFrame, keys: Sequence[str]) -> DataFrame:
    return quantiles.rank_within_groups(
        materialize(durations.where("took_ms >= 0")), keys, "took_ms"
    ).agg(
        quantiles.size().alias("measurements"),
        *(
            quantiles.nearest_rank(percentile).alias(f"p{percentile}_ms")
            for percentile in (50, 95, 99)
        ),
    )
