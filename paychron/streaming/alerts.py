"""Streaming alerts on gauge metrics: one notification on firing and one on resolution."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.operators import series
from paychron.operators.alerts import (
    HIGH_LATENCY,
    WORKER_KEY,
    AlertRule,
    apply_rules,
    mark_breach_runs,
)
from paychron.operators.ordered import KeyedOrder, build_hot_key_predicate, previous
from paychron.operators.rows import max_row_per_key, lookup, union_all
from paychron.schemas import DOUBLE, TIMESTAMP, METRIC_SAMPLES, STRING, build_schema
from paychron.sources.batch_table import BatchTable, Journal
from paychron.sources.writing import run_concurrently
from paychron.streaming.recall import bundle_frames, part, recall
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

WORKERS = build_schema(site=STRING, instance=STRING)
NOTIFICATIONS = build_schema(
    WORKERS, started_at=TIMESTAMP, state=STRING, notified_at=TIMESTAMP, reading=DOUBLE
)
# Per-worker state: only the latest sample and the start time of the run it belongs to.
LAST_SAMPLE = build_schema(sampled_at=TIMESTAMP, value=DOUBLE, started_at=TIMESTAMP)


class AlertStream:
    """Evaluates one gauge rule on a sample stream, with the same breach runs as batch alerting.

    Samples should arrive in time order. Notifications cannot be retracted, so a sample no newer
    than its worker's latest affects no run. It is written to `ignored` and counted in the log.
    """

    def __init__(self, spark: SparkSession, root: str, rule: AlertRule = HIGH_LATENCY):
        self.notices = BatchTable(spark, f"{root}/notices", NOTIFICATIONS)
        self.ignored = BatchTable(spark, f"{root}/ignored", METRIC_SAMPLES)
        self._journal = Journal(
            spark, f"{root}/journal", build_schema(WORKERS, LAST_SAMPLE)
        )
        self._spark = spark
        self._root = root
        self._rule = rule

    def start(
        self, samples: DataFrame, interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        gauge_df = series.filter_finite_samples(
            samples.where(F.col("metric") == self._rule.signal)
        )
        state_df = recall(
            gauge_df, self._journal.read_stream(), WORKER_KEY, LAST_SAMPLE.names
        )
        return start_foreach_batch(
            bundle_frames(samples=gauge_df, last=state_df),
            self._handle,
            self._root,
            interval,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        samples = part(batch_df, "samples")
        state_df = part(batch_df, "last")
        if samples.isEmpty():
            return
        watermarks = state_df.selectExpr(*WORKER_KEY, "sampled_at AS known_until")
        joined_df = lookup(
            samples,
            watermarks,
            WORKER_KEY,
            is_heavy=build_hot_key_predicate(samples, WORKER_KEY),
        )
        new_df = (
            joined_df.where("known_until IS NULL OR sampled_at > known_until")
            .groupBy(*WORKER_KEY, "sampled_at")
            .agg(F.max("reading").alias("value"))
            .selectExpr("*", "sampled_at AS started_at", "true AS is_new")
        )
        signal_df = union_all([state_df, new_df]).withColumn(
            "signal", F.lit(self._rule.signal)
        )
        ordered = KeyedOrder.of(
            apply_rules(signal_df, [self._rule]), WORKER_KEY, ["sampled_at"], samples
        )
        breach_runs = mark_breach_runs(ordered, start="started_at")
        latest_df = max_row_per_key(breach_runs.rows(), WORKER_KEY, LAST_SAMPLE.names)
        run_concurrently(
            self._spark,
            lambda: self.notices.write(_build_notifications(breach_runs), batch_id),
            lambda: self._journal.write(latest_df, batch_id),
            lambda: self._set_aside(
                joined_df.where("sampled_at <= known_until"), batch_id
            ),
        )

    def _set_aside(self, late_samples: DataFrame, batch_id: int) -> None:
        if count := late_samples.count():
            self.ignored.write(late_samples, batch_id)
            logger.warning(
                "batch %d: %d samples came too late to count", batch_id, count
            )


def _build_notifications(breach_runs: KeyedOrder) -> DataFrame:
    """Build a notification for each transition into or out of the firing state."""
    return (
        breach_runs.scan(before=previous(F.struct("is_firing", "started_at")))
        .rows()
        .selectExpr(
            "*",
            "if(is_firing, started_at, NULL) AS firing_since",
            "if(before.is_firing, before.started_at, NULL) AS was_firing_since",
        )
        .where("is_new AND firing_since IS DISTINCT FROM was_firing_since")
        .selectExpr(
            *WORKER_KEY,
            "stack(2, was_firing_since, 'resolved', firing_since, 'firing') AS (started_at, state)",
            "sampled_at AS notified_at",
            "value AS reading",
        )
        .where("started_at IS NOT NULL")
    )
