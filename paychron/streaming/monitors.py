"""Streaming dashboard metrics: throughput per window and payments per status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.functions import money
from paychron.functions.times import MINUTE, SECOND
from paychron.operators.rows import union_all
from paychron.operators.traffic import count_per_slide, compute_sliding_rates
from paychron.operators.validation import validate
from paychron.schemas import TIMESTAMP, LONG, PAYMENT_KEY, STRING, TOTAL, build_schema
from paychron.sources.batch_table import BatchTable, Journal
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)

SLIDE_COUNTS = build_schema(slide_start=TIMESTAMP, events=LONG, rejected=LONG)
# Field order matters: a payment's current state is the max of this struct.
PAYMENT_STATE = build_schema(
    version=LONG, published_at=TIMESTAMP, status_normalized=STRING, amount_rub=STRING
)
COUNTED_STATES = build_schema(
    payment_id=STRING, source_system=STRING, counted=PAYMENT_STATE
)
STATUS_TOTALS = build_schema(
    source_system=STRING, status_normalized=STRING, payments=LONG, total_rub=TOTAL
)


class ThroughputStream:
    """Computes event and rejection rates over a sliding window.

    Each batch writes partial counts, which are summed on read. The query is stateless and has no
    watermark, so every row is counted regardless of partition lag.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width: timedelta = MINUTE,
        slide: timedelta = 15 * SECOND,
    ):
        if width % slide:
            raise ValueError("the width must be a multiple of the slide")
        self.counts = BatchTable(spark, f"{root}/counts", SLIDE_COUNTS)
        self._root = root
        self._width = width
        self._slide = slide

    def start(
        self, events: DataFrame, trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        def write_counts(batch_df: DataFrame, batch_id: int) -> None:
            self.counts.write(count_per_slide(batch_df, self._slide), batch_id)

        validated_df = validate(events).select("arrived_at", "is_valid")
        return start_foreach_batch(
            validated_df, write_counts, self._root, trigger_interval
        )

    def windows(self) -> DataFrame:
        """Return the metrics for every window as of the latest batch."""
        return compute_sliding_rates(self.counts.read(), self._width, self._slide)


class StatusTotalsStream:
    """Maintains payment counts and rouble totals per current status from the change feed.

    Streaming state holds each payment's latest state and the one already counted in the totals,
    which is fed back through a journal as in `recall`. Each batch adjusts the totals only for
    payments where the two differ.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.totals = BatchTable(spark, f"{root}/totals", STATUS_TOTALS)
        self._journal = Journal(spark, f"{root}/journal", COUNTED_STATES)
        self._root = root

    def start(
        self,
        change_feed: DataFrame,
        trigger_interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL,
    ) -> StreamingQuery:
        open_versions = change_feed.where("effective_to IS NULL").select(
            *PAYMENT_KEY, F.struct(*PAYMENT_STATE.names).alias("latest")
        )
        payment_states = (
            union_all([open_versions, self._journal.read_stream()])
            .groupBy(*PAYMENT_KEY)
            .agg(F.max("latest").alias("latest"), F.max("counted").alias("counted"))
        )
        changed_payments = payment_states.where("latest IS DISTINCT FROM counted")
        return start_foreach_batch(
            changed_payments, self._handle, self._root, trigger_interval
        )

    def _handle(self, changed_payments: DataFrame, batch_id: int) -> None:
        if changed_payments.isEmpty():
            return
        signed_states = changed_payments.selectExpr(
            "*", "stack(2, 1, latest, -1, counted) AS (sign, state)"
        )
        amount = F.coalesce(money.parse_amount("state.amount_rub"), F.lit(0))
        deltas = signed_states.where("state IS NOT NULL").select(
            "source_system",
            "state.status_normalized",
            F.col("sign").alias("payments"),
            (F.col("sign") * amount).alias("total_rub"),
        )
        totals = (
            union_all([self.totals.read_last(before=batch_id), deltas])
            .groupBy("source_system", "status_normalized")
            .agg(
                F.sum("payments").alias("payments"),
                money.sum_amounts("total_rub").alias("total_rub"),
            )
        )
        self.totals.write(totals.where("payments > 0"), batch_id)
        self._journal.write(
            changed_payments.withColumn("counted", F.col("latest")), batch_id
        )
