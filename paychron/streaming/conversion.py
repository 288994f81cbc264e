"""Streaming currency conversion with exchange rates that are updated while the job runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paychron.operators.enrichment import convert_amounts
from paychron.operators.validation import valid_events
from paychron.schemas import AMOUNT, EVENTS, RATE, STRING, build_schema
from paychron.sources.batch_table import BatchTable
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)

CONVERTED_EVENTS = build_schema(
    EVENTS,
    amount_original=AMOUNT,
    exchange_rate=RATE,
    rate_source=STRING,
    amount_rub=AMOUNT,
)


class ConversionStream:
    """Converts each valid event's amount at the latest rate published as of its arrival time.

    Rates are reloaded for every micro-batch and matched with an as-of join on arrival time, so they
    are never stale and processing a backlog produces the same amounts as processing live.
    """

    def __init__(
        self, spark: SparkSession, root: str, load_rates: Callable[[], DataFrame]
    ):
        self.converted = BatchTable(spark, f"{root}/converted", CONVERTED_EVENTS)
        self._root = root
        self._load_rates = load_rates

    def start(
        self, events: DataFrame, interval: str = CONTINUOUS_MICRO_BATCH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(
            valid_events(events), self._handle, self._root, interval
        )

    def _handle(self, events: DataFrame, batch_id: int) -> None:
        converted_df = convert_amounts(
            events, self._load_rates(), as_of=F.col("arrived_at")
        )
        self.converted.write(converted_df, batch_id)
