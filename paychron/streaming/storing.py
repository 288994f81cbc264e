"""Write a stream of precomputed change rows to the payment store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paychron.sources.store import PaymentStore
from paychron.sources.writing import RetryPolicy
from paychron.streaming.running import (
    CONTINUOUS_MICRO_BATCH_INTERVAL,
    start_foreach_batch,
)


def store_changes(
    changes: DataFrame,
    store: PaymentStore,
    retry: RetryPolicy = RetryPolicy(),
    every: str = CONTINUOUS_MICRO_BATCH_INTERVAL,
) -> StreamingQuery:
    """Append each batch to the history and current tables, retrying both writes if either fails.

    If all attempts fail, the stream stops with the batch uncommitted, and a restart replays it.
    """
    return start_foreach_batch(
        changes,
        lambda batch_df, _: retry.run(store.append_changes, batch_df),
        store.root,
        every,
    )


class FaultInjectingStore(PaymentStore):
    """Simulates an outage by failing the next `outages` writes to the current table."""

    outages = 1

    def append_current(self, df: DataFrame) -> None:
        if self.outages:
            self.outages -= 1
            raise OSError("drill: the current table is unavailable")
        super().append_current(df)
