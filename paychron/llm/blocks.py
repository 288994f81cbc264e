"""Multi-pass corpus processing that shuffles arrays instead of one row per word.

Documents are hash-partitioned into blocks by id and text, so blocks are stable across passes and
after executor loss. Between passes, blocks send requests and receive responses through `routing`.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paychron.llm.runtime import prepare_workers

BLOCK_BYTES = 4 * 2**20

# A hash that occurs in every document is sent to its partition once per block, so this limit bounds
# the skew. Beyond 16 TiB of text, the block size grows instead of the block count.
MAX_BLOCKS = 2**22


class BlockPartitioner:
    """Hash-partitions `rows` into blocks of about `block_bytes` by the long column `place`.

    All passes of one query share a single shuffle of the rows.
    """

    def __init__(self, rows: DataFrame, text_bytes: int, block_bytes: int):
        prepare_workers(rows.sparkSession)
        self.count = min(max(1, math.ceil(text_bytes / block_bytes)), MAX_BLOCKS)
        self._rows = self.addressed(rows)

    def addressed(self, rows: DataFrame) -> DataFrame:
        block_id = F.pmod(F.xxhash64("place"), F.lit(self.count)).cast("int")
        return rows.withColumn("block", block_id).drop("place")

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Call `func(block_id, rows)` on each block, also passing its cogrouped `messages` if given."""

        def process_block(key: tuple, *tables: pa.Table) -> pa.Table:
            result = func(key[0].as_py(), *tables)
            pa.default_memory_pool().release_unused()
            return result

        # Re-alias the columns to avoid self-join ambiguity, since messages derive from the same rows.
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        if messages is None:
            return blocks.applyInArrow(
                lambda key, rows: process_block(key, rows), schema
            )
        cogrouped = blocks.cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, rows, msgs: process_block(key, rows, msgs), schema
        )
