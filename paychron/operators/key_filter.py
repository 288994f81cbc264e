"""Filter out non-matching rows before a shuffle.

`KeyBloomFilter` is a Bloom filter stored as a small DataFrame. It has no false negatives but allows
some false positives, so matching rows still need an exact join or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.sources.workspace import materialize

ROWS_PER_WORD = 8
# Caps the broadcast size. Larger inputs get more false positives, affecting speed but not results.
MAX_WORDS = 2**20

_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


@dataclass(frozen=True, eq=False)
class KeyBloomFilter:
    """Bloom filter where each key sets three bits in one of `size` words. Null keys are equal."""

    keys: Sequence[str]
    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], at_least: int = 1
    ) -> KeyBloomFilter:
        """Build a filter from keys with a row count of `at_least` or more. Triggers Spark jobs."""
        size = min(MAX_WORDS, rows.count() // ROWS_PER_WORD + 1)
        hashes = rows.select(F.xxhash64(*keys).alias("_hash"))
        if at_least > 1:
            hashes = hashes.groupBy("_hash").count().where(F.col("count") >= at_least)
        words = hashes.groupBy(F.pmod("_hash", F.lit(size)).alias("_word"))
        return cls(
            keys, materialize(words.agg(F.expr(f"bit_or({_BITS}) AS _bits"))), size
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows)[0]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        probed = (
            rows.withColumn("_hash", F.xxhash64(*self.keys))
            .withColumn("_word", F.pmod("_hash", F.lit(self.size)))
            .join(F.broadcast(self.words), "_word", "left")
        )
        is_candidate = F.expr(f"(({_BITS}) & ~coalesce(_bits, 0L)) = 0")
        return probed.where(is_candidate).select(rows.columns), probed.where(
            ~is_candidate
        ).select(rows.columns)
