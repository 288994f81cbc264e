"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

The sketch uses a blocked layout: each hash selects a line, then one counter per row in that line.
Lines are grouped into fixed-size partitions. Each document block sends the non-zero counters of its
local sketch to those partitions, which sum the sketches and return each hash's minimum counter.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paychron.llm.routing import Route, gather

# A line index and its three counter indices fit in 31 bits.
ROWS = 3
COLUMN_BITS = 4
LINE_BITS = 19

# At this load factor, about 1% of hashes that occur once are falsely reported as repeated.
HASHES_PER_LINE = 3
BYTES_PER_WORD = 6

MAX_COUNT = np.iinfo(np.int16).max


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch that never underestimates, except that counts saturate at MAX_COUNT."""

    route: Route
    line_bits: int = LINE_BITS

    @classmethod
    def for_text(cls, text_bytes: int) -> "CountMin":
        """Create a sketch sized for one hash per word."""
        n_lines = max(1, math.ceil(text_bytes / BYTES_PER_WORD / HASHES_PER_LINE))
        return cls(
            Route.to(math.ceil(n_lines / 2**LINE_BITS)),
            min(LINE_BITS, n_lines.bit_length()),
        )

    @property
    def schema(self) -> str:
        return self.route.schema(cells="int", counts="smallint")

    def sketch(self, block_id: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the sparse sketch of one block from its sorted, distinct `hashes`."""
        cells = hashes & np.uint64(2 ** (self.line_bits + ROWS * COLUMN_BITS) - 1)
        counts = np.minimum(counts, MAX_COUNT).astype(np.int16)
        return self.route.scatter(
            block_id, hashes, cells=cells.astype(np.int32), counts=counts
        )

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge sketches and return per-block messages with corpus-wide estimates for their hashes."""
        return self.route.ask(sketches, _estimate_counts, "smallint")

    @staticmethod
    def estimates(messages: pa.Table) -> np.ndarray:
        return gather(messages)


def _estimate_counts(cells: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Sum the sketches of one partition and return the estimated count of each entry."""
    line_offsets = cells >> (ROWS * COLUMN_BITS) << COLUMN_BITS
    min_counts = np.full(len(cells), float(MAX_COUNT))
    for row in range(ROWS):
        counter_indices = line_offsets | (cells >> (row * COLUMN_BITS)) & (
            2**COLUMN_BITS - 1
        )
        np.minimum(
            min_counts,
            np.bincount(counter_indices, counts)[counter_indices],
            out=min_counts,
        )
    return pa.array(min_counts.astype(np.int16))
