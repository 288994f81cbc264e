"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Build a sketch of the word windows in each block of documents, and merge the sketches.
2. Group only the windows estimated to occur at least twice, to find their earliest document
   exactly. The sketch can only overestimate, so there are no false negatives.
3. Remove the words covered by duplicate windows in each block.

A block looks up each distinct window once, regardless of how many of its documents contain it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from paychron.llm.arrays import (
    to_list_array,
    from_raw_bytes,
    numbers,
    run_start_mask,
    whole,
)
from paychron.llm.blocks import BLOCK_BYTES, BlockPartitioner
from paychron.llm.count_min import CountMin
from paychron.llm.frames import pack_rows, row_hash, unpack_rows
from paychron.llm.routing import gather
from paychron.llm.words import WordIndex

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, "
    "kept_text string"
)
_NO_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    block_bytes: int = BLOCK_BYTES,
    sketch: CountMin | None = None,
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, `removed_spans` (zero-based, half-open word ranges) and
    `kept_text`. Words are removed with their trailing whitespace; all other text is preserved, and
    a null text stays null. Windows are matched against the original input, without normalization.

    Duplicates within one document or among rows with the same id are kept. Null ids sort last.
    Windows are identified by their hash partition plus 96 more hash bits, so the probability of
    any collision in 100 TB is below one in a billion. `block_bytes` and `sketch` affect only
    performance.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = pack_rows(docs, place=row_hash())
    blocks = BlockPartitioner(rows, text_bytes, block_bytes)
    sketch = sketch or CountMin.for_text(text_bytes)

    estimates = sketch.merge(
        blocks.apply(partial(_sketch_block, width, sketch), sketch.schema)
    )
    request_schema = sketch.route.schema(
        window="int", low="int", high="long", holder="long"
    )
    requests_df = blocks.apply(
        partial(_scatter_candidate_windows, width, sketch), request_schema, estimates
    )
    responses_df = sketch.route.ask(requests_df, _find_cross_block_duplicates, "int")
    row_field = rows.schema["row"]
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicate = partial(_deduplicate_block, width, to_arrow_type(row_field.dataType))
    return unpack_rows(
        blocks.apply(
            deduplicate, StructType([row_field, *result_schema]), responses_df
        ),
        *result_schema.names
    )


class _BlockWindows:
    """The distinct windows of a block, indexed in hash order."""

    def __init__(self, rows: pa.Table, width: int):
        self.words = WordIndex(pc.struct_field(rows["row"], "text"))
        text_indices, window_starts = self.words.windows(width)
        low, high = (self.words.hashes(window_starts, width, half) for half in (0, 1))
        order = _sort_order(low, high)
        low, high = low[order], high[order]
        is_first = run_start_mask(low, high)
        self.low = low[is_first]
        self.high = high[is_first]

        doc_ids = (
            pc.struct_field(rows["row"], "doc_id").cast(pa.int64()).fill_null(_NO_ID)
        )
        self._doc_ids = numbers(doc_ids)[text_indices[order]]
        self._first_words = window_starts[order]
        self._numbers = np.cumsum(is_first) - 1
        self.holders = np.minimum.reduceat(self._doc_ids, np.flatnonzero(is_first))

    def repeats(self, cross_block_duplicates: np.ndarray) -> np.ndarray:
        """Return the sorted start indices of windows seen in an earlier document, in any block."""
        is_cross_block = np.zeros(len(self.holders), bool)
        is_cross_block[cross_block_duplicates] = True
        is_duplicate = is_cross_block[self._numbers] | (
            self._doc_ids > self.holders[self._numbers]
        )
        return np.sort(self._first_words[is_duplicate])


def _sort_order(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Argsort by two hashes. Sorting by `primary` alone is faster and nearly always sufficient."""
    order = np.argsort(primary)
    if (run_start_mask(secondary[order]) & ~run_start_mask(primary[order])).any():
        return np.lexsort((secondary, primary))
    return order


def _sketch_block(width: int, sketch: CountMin, block: int, rows: pa.Table) -> pa.Table:
    words = WordIndex(pc.struct_field(rows["row"], "text"))
    _, window_starts = words.windows(width)
    return sketch.sketch(
        block, *np.unique(words.hashes(window_starts, width), return_counts=True)
    )


def _scatter_candidate_windows(
    width: int, sketch: CountMin, block: int, rows: pa.Table, mail: pa.Table
) -> pa.Table:
    windows = _BlockWindows(rows, width)
    estimates = sketch.estimates(mail)[np.cumsum(run_start_mask(windows.low)) - 1]
    candidates = np.flatnonzero(estimates > 1).astype(np.int32)
    return sketch.route.scatter(
        block,
        windows.low[candidates],
        window=candidates,
        low=windows.low[candidates].astype(np.int32),
        high=windows.high[candidates].view(np.int64),
        holder=windows.holders[candidates],
    )


def _find_cross_block_duplicates(
    window: np.ndarray, low: np.ndarray, high: np.ndarray, holder: np.ndarray
) -> pa.Array:
    """Return each window's index if another block has it with a smaller document id, else null."""
    order = _sort_order(high, low)
    is_first = run_start_mask(high[order], low[order])
    min_doc_ids = np.minimum.reduceat(holder[order], np.flatnonzero(is_first))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = holder[order] > min_doc_ids[np.cumsum(is_first) - 1]
    return pa.array(window, mask=~is_duplicate)


def _deduplicate_block(
    width: int, row_type: pa.DataType, _block: int, rows: pa.Table, mail: pa.Table
) -> pa.Table:
    windows = _BlockWindows(rows, width)
    words = windows.words
    text_indices, starts, stops = _merge_windows_into_spans(
        words, windows.repeats(gather(mail)), width
    )
    word_offsets = words.offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets, stops - word_offsets], ["start", "stop"]
    )
    has_text = whole(pc.struct_field(rows["row"], "text").is_valid())
    return pa.table(
        {
            # Timestamps arrive in the session time zone but must be returned as UTC.
            "row": rows["row"].cast(row_type),
            "n_words": words.counts,
            "n_removed": np.bincount(text_indices, stops - starts, len(rows)).astype(
                np.int64
            ),
            "removed_spans": to_list_array(
                spans, np.bincount(text_indices, minlength=len(rows))
            ),
            "kept_text": pc.if_else(
                has_text, _remove_spans(words, text_indices, starts, stops), None
            ),
        }
    )


def _merge_windows_into_spans(
    words: WordIndex, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows and return each span's text index, start and stop."""
    text_indices = np.searchsorted(words.offsets, window_starts, "right") - 1
    is_span_start = run_start_mask(text_indices)
    is_span_start[1:] |= np.diff(window_starts) > width
    return (
        text_indices[is_span_start],
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + width,
    )


def _remove_spans(
    words: WordIndex, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[starts]
    byte_stops = np.minimum(word_starts[stops], words.byte_offsets[text_indices + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        text_indices, byte_stops - byte_starts, len(words.counts)
    ).astype(np.int64)
    return from_raw_bytes(
        words.data[keep_mask], np.diff(words.byte_offsets) - removed_bytes
    ).cast(pa.string())
