"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def whole(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: ArrowColumn) -> np.ndarray:
    return whole(column).to_numpy(zero_copy_only=False)


def flatten_to_numpy(lists: ArrowColumn) -> np.ndarray:
    return numbers(pc.list_flatten(lists))


def list_sizes(lists: ArrowColumn) -> np.ndarray:
    return numbers(pc.list_value_length(lists).fill_null(0))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where each of the consecutive runs of `sizes` starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks each place where any of the `keys` differs from the place before."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def to_raw_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null text has none."""
    binary = whole(texts.cast(pa.large_binary()).fill_null(b""))
    if len(binary) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def pack_uint32(lists: pa.Array) -> pa.Array:
    """Each list as one binary value of little-endian unsigned 32-bit integers."""
    return from_raw_bytes(
        flatten_to_numpy(lists).astype("<u4"), 4 * list_sizes(lists)
    ).cast(pa.binary())


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows that hold at most `limit` items, or else a single row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    texts = texts.fill_null("")
    for start, stop in bounded_ranges(
        sizes_to_offsets(numbers(pc.binary_length(texts))), max_bytes
    ):
        yield texts[start:stop]
