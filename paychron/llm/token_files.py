"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The output directory holds `manifest`, a Parquet table with one row per part, and these files for
each part under `parts`:

    NAME.tokens    the token ids of all its documents, as unsigned integers of `id_bytes` bytes
    NAME.offsets   each document's start offset in that file plus the final end offset, as uint64
    NAME.docs      the document ids, as int64

All values are little-endian. A part's `token_base` and `doc_base` are cumulative counts over the
preceding parts, so a document's global position is its offset plus the base.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paychron.llm.arrays import (
    to_list_array,
    pack_uint32,
    bounded_ranges,
    flatten_to_numpy,
    list_sizes,
    numbers,
    iter_text_slices,
)
from paychron.llm.frames import select_with_aliases
from paychron.llm.runtime import prepare_workers
from paychron.sources.files import Files

_MANIFEST_SCHEMA = "part int, name string, id_bytes int, n_docs long, n_tokens long"
_NO_ID = np.iinfo(np.int64).min

_TEXT_BATCH_BYTES = 10 * 2**20
_TOKENIZER_BATCH_BYTES = 2**14
_TOKENS_PER_BATCH = 2**21
_MAX_CACHED_WORDS = 850_000


def write_token_files(
    docs: DataFrame, target: str, tokenizer_file: str | Path, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, write in document id order and return the manifest.

    `target` must not exist and must be accessible to the executors through an Arrow filesystem.
    Documents are range-partitioned by id, so the shuffle partition count sets the number of parts.
    Each task attempt uses a unique file name; the manifest, written last, lists successful ones.

    A null or empty text produces only `end_id`. Rows with equal ids are ordered by text. Null ids
    sort first and are stored as the minimum int64.
    """
    spark = docs.sparkSession
    fs = Files(spark, target)
    if fs.exists(target):
        raise FileExistsError(target)
    prepare_workers(spark)
    config = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(config).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4
    broadcast_config = spark.sparkContext.broadcast(config)
    writer = _PartWriter(fs.qualified(target), broadcast_config, end_id, id_bytes)

    texts_df = select_with_aliases(
        docs, doc_id=F.col("doc_id").cast("long"), text=F.col("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    parts_df = sorted_df.mapInArrow(writer.write, _MANIFEST_SCHEMA)
    cumulative_window = Window.orderBy("part")
    base_offsets = {
        "doc_base": F.sum("n_docs").over(cumulative_window) - F.col("n_docs"),
        "token_base": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
    }
    parts_df.withColumns(base_offsets).write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def read_token_files(
    spark: SparkSession, source: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset) and `token_ids`.

    Files on a mounted filesystem are memory-mapped; other stores use range reads.
    With `packed`, the token ids are one binary value of little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    source = Files(spark, source).qualified(source)

    def read_parts(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in manifest_batches:
            for part in batch.to_pylist():
                yield from _read_part(source, part, packed)

    manifest = spark.read.parquet(f"{source}/manifest")
    repartitioned_df = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    token_ids_type = "binary" if packed else "array<int>"
    return repartitioned_df.mapInArrow(
        read_parts, f"doc_id long, start long, token_ids {token_ids_type}"
    )


def _read_part(source: str, part: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    fs, parts_dir = _resolve_parts_dir(source)
    stem = f"{parts_dir}/{part['name']}"
    id_bytes = part["id_bytes"]
    with (
        fs.open_input_file(f"{stem}.tokens") as tokens_file,
        fs.open_input_file(f"{stem}.offsets") as offsets_file,
        fs.open_input_file(f"{stem}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        for start, stop in bounded_ranges(offsets, _TOKENS_PER_BATCH):
            sizes = np.diff(offsets[start : stop + 1])
            token_ids = np.frombuffer(
                tokens_file.read_buffer(int(sizes.sum()) * id_bytes), f"<u{id_bytes}"
            )
            batch_doc_ids, token_lists = doc_ids[start:stop].copy(), to_list_array(
                token_ids.astype(np.int32), sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(batch_doc_ids, mask=batch_doc_ids == _NO_ID),
                    "start": offsets[start:stop] + part["token_base"],
                    "token_ids": pack_uint32(token_lists) if packed else token_lists,
                }
            )


def _resolve_parts_dir(root: str) -> tuple[FileSystem, str]:
    # Arrow uses s3:// where Hadoop uses s3a://.
    uri = quote(f"{root}/parts", safe=":/@").replace("s3a://", "s3://", 1)
    fs, path = FileSystem.from_uri(uri)
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), path


@dataclass(frozen=True)
class _PartWriter:
    target: str
    config: Broadcast
    end_id: int
    id_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{uuid4().hex}"
        fs, parts_dir = _resolve_parts_dir(self.target)
        fs.create_dir(parts_dir)
        encoder = _get_encoder(self.config.value)
        n_docs = 0
        n_tokens = 0
        with (
            fs.open_output_stream(f"{parts_dir}/{name}.tokens") as tokens_file,
            fs.open_output_stream(f"{parts_dir}/{name}.offsets") as offsets_file,
            fs.open_output_stream(f"{parts_dir}/{name}.docs") as docs_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                docs_file.write(
                    numbers(batch["doc_id"].fill_null(_NO_ID)).astype("<i8")
                )
                n_docs += len(batch)
                for texts in iter_text_slices(batch["text"], _TEXT_BATCH_BYTES):
                    encoded = encoder.encode(texts)
                    sizes = list_sizes(encoded).astype(np.int64)
                    token_ids = flatten_to_numpy(encoded).astype(f"<u{self.id_bytes}")
                    tokens_file.write(
                        np.insert(token_ids, np.cumsum(sizes), self.end_id)
                    )
                    offsets_file.write((n_tokens + np.cumsum(sizes + 1)).astype("<u8"))
                    n_tokens += len(token_ids) + len(sizes)
                    pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([self.id_bytes], pa.int32()),
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )


class BatchEncoder:
    """Encode texts with the `tokenizers` library, without adding special tokens.

    If the tokenizer ignores whitespace, a text's token ids are those of its words concatenated.
    In that case words are kept in a bounded cache, and the tokenizer runs only on cache misses.
    """

    def __init__(self, config: str):
        self._tokenizer = Tokenizer.from_str(config)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = self._by_library(self._words)
        self.is_word_wise = self._ignores_spacing()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.is_word_wise:
            return self._by_library(texts)
        words = pc.ascii_split_whitespace(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._by_library(dict_encoded.dictionary[n_cached:])]
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:_MAX_CACHED_WORDS],
            word_ids[:_MAX_CACHED_WORDS],
        )
        token_lists = word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            token_lists.offsets.take(words.offsets), token_lists.values
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in iter_text_slices(texts, _TOKENIZER_BATCH_BYTES):
            results = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([result.ids for result in results], encoded[0].type)
            )
        return pa.concat_arrays(encoded)

    def _ignores_spacing(self) -> bool:
        words = ["Two", "words,", "'s", "12", "é"]
        probe_texts = [
            space + space.join(words) + space for space in [*" \t\n\v\f\r", "  "]
        ]
        expected_ids = self._by_library(pa.array(words)).flatten().to_pylist()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return all(len(token.content.split()) == 1 for token in added_tokens) and all(
            ids == expected_ids
            for ids in self._by_library(pa.array(probe_texts)).to_pylist()
        )


@lru_cache(maxsize=1)
def _get_encoder(config: str) -> BatchEncoder:
    """Return one encoder per worker process, so that its tasks share the word cache."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(config)
