"""Streaming byte-level BPE encoding and decoding, with memory use independent of text length.

A token can depend on the bytes that follow it, but the required lookahead is bounded by the merge
list (Berglund and van der Merwe, Formalizing BPE Tokenization, 2023). The encoder emits a token
once it has read that many further bytes or reached the end of the word.
"""

import codecs
import json
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from paychron.llm.arrays import (
    to_list_array,
    pack_uint32,
    bounded_ranges,
    list_sizes,
    sizes_to_offsets,
    iter_text_slices,
)
from paychron.llm.runtime import prepare_workers

# Byte-level pre-tokenizer regex that splits text into pieces, with letter and digit placeholders.
_PRETOKENIZE_PATTERN = (
    r" ?{L}++|'(?:[stmd]|re|ve|ll)| ?{N}++| ?[^\s{L}{N}]++|\s+(?!\S)|\s+"
)

CHUNK_SIZE = 2**14
_SLICE_SIZE = 2**21
_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 48
_NO_MERGE = 2**30 - 1


class BpeCodec:
    """Column functions for the byte-level BPE in a tokenizer.json file.

    Results match the tokenizers library when it neither adds nor skips special tokens. Rows are
    processed within their partitions without a shuffle; only the vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(tokenizer_file))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null text produces an empty array."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _to_token_id_lists, _encode_slices(broadcast_vocab.value, batches)
            )

        return encode(text)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Compute `token_ids` and their `decoded` text in one Python process instead of two.

        With `packed`, the ids are one binary value of little-endian unsigned 32-bit integers.
        """
        broadcast_vocab = self._vocabulary

        @F.arrow_udf(
            f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        )
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in _encode_slices(broadcast_vocab.value, batches):
                ids = _to_token_id_lists(rows)
                texts = _decode_rows(broadcast_vocab.value, rows)
                columns = [pack_uint32(ids) if packed else ids, texts]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return round_trip(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                offsets = sizes_to_offsets(list_sizes(batch))
                ids = batch.flatten().fill_null(-1).to_numpy()
                for start, stop in bounded_ranges(offsets, _SLICE_SIZE):
                    rows = (
                        ids[offsets[row] : offsets[row + 1]]
                        for row in range(start, stop)
                    )
                    yield _decode_rows(broadcast_vocab.value, rows)

        return decode(token_ids)


def compute_lookahead_bytes(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of a piece may be tokenized differently if more bytes follow.

    A change propagates left only when a merge joins the last unchanged token to one that starts
    with the previously absorbed token. Merges apply in rank order, so the longest such chain is an
    upper bound.
    """
    lookahead: dict[bytes, int] = {}
    for left, right in merges:
        right_lookahead = max(
            lookahead.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        lookahead[left] = max(lookahead.get(left, 0), len(left) + right_lookahead)
    return max(lookahead.values(), default=0)


class Vocabulary:
    """BPE tokens and merge rules. Ids are passed as packed bytes, four per id in native byte order."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
    ):
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            known_tokens.add(left + right)
        self.lookahead = compute_lookahead_bytes(merges)
        self.window = 2 * self.lookahead + max(map(len, known_tokens))
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._results = [ids[left + right] for left, right in merges]

        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self.spellings = np.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], object
        )
        self.special = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in special_tokens.items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special_pattern = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self.special_reach = max(map(len, special_tokens), default=1) - 1

        self._too_new = frozenset("".join(_unsupported_unicode_ranges()))
        unsupported = (
            "".join(f"{run[0]}-{run[-1]}" for run in _unsupported_unicode_ranges())
            or r"\x00"
        )
        self._pattern = regex.compile(
            _PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
        )
        self._wary_pattern = regex.compile(
            "(?V1)"
            + _PRETOKENIZE_PATTERN.format(
                L=rf"[\p{{L}}--[{unsupported}]]", N=rf"[\p{{N}}--[{unsupported}]]"
            )
        )
        self.known_pieces = _PieceCache(self)

    @classmethod
    def load(cls, tokenizer_file: str | Path) -> "Vocabulary":
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
        # Tokenizer files store printable bytes as is and map the rest to code points from U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
        )

        def token_to_bytes(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in config["model"]["vocab"].items()
            },
            [
                (token_to_bytes(left), token_to_bytes(right))
                for left, right in merge_pairs
            ],
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    def pieces(self, text: str) -> list[str]:
        is_supported = text.isascii() or self._too_new.isdisjoint(text)
        return (self._pattern if is_supported else self._wary_pattern).findall(text)

    def stable_start(self, data: bytes) -> tuple[bytes, bytes]:
        """Encode the prefix of a piece that further bytes cannot change.

        Returns its ids and the remaining bytes, which are shorter than one window.
        """
        ids, offset = array("i"), 0
        while len(data) - offset >= self.window:
            stable_end = offset + self.window - self.lookahead
            for token in self.merged(data[offset : offset + self.window]):
                if offset + len(self.spellings[token]) > stable_end:
                    break
                ids.append(token)
                offset += len(self.spellings[token])
        return ids.tobytes(), data[offset:]

    def whole_piece(self, data: bytes) -> bytes:
        ids, remainder = (
            self.stable_start(data) if len(data) >= self.window else (b"", data)
        )
        return ids + array("i", self.merged(remainder)).tobytes()

    def merged(self, data: bytes) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[byte] for byte in data]
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            tokens[index] = token = self._results[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
        return tokens


class _PieceCache(dict):
    """Bounded cache of token ids for short pieces.

    The newest entries are evicted first, because the most frequent pieces tend to be seen earliest.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self._vocabulary.whole_piece(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            for _ in range(_MAX_CACHED_PIECES // 4):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class Encoder:
    """Incremental encoder for one text. Buffers only a few characters and one window of bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.unread = ""
        self.open_piece = b""

    def run(self, text: str) -> bytes:
        starts = range(0, len(text), CHUNK_SIZE)
        return b"".join(
            self.feed(text[start : start + CHUNK_SIZE], start == starts[-1])
            for start in starts
        )

    def feed(self, chunk: str, is_last: bool = False) -> bytes:
        """Consume a chunk and return the token ids that later input can no longer change."""
        vocabulary = self._vocabulary
        text = self.unread + chunk
        # Hold back trailing characters that could be the start of a special token.
        stable_end = len(text) if is_last else len(text) - vocabulary.special_reach
        ids, start = [], 0
        for match in vocabulary.special_pattern.finditer(text):
            if match.start() < stable_end:
                ids.append(self._closed(vocabulary.pieces(text[start : match.start()])))
                ids.append(vocabulary.special[match[0]])
                start = match.end()
        stop = max(start, stable_end)
        pieces = vocabulary.pieces(text[start:stop])

        # The last piece may be incomplete, or form a contraction with a preceding apostrophe.
        last_piece = pieces.pop() if pieces and not is_last else ""
        if len(last_piece) == 1 and pieces[-1:] == ["'"]:
            last_piece = pieces.pop() + last_piece
        ids.append(self._closed(pieces))
        if len(last_piece) > len("'ll"):
            # Two trailing characters are enough for the regex to resume matching the piece.
            stable_ids, self.open_piece = vocabulary.stable_start(
                self.open_piece + last_piece[:-2].encode()
            )
            ids.append(stable_ids)
            last_piece = last_piece[-2:]
        self.unread = last_piece + text[stop:]
        return b"".join(ids)

    def _closed(self, pieces: list[str]) -> bytes:
        ids = b""
        if self.open_piece and pieces:
            ids = self._vocabulary.whole_piece(self.open_piece + pieces.pop(0).encode())
            self.open_piece = b""
        return ids + b"".join(map(self._vocabulary.known_pieces.__getitem__, pieces))


class Decoder:
    """Incremental decoder that buffers a partial UTF-8 character until a later token completes it."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def run(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), CHUNK_SIZE)
        return "".join(
            self.feed(ids[start : start + CHUNK_SIZE], start == starts[-1])
            for start in starts
        )

    def feed(self, ids: np.ndarray, is_last: bool = False) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return self._utf8.decode(b"".join(self._spellings[valid_ids].tolist()), is_last)


def _encode_slices(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for texts in iter_text_slices(batch, _SLICE_SIZE):
            yield [
                np.frombuffer(Encoder(vocabulary).run(t), np.int32)
                for t in texts.to_pylist()
            ]


def _to_token_id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(rows), [len(ids) for ids in rows])


def _decode_rows(vocabulary: Vocabulary, rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([Decoder(vocabulary).run(ids) for ids in rows], pa.string())


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, model_options))
        )
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


@cache
def _unsupported_unicode_ranges() -> list[str]:
    """Return runs of letters and digits from Unicode versions newer than `tokenizers` supports."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    alphanumerics = " ".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    return [
        run
        for run, _ in Split(Regex(r"[\p{L}\p{N} ]+"), "removed").pre_tokenize_str(
            alphanumerics
        )
    ]
