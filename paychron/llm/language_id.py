"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context it was observed in, plus an escape cost for each longer context. Escapes follow
method C with exclusion (Moffat, Implementing the PPM Data Compression Scheme, 1990). The statistics
are frozen during scoring, and the predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.llm.arrays import ArrowColumn, to_list_array, numbers, to_raw_bytes
from paychron.llm.frames import pack_rows, select_with_aliases, unpack_rows
from paychron.llm.runtime import prepare_workers
from paychron.operators.rows import with_columns_evaluated_once
from paychron.sources.workspace import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
START = 0xFF

_CHUNK_BYTES = 2**21


class _ContextTreeLevel(NamedTuple):
    """The nodes of a context tree at one depth. An n-gram is a context followed by one byte."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, ngram_counts: np.ndarray, order: int):
        self.levels: list[_ContextTreeLevel] = []
        # The order -1 fallback is uniform: all 256 bytes have count 1 and there is no escape.
        parent_grams = parent_contexts = np.zeros(1, np.int64)
        parent_counts = np.ones(1)
        parent_totals = np.full(1, 256.0)
        for depth in range(order + 1):
            grams, gram_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(gram_indices, ngram_counts)
            contexts, context_indices = np.unique(grams >> 8, return_inverse=True)
            escapes = np.bincount(context_indices)
            totals = np.bincount(context_indices, counts) + escapes

            # An escape excludes this context's bytes from its parent context. That shortens every
            # code in the parent by the same amount, which is subtracted from the escape cost.
            excluded_counts = parent_counts[
                np.searchsorted(parent_grams, _last_bytes(grams, depth))
            ]
            parents = np.searchsorted(
                parent_contexts, _last_bytes(contexts, max(depth - 1, 0))
            )
            remaining_mass = (
                1
                - np.bincount(context_indices, excluded_counts) / parent_totals[parents]
            )
            escape_bits = np.log2(totals / escapes * remaining_mass)

            gram_bits = np.log2(totals[context_indices] / counts)
            self.levels.append(
                _ContextTreeLevel(grams, gram_bits, contexts, escape_bits)
            )
            parent_grams, parent_counts = grams, counts
            parent_contexts, parent_totals = contexts, totals

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            is_seen, indices = _search_sorted_keys(level.grams, suffixes)
            bits[pending[is_seen]] += level.gram_bits[indices]
            pending = pending[~is_seen]
            has_context, indices = _search_sorted_keys(
                level.contexts, suffixes[~is_seen] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, in code point order of the labels."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: ArrowColumn) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, first_text, starts in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = numbers(encoded.dictionary)
            codes = numbers(encoded.indices).astype(np.intp)
            is_text = (unique_grams & 0xFF) != START
            for column, tree in enumerate(self.trees.values()):
                sums = np.add.reduceat(
                    (tree.bits(unique_grams) * is_text)[codes], starts
                )
                bits[first_text : first_text + len(starts), column] += sums
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        language = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [language, posterior, min_bits], ["lang", "score", "bits"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 3,
    sample_docs: int = 1_000,
    sample_bytes: int = 2 * 2**20,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on rows that have a non-null `lang` and at least one letter in `text`.

    The sample size bounds the model size. For each language, distinct whole texts are sampled in
    hash order until `sample_docs` or `sample_bytes` is reached. Raises ValueError if there are more
    than `max_languages` labels. `order` is the maximum context length in bytes.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    prepare_workers(labelled_docs.sparkSession)
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    valid_docs = select_with_aliases(
        valid_docs, "lang", "text", key=F.xxhash64("lang", "text")
    )
    sizes = materialize(
        select_with_aliases(
            valid_docs, "lang", "key", n_bytes=F.octet_length("text")
        ).distinct()
    )
    language_counts = materialize(sizes.groupBy("lang").count())
    if language_counts.count() > max_languages:
        raise ValueError(f"more than {max_languages} languages")

    # Hashes are uniform, so prefiltering limits each window partition to about twice the sample.
    is_candidate = F.col("key") / 2.0**64 + 0.5 < (2 * sample_docs + 100) / F.col(
        "count"
    )
    candidates = sizes.join(F.broadcast(language_counts), "lang").where(is_candidate)
    window = Window.partitionBy("lang").orderBy("key")
    bytes_before = F.sum("n_bytes").over(window) - F.col("n_bytes")
    within_limits = (F.row_number().over(window) <= sample_docs) & (
        bytes_before < sample_bytes
    )
    sampled_keys = candidates.withColumn("fits", within_limits).where("fits")

    def count_grams(texts: pa.Table) -> pa.Table:
        chunks = (grams for grams, _, _ in _iter_ngram_chunks(texts["text"], order))
        value_counts = pa.concat_arrays(
            [pc.value_counts(g[(g & 0xFF) != START]) for g in chunks]
        )
        grams, counts = (
            to_list_array(column, [len(value_counts)])
            for column in value_counts.flatten()
        )
        return pa.table({"lang": texts["lang"][:1], "grams": grams, "counts": counts})

    sample = valid_docs.join(
        F.broadcast(sampled_keys.select("key")), "key", "left_semi"
    ).distinct()
    ngram_counts = sample.groupBy("lang").applyInArrow(
        count_grams, "lang string, grams array<long>, counts array<long>"
    )
    trees = {
        lang.as_py(): ContextTree(numbers(grams.values), numbers(counts.values), order)
        for lang, grams, counts in zip(*ngram_counts.toArrow().sort_by("lang").columns)
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed solely from the full `text`.

    The score is the language's posterior probability under a uniform prior. Ties are broken by code
    point order. Null texts and texts without letters get "und", a score of 0 and null
    `bits_per_byte`, as do all texts if the model is empty.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    text = F.col("row.text")
    prediction = predict(text) if model.trees else F.lit(None).cast(predict.returnType)
    predictions = with_columns_evaluated_once(
        pack_rows(docs), guess=F.when(_has_letter(text), prediction)
    )
    output_columns = {
        "lang_pred": F.coalesce("guess.lang", F.lit(UNDETERMINED)),
        "score": F.coalesce("guess.score", F.lit(0.0)),
        "bits_per_byte": F.try_divide("guess.bits", F.octet_length(text)),
    }
    return unpack_rows(predictions.withColumns(output_columns), *output_columns)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows identified with at least `min_score`, filling null `lang` with the prediction.

    An empty model cannot score languages, so it only filters out texts without letters.
    """
    if not model.trees:
        return docs.where(_has_letter(F.col("text")))
    predictions = identify_languages(
        select_with_aliases(docs, "text", doc=F.struct("*")), model
    )
    filtered = predictions.where(
        F.col("bits_per_byte").isNotNull() & (F.col("score") >= min_score)
    )
    doc_with_lang = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return select_with_aliases(filtered, doc=doc_with_lang).select("doc.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & (256**n_bytes - 1)


def _search_sorted_keys(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `wanted` keys found in `sorted_keys`, and the indices of the matches."""
    indices = np.searchsorted(sorted_keys, wanted)
    is_found = sorted_keys.take(indices, mode="clip") == wanted
    return is_found, indices[is_found]


def _iter_ngram_chunks(
    texts: ArrowColumn, order: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield bounded-size chunks of n-grams, each packing `order` + 1 bytes into an integer.

    Each chunk includes the index of its first text and the start offsets of its texts. Every text
    is left-padded with START bytes; callers must ignore n-grams that end in START.
    """
    data, offsets = to_raw_bytes(texts)
    data = np.insert(data, np.repeat(np.append(0, offsets[:-1]), order), START)
    offsets = offsets + order * np.arange(len(offsets))
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, offsets[-1])
        grams = np.zeros(stop - start, np.int64)
        for byte_index in range(order + 1):
            grams <<= 8
            grams |= data[start + byte_index : stop + byte_index]
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        yield grams, first, np.maximum(offsets[first : last + 1] - start, 0)
