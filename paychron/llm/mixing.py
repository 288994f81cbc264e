"""Mix sources to target weights by upsampling and downsampling their documents."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    text_digest,
    document_hash,
    pack_rows,
    select_with_aliases,
    unpack_rows,
    extract_words,
)
from paychron.operators.ordered import KeyedOrder, position
from paychron.sources.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating `scale` times the corpus word count across sources by weight.

    Each source is capped at `max_repeats` times its own word count, and the excess is redistributed
    by weight. `weights` is either a mapping from source to weight (0 for unlisted sources) or a
    sequence cycled over the sources in code point order. Null is a regular source that sorts last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    scale: float = 1.5
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = *weights, self.scale, self.max_repeats
        if not (weights and all(0 <= value < math.inf for value in values)):
            raise ValueError(
                "a recipe needs weights, and no number may be negative or infinite"
            )


def with_copy_counts(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `size` (word count), `source_size`, the source's `target` and the `copies` to emit.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one more with probability equal to the fractional part. Sampling hashes the seed
    and the id (or the text, if the id is null), so it is deterministic across reruns and duplicate
    rows. Documents from a source with no words get zero copies.
    """
    sample_hash = F.xxhash64(F.lit("mix"), document_hash(config.seed))
    rows = pack_rows(
        docs,
        source_key=text_digest(F.col("source").cast("string")),
        size=F.size(extract_words(F.col("text"))).cast("long"),
        draw=F.shiftrightunsigned(sample_hash, 11) / 2.0**53,
    )
    sources = rows.groupBy(F.col("row.source").alias("source"), "source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    rates = materialize(_compute_sampling_rates(sources, config))
    rows_with_rates = broadcast_or_salted_lookup(
        rows, rates, "source_key", "n_docs", F.xxhash64("draw")
    )
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    return unpack_rows(
        rows_with_rates.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Emit each row of `docs`, unchanged, the number of times given by `with_copy_counts`."""
    docs_with_copies = with_copy_counts(
        select_with_aliases(docs, "doc_id", "text", "source", doc=F.struct("*")), config
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return docs_with_copies.select("doc", exploded_copies).select("doc.*")


def _compute_sampling_rates(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute rates that give every source the same words per unit weight, up to its cap.

    There can be as many sources as documents (e.g. web domains), so no single task holds them all.
    """
    sources = materialize(_with_weights(sources, config.weights))
    cap = F.col("source_size") * float(config.max_repeats)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, cap, config)
    )
    targets = select_with_aliases(
        sources, "source_key", "n_docs", "source_size", target=target
    )
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, config: MixtureConfig
) -> float:
    """Solve for words per unit weight, redistributing excess until no more sources hit their cap.

    This is Newton's method on a concave function, so the estimate only increases and converges in
    a few iterations. Each iteration collects at most two rows per distinct configured weight.
    """
    words_per_weight = 0.0
    while True:
        groups = sources.groupBy(
            "weight", (cap <= F.col("weight") * words_per_weight).alias("is_full")
        )
        groups = groups.agg(
            F.count("*").alias("n"), F.sum("source_size").alias("words")
        ).collect()
        remaining_words = config.scale * sum(group.words for group in groups)
        remaining_words -= config.max_repeats * sum(
            group.words for group in groups if group.is_full
        )
        remaining_weight = math.fsum(
            group.n * group.weight for group in groups if not group.is_full
        )
        if (
            remaining_weight == 0
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    is_null_source = F.col("source").isNull()
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(w) for source, w in weights.items() if source is not None
        }
        source_index = F.array_position(
            F.lit(list(named_weights)).cast("array<string>"), F.col("source")
        )
        mapped_weight = F.get(
            F.lit([0.0, *named_weights.values()]), source_index.cast("int")
        )
        weight = F.when(is_null_source, float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", weight)

    # `KeyedOrder` does not split on string columns, so range-partition by source name first.
    sort_columns = ["is_unnamed", "source"]
    partitioned = sources.withColumn("is_unnamed", is_null_source).repartitionByRange(
        *sort_columns
    )
    partitioned = materialize(
        partitioned.withColumn("name_range", F.spark_partition_id())
    )
    numbered = (
        KeyedOrder.of(partitioned, [], ["name_range", *sort_columns])
        .scan(place=position())
        .rows()
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )
