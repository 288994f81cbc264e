"""Find cliques of near duplicates with one comparison per set instead of one per pair.

Jaccard distance is a metric, so by the triangle inequality, sets within half the maximum distance
of a shared centroid are all linked to each other. The choice of centroid does not affect the final
links; a poor one only leaves more sets for pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    salted_lookup,
    select_with_aliases,
)
from paychron.operators.rows import lookup
from paychron.sources.workspace import materialize

# Approximate number of sets sampled per family to compute its centroid.
VOTERS = 64
MAX_BROADCAST_TOKENS = 2_000_000


def assign_cliques(
    sets: DataFrame, large_families: DataFrame, min_percent: int
) -> DataFrame:
    """Add a `clique` column that groups sets with Jaccard similarity of at least `min_percent`.

    `sets` must have `family`, `digest`, `n_shingles` (the set size) and `tokens` (those that other
    sets may share). Only the families in `large_families`, each listed with its `n_sets`, are
    searched. Sets outside any clique get null.
    """
    centroids = materialize(
        _merge_similar_centroids(_compute_centroids(sets, large_families), min_percent)
    )
    if (centroids.agg(F.sum(F.size("centre"))).first()[0] or 0) <= MAX_BROADCAST_TOKENS:
        sets = lookup(sets, F.broadcast(centroids), ["family"])
    else:
        sets = salted_lookup(sets, centroids, "family", "n_sets", F.xxhash64("digest"))
    overlap = F.size(F.array_intersect("centre", "tokens"))
    is_near_centroid = _is_within_distance(
        overlap, F.col("n_shingles") + F.size("centre"), min_percent, steps=2
    )
    return sets.withColumn("clique", F.when(is_near_centroid, F.col("clique"))).drop(
        "centre", "n_sets"
    )


def _compute_centroids(sets: DataFrame, large_families: DataFrame) -> DataFrame:
    """Estimate each large family's centroid, the tokens in most of its sets, from a sample."""
    family_sizes = large_families.select("family", "n_sets")
    sets = broadcast_or_salted_lookup(
        sets, family_sizes, "family", "n_sets", F.xxhash64("digest")
    )
    stride = F.ceil(F.col("n_sets") / VOTERS)
    sampled_sets = sets.where(F.pmod(F.xxhash64("family", "digest"), stride) == 0)
    sampled_tokens = sampled_sets.select(
        "family", "n_sets", F.explode("tokens").alias("token")
    )
    has_majority = 2 * F.col("count") * stride > F.col("n_sets")
    majority_tokens = (
        sampled_tokens.groupBy(*sampled_tokens.columns).count().where(has_majority)
    )
    return materialize(
        majority_tokens.groupBy("family", "n_sets").agg(
            F.array_agg("token").alias("centre")
        )
    )


def _merge_similar_centroids(centroids: DataFrame, min_percent: int) -> DataFrame:
    """Assign each family the `clique` and `centre` of a larger, near-identical family, or its own.

    Edits can split one group of near duplicates across several families, which would otherwise
    require pairwise comparison.
    """
    family_info = F.struct(
        "n_sets", "family", F.size("centre").cast("long").alias("size")
    )
    family_tokens = select_with_aliases(
        centroids, holder=family_info, token=F.explode("centre")
    )
    token_leaders = family_tokens.groupBy("token").agg(F.max("holder").alias("leader"))
    overlaps = (
        lookup(family_tokens, token_leaders, ["token"])
        .groupBy("holder", "leader")
        .count()
    )

    # Each token has one leader and a match needs most tokens, so a family matches at most one leader.
    total_size = F.col("holder.size") + F.col("leader.size")
    matches = overlaps.where(
        _is_within_distance(F.col("count"), total_size, min_percent, steps=4)
    )
    leaders = select_with_aliases(
        matches, "holder.family", leader=F.col("leader.family")
    )
    families = centroids.drop("centre").join(leaders, "family", "left")
    families = select_with_aliases(
        families, "family", "n_sets", clique=F.coalesce("leader", "family")
    )
    return families.join(
        select_with_aliases(centroids, "centre", clique=F.col("family")), "clique"
    )


def _is_within_distance(
    overlap: Column, total_size: Column, min_percent: int, steps: int
) -> Column:
    """Check whether `steps` times the Jaccard distance of two sets is within the link threshold.

    `total_size` is the sum of the two set sizes.
    """
    scale = 100 * steps
    scaled_threshold = scale - (100 - min_percent)
    return (scale + scaled_threshold) * overlap.cast(
        "long"
    ) >= scaled_threshold * total_size
