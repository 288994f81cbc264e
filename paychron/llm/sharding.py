"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the documents that share its hash prefix. Only buckets over the size limit are split
on the next bit, so when a corpus grows, the shards that still fit keep their names and documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    pack_rows,
    row_hash,
    select_with_aliases,
    unpack_rows,
)
from paychron.llm.runtime import keeping_only_result
from paychron.operators.rows import union_all, semi_join
from paychron.sources.workspace import materialize

SHARD_BYTES = 32 * 2**20
HASH_BITS = 62

# Extra prefix bits aggregated per pass, beyond those that evenly sized documents would need.
_SPARE_BITS = 6


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add `n_bytes` (UTF-8 text size), `shard`, `depth` (prefix length in bits) and `shard_bytes`.

    A shard is named "h" followed by its binary hash prefix. Its texts total at most `max_bytes`
    unless it cannot be split: an oversized text gets its own shard, as does an oversized group of
    rows with the same id and text. Null ids are hashed like any other; null texts count as 0 bytes.
    """
    packed_df = pack_rows(
        docs,
        hash=F.shiftrightunsigned(row_hash(seed), 64 - HASH_BITS),
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
    )
    buckets = split_buckets(packed_df.select("hash", "n_bytes"), max_bytes)
    slot_bits = buckets.count().bit_length()
    directory = materialize(_build_bucket_directory(buckets, slot_bits))
    packed_df = packed_df.withColumn(
        "slot", _hash_prefix(F.col("hash"), F.lit(slot_bits))
    )
    joined_df = broadcast_or_salted_lookup(
        packed_df, directory, "slot", "n_docs", F.col("hash")
    )

    # Any hash between a bucket's minimum and maximum hash shares that bucket's prefix.
    matched_df = joined_df.where(
        F.col("hash").between(F.col("least"), F.col("greatest"))
    )
    prefix_bits = F.right(F.lpad(F.bin("prefix"), HASH_BITS, "0"), F.col("depth"))
    sharded_df = matched_df.withColumn("shard", F.concat(F.lit("h"), prefix_bits))
    return unpack_rows(sharded_df, "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(
    docs: DataFrame, target: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard, sorted by id, and read it back. `target` must not exist."""
    sharded_df = assign_shards(docs, max_bytes)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_df.write.partitionBy("shard").parquet(target)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(target)


@keeping_only_result
def split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets (`depth`, `prefix`) for rows of `hash` and `n_bytes`.

    Each pass sums the bytes at several prefix depths, which determines all their splits at once.
    Only rows in buckets that are still oversized go into the next pass.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    must_split = (F.col("shard_bytes") > max_bytes) & (
        F.col("least") < F.col("greatest")
    )
    sizes = materialize(sizes)
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    leaf_dfs, min_depth = [], 0
    while True:
        max_depth = min(
            min_depth + math.ceil(largest_bytes / max_bytes).bit_length() + _SPARE_BITS,
            HASH_BITS,
        )
        prefix_stats = materialize(_aggregate_by_prefix(sizes, min_depth, max_depth))
        leaf_candidates = prefix_stats.where(~must_split)
        oversized_df = prefix_stats.where(must_split)
        child_buckets = select_with_aliases(
            oversized_df,
            depth=F.col("depth") + 1,
            prefix=F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)),
        )
        leaf_dfs.append(leaf_candidates.where(F.col("depth") == min_depth))
        leaf_dfs.append(
            leaf_candidates.join(child_buckets, ["depth", "prefix"], "left_semi")
        )

        pending_df = oversized_df.where(F.col("depth") == max_depth)
        largest_bytes = pending_df.agg(F.max("shard_bytes")).first()[0]
        if largest_bytes is None:
            return union_all(leaf_dfs)
        sizes = sizes.withColumn(
            "prefix", _hash_prefix(F.col("hash"), F.lit(max_depth))
        )
        sizes = materialize(semi_join(sizes, pending_df, ["prefix"]))
        min_depth = max_depth + 1


def _hash_prefix(hashes: Column, depth: Column) -> Column:
    return F.call_function("shiftright", hashes, HASH_BITS - depth)


def _aggregate_by_prefix(sizes: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    max_depth_stats = sizes.groupBy(_hash_prefix(F.col("hash"), F.lit(max_depth))).agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.count("*").alias("n_docs"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    exploded_df = max_depth_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    return exploded_df.groupBy(
        "depth", _hash_prefix(F.col("least"), F.col("depth")).alias("prefix")
    ).agg(
        F.sum("shard_bytes").alias("shard_bytes"),
        F.sum("n_docs").alias("n_docs"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )


def _build_bucket_directory(buckets: DataFrame, slot_bits: int) -> DataFrame:
    """Explode each bucket into one row per directory slot (`slot_bits`-bit prefix) that it spans.

    A shallow bucket spans many slots. The rare deeper buckets share a slot instead of doubling the
    whole directory, so its size is at most three times the number of buckets.
    """
    first_slot, last_slot = (
        _hash_prefix(F.col(bound), F.lit(slot_bits)) for bound in ("least", "greatest")
    )
    return buckets.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
