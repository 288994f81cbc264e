"""Near-duplicate detection for embeddings by counting collisions in one-dimensional projections.

Projected onto a random Gaussian direction, the difference between two unit vectors is normally
distributed with a standard deviation equal to their distance. A similar pair therefore falls within
a window around the query in almost every projection, and a dissimilar pair in few. The collision
threshold is derived from the binomial distribution and the target recall (Huang et al., Query-Aware
Locality-Sensitive Hashing, 2015).

Collisions are counted in tiles of bounded size. Labels that would need too many tiles are first
hashed into buckets (`cells`) by random hyperplanes, using as many hash tables (`deal`) as the same
recall requires.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paychron.llm.arrays import (
    ArrowColumn,
    to_list_array,
    flatten_to_numpy,
    list_sizes,
    numbers,
)
from paychron.llm.components import TILE_SCHEMA, Nodes, summarize_tile, with_components
from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    text_digest,
    salted_lookup,
    select_with_aliases,
)
from paychron.llm.runtime import keeping_only_result, prepare_workers
from paychron.sources.workspace import materialize

# With fewer hyperplanes, the extra hash tables cost more than the smaller buckets save.
MIN_CUTS = 4


@dataclass(frozen=True)
class LshSearch:
    """LSH search that finds a pair at `threshold` with probability at least `recall`.

    More similar pairs are found with higher probability.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    n_projections: int = 32
    window_deviations: float = 2.5
    tile_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "threshold and recall must be in (0, 1), n_projections in 1 to 255"
            )

    @property
    def _miss(self) -> float:
        """False-negative budget per stage, split evenly between collision counting and bucketing."""
        return (1 - self.recall) / 2

    @property
    def min_collisions(self) -> int:
        n = self.n_projections
        p_collision = math.erf(self.window_deviations / math.sqrt(2))
        pmf = [
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self._miss, "right"))

    def n_deals(self, n_planes: int) -> int:
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self._miss) / math.log1p(-p_same_bucket))
            if n_planes
            else 1
        )

    def cells(self, vectors: pa.Array, plane_counts: pa.Array) -> pa.Array:
        """Return each vector's bucket in every hash table, using its given number of hyperplanes."""
        shapes = np.column_stack([list_sizes(vectors), numbers(plane_counts)])
        row_indices, buckets = [], []
        for dimensions, n_planes in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == [dimensions, n_planes]).all(axis=1))
            n_tables = self.n_deals(n_planes)
            planes = self._directions(1, dimensions, n_tables * n_planes)
            sign_bits = (_to_scaled_matrix(vectors.take(rows)) @ planes > 0).reshape(
                len(rows), n_tables, n_planes
            )
            hash_codes = sign_bits @ (1 << np.arange(n_planes))
            row_indices.append(rows)
            buckets.append(
                to_list_array(hash_codes.ravel(), np.full(len(rows), n_tables))
            )
        return pa.concat_arrays(buckets).take(np.argsort(np.concatenate(row_indices)))

    def search_tile(self, tile: pa.Table) -> pa.Table:
        """Find links between two slices of a bucket, or within one slice.

        Pairs that already shared a bucket in an earlier hash table are skipped.
        """
        table_index, first, second = (
            tile[name][0].as_py() for name in ("deal", "first", "second")
        )
        query_mask, target_mask = (
            numbers(tile["slice"]) == slice_id for slice_id in (first, second)
        )
        vectors = _to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        directions = self._directions(0, vectors.shape[1], self.n_projections)
        projected = vectors @ directions / norms[:, None]

        candidates = (
            self._collisions(projected[query_mask], projected[target_mask])
            >= self.min_collisions
        )
        if first == second:
            candidates = np.triu(candidates, 1)
        for buckets in (
            flatten_to_numpy(tile["cells"]).reshape(len(tile), -1).T[:table_index]
        ):
            candidates &= buckets[query_mask, None] != buckets[target_mask]

        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left = np.flatnonzero(query_mask)[row_mask]
        right = np.flatnonzero(target_mask)[column_mask]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        verified = candidates[row_mask][:, column_mask] & (cosines >= self.threshold)
        nodes = Nodes(numbers(tile["node"]), numbers(tile["copies"]))
        return pa.table(summarize_tile(verified, nodes.where(left), nodes.where(right)))

    def _collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections in which each target falls within the window around each query."""
        radius = self.window_deviations * math.sqrt(2 - 2 * self.threshold)
        unsigned_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for centres, values in zip(queries.T, targets.T):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(unsigned_dtype)
            starts = np.searchsorted(values[order], centres - radius, "left").astype(
                unsigned_dtype
            )
            stops = np.searchsorted(values[order], centres + radius, "right").astype(
                unsigned_dtype
            )
            # Unsigned subtraction wraps for ranks below the start, so one comparison checks both bounds.
            counts += ranks - starts[:, None] < (stops - starts)[:, None]
        return counts

    def _directions(self, rng_stream: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, rng_stream]).standard_normal(
            (dimensions, count)
        )


@keeping_only_result
def embedding_components(
    vectors: DataFrame, search: LshSearch = LshSearch()
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity meets the threshold.

    Returns each row's `vec_id`, `n_links` (number of other rows directly linked), `component_id`
    (smallest reachable id, including its own) and `kept` (whether `component_id` is its own id).

    Every link is verified in double precision, and exact duplicates are always linked. A row has no
    links if its id, label or vector is null, or the vector is empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Rows with the same id are
    treated as a single graph node.
    """
    prepare_workers(vectors.sparkSession)
    rows = select_with_aliases(
        vectors,
        "embedding",
        vec_id=F.col("vec_id").cast("long"),
        space=text_digest(F.to_json(F.struct("label", F.size("embedding")))),
        digest=F.when(
            _is_valid_embedding(),
            text_digest(F.to_json(F.struct("label", "embedding"))),
        ),
    )
    rows = materialize(rows)
    valid_rows = rows.where(F.col("digest").isNotNull())
    unique_vectors = materialize(
        valid_rows.groupBy("digest", "space").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    tiles = _group_into_tiles(unique_vectors, search).applyInArrow(
        lambda tile: search.search_tile(tile), TILE_SCHEMA
    )
    components = materialize(
        with_components(unique_vectors.select("digest", "node", "copies"), tiles)
    )

    members = valid_rows.select("vec_id", "digest")
    assigned_rows = salted_lookup(
        members, components, "digest", "copies", F.xxhash64("vec_id")
    )
    invalid_rows = rows.where(F.col("digest").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = assigned_rows.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_id_and_label & is_finite & F.exists("embedding", lambda x: x != 0)


def _group_into_tiles(unique_vectors: DataFrame, search: LshSearch) -> GroupedData:
    """Group vectors into tiles, each containing at most two slices of one LSH bucket."""
    salt_hash = F.xxhash64("digest")
    space_sizes = materialize(
        unique_vectors.groupBy("space").agg(F.count("*").alias("n_vectors"))
    )
    with_sizes = broadcast_or_salted_lookup(
        unique_vectors, space_sizes, "space", "n_vectors", salt_hash
    )
    n_planes = F.ceil(F.log2(F.col("n_vectors") / search.tile_rows))

    @F.arrow_udf("array<long>")
    def assign_buckets(vectors: pa.Array, plane_counts: pa.Array) -> pa.Array:
        return search.cells(vectors, plane_counts)

    buckets = assign_buckets(
        "embedding", F.when(n_planes >= MIN_CUTS, n_planes).otherwise(0)
    )
    bucketed = with_sizes.withColumn("cells", buckets)
    bucketed = bucketed.select("*", F.posexplode_outer("cells").alias("deal", "code"))
    bucketed = bucketed.withColumn("cell", F.struct("space", "deal", "code"))

    bucket_sizes = bucketed.groupBy("cell").agg(F.count("*").alias("in_cell"))
    large_buckets = materialize(bucket_sizes.where(F.col("in_cell") > search.tile_rows))
    bucketed = broadcast_or_salted_lookup(
        bucketed, large_buckets, "cell", "in_cell", salt_hash
    )
    n_slices = F.coalesce(F.ceil(F.col("in_cell") / search.tile_rows), F.lit(1))
    sliced = select_with_aliases(
        bucketed,
        *("cell", "deal", "cells", "node", "copies", "embedding"),
        slice=F.pmod(salt_hash, n_slices),
        other=F.explode(F.sequence(F.lit(0), n_slices - 1)),
    )
    slice_pair = {
        "first": F.least("slice", "other"),
        "second": F.greatest("slice", "other"),
    }
    return sliced.withColumns(slice_pair).groupBy("cell", "first", "second")


def _to_scaled_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so that squaring cannot overflow."""
    matrix = flatten_to_numpy(vectors).astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None])
