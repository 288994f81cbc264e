import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from paychron.llm.embedding_dedup import LshSearch, embedding_components
from paychron.schemas import DOUBLE, INT, LONG, build_schema
from tests.llm.support import smallest_reachable, with_conflicting_columns
from tests.support import create_df, collect_tuples

EMBEDDING_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE), label=INT)


def run_embedding_dedup(spark, rows, search=LshSearch()):
    df = create_df(
        spark,
        EMBEDDING_SCHEMA,
        (dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows),
    )
    components_df = embedding_components(with_conflicting_columns(df), search)
    return collect_tuples(components_df, "vec_id", "n_links", "component_id", "kept")


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random vector whose cosine similarity to `vector` is exactly `cosine`."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return 3 * (
        cosine * unit_vector
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


@pytest.mark.parametrize(
    "tile_rows", [2048, 70, 20], ids=["one tile", "slices", "cells"]
)
def test_links_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((120, 24)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.991) for _ in range(100)] + [
        vectors[1]
    ] * 30
    for cosine in [0.979, 0.9801, 0.99] * 40:
        vectors.append(
            make_vector_at_cosine(rng, vectors[rng.integers(len(vectors))], cosine)
        )
    vectors, labels = rng.permutation(vectors), rng.choice(
        2, len(vectors), p=[0.8, 0.2]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert run_embedding_dedup(spark, rows, LshSearch(tile_rows=tile_rows)) == expected


@pytest.mark.parametrize("tile_rows", [2048, 100])
def test_recall_at_threshold_meets_configured_target(spark, tile_rows):
    rng = np.random.default_rng(2)
    search = LshSearch(recall=0.9, tile_rows=tile_rows)
    pairs = [
        (base, make_vector_at_cosine(rng, base, 0.980001))
        for base in rng.standard_normal((700, 64))
    ]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(np.concatenate(pairs))]
    assert search.min_collisions > LshSearch().min_collisions
    assert (
        0.9
        <= np.mean(
            [n_links for _, n_links, _, _ in run_embedding_dedup(spark, rows, search)]
        )
        < 1
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1, 2], 1),
    ]
    singletons = [
        (n, 0, n, True) for n in [None, *range(len(invalid_vectors)), 20, 21, 22]
    ]
    assert run_embedding_dedup(spark, rows) == [
        *singletons,
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_components(spark):
    assert run_embedding_dedup(spark, []) == []
