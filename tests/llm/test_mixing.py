from collections import Counter

import pytest

from paychron.llm import frames
from paychron.llm.mixing import MixtureConfig, mix, with_copy_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    split,
    with_conflicting_columns,
)


def compute_reference_targets(sizes, weights, config=MixtureConfig()):
    """Cap source targets at the repeat limit and redistribute the excess until none exceeds it."""
    capped_targets = {}
    while True:
        remaining_budget = config.scale * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        targets = {
            s: remaining_budget * w / sum(uncapped_weights.values()) if w else 0
            for s, w in uncapped_weights.items()
        }
        over_limit = {
            s for s, target in targets.items() if target > config.max_repeats * sizes[s]
        }
        if not over_limit:
            return capped_targets | targets
        capped_targets |= {
            source: config.max_repeats * sizes[source] for source in over_limit
        }


def compute_source_targets(spark, sizes, config=MixtureConfig()):
    docs = documents(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    return {
        row["source"]: row["target"] for row in records(with_copy_counts(docs, config))
    }


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"": 40, "B": 1000, "a": 10, "b": 300, "￿": 0, "🙂": 420, None: 90_000}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2, 3]))
    assert compute_source_targets(spark, sizes) == pytest.approx(
        compute_reference_targets(sizes, weights)
    )
    sizes[None] = 500
    assert compute_source_targets(spark, sizes) == pytest.approx(
        compute_reference_targets(sizes, weights)
    )


def test_many_sources_are_weighted_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {f"site{n:04d}": 1 + n * n % 211 for n in range(2000)} | {None: 30_000}
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sizes)}
    assert compute_source_targets(spark, sizes) == pytest.approx(
        compute_reference_targets(sizes, weights)
    )


@pytest.mark.parametrize(
    "wrong", [{"weights": ()}, {"weights": {"a": -1}}, {"scale": -1}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)


def test_named_weights_exclude_unlisted_sources(spark):
    sizes = {"a": 100, "b": 100, "c": 100, None: 100}
    config = MixtureConfig({"a": 1, "b": 3, None: 1}, scale=1)
    assert compute_source_targets(spark, sizes, config) == {
        "a": 100,
        "b": 200,
        "c": 0,
        None: 100,
    }
    assert compute_source_targets(spark, sizes, MixtureConfig({"a": 1})) == {
        "a": 200,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_sampled_sizes_approximate_targets_with_and_without_broadcast(
    spark, monkeypatch
):
    sources = ["hot" if index % 3 == 0 else f"s{index % 4}" for index in range(9000)]
    docs = documents(spark, ["w " * (1 + n % 7) for n in range(9000)], source=sources)
    rows = records(with_copy_counts(docs))
    sampled_sizes = Counter()
    for row in rows:
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    assert sampled_sizes == pytest.approx(
        {row["source"]: row["target"] for row in rows}, rel=0.05
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert records(with_copy_counts(docs.repartition(7))) == rows
    assert records(with_copy_counts(docs, MixtureConfig(seed=1))) != rows


def test_edge_case_and_duplicate_rows_are_emitted_unchanged(spark):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    docs = with_conflicting_columns(documents(spark, texts, ids))
    rows = records(with_copy_counts(docs))
    assert all(row["size"] == len(split(row["text"])) for row in rows)
    assert len(rows) == len(texts) and {row["copies"] for row in rows} == {1, 2}

    mixed_df = mix(docs)
    expected = Counter(row["text"] for row in rows for _ in range(row["copies"]))
    assert mixed_df.columns == docs.columns
    assert (
        Counter(row["text"] for row in records(mixed_df.where("size = 'mine'")))
        == expected
    )


def test_handles_empty_input_and_empty_texts(spark):
    assert mix(documents(spark, [])).count() == 0
    assert [
        row["target"] for row in records(with_copy_counts(documents(spark, [None, ""])))
    ] == [0, 0]
