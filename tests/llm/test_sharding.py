from collections import Counter

import pytest

from paychron.llm import frames, sharding
from paychron.llm.frames import row_hash
from paychron.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)


def compute_reference_shards(rows, max_bytes, prefix=""):
    """Assign each (hash bit string, size) row to a shard by recursively splitting oversized buckets."""
    if sum(size for _, size in rows) <= max_bytes or len({key for key, _ in rows}) == 1:
        return {key: f"h{prefix}" for key, _ in rows}
    buckets = ([row for row in rows if row[0].startswith(prefix + bit)] for bit in "01")
    low, high = (
        compute_reference_shards(bucket, max_bytes, prefix + b)
        for bucket, b in zip(buckets, "01")
    )
    return low | high


@pytest.mark.parametrize("is_cramped", [False, True])
def test_only_oversized_buckets_split(spark, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(sharding, "_SPARE_BITS", 0)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * (n % 90) for n in range(400)),
        "x" * 30_000,
        *["twin " * 150] * 3,
    ]
    ids = [None, None, *range(2, len(texts) - 3), -1, -1, -1]
    docs = with_conflicting_columns(documents(spark, texts, ids)).withColumn(
        "key", row_hash()
    )
    rows = records(assign_shards(docs, 1_000))
    key_sizes = [
        (f"{row['key'] % 2**64:064b}", len((row["text"] or "").encode()))
        for row in rows
    ]
    expected_shards = compute_reference_shards(key_sizes, 1_000)
    shard_sizes = Counter()
    for key, size in key_sizes:
        shard_sizes[expected_shards[key]] += size

    assert len(rows) == len(texts) and {row["hash"] for row in rows} == {"mine"}
    assert [row["shard"] for row in rows] == [
        expected_shards[key] for key, _ in key_sizes
    ]
    assert {row["shard"]: row["shard_bytes"] for row in rows} == shard_sizes
    assert sorted(size for size in shard_sizes.values() if size > 1_000) == [
        2_250,
        30_000,
    ]


def test_distinct_texts_with_same_id_are_split_across_shards(spark):
    docs = documents(spark, [f"text {n}" for n in range(900)], [7, None, 8] * 300)
    sizes = [row["shard_bytes"] for row in records(assign_shards(docs, 200))]
    assert len(sizes) == 900 and max(sizes) <= 200


def test_adding_documents_only_subdivides_existing_shards(spark, tmp_path):
    texts = ["some text " * (n % 9) for n in range(300)]
    before = records(assign_shards(documents(spark, texts[:200]), 2_000))
    after = records(
        write_shards(documents(spark, texts), str(tmp_path / "shards"), 2_000)
    )
    assert all(new["shard"].startswith(old["shard"]) for old, new in zip(before, after))
    assert [row["text"] for row in after] == texts
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len({row["shard"] for row in after})
        > 4
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0
