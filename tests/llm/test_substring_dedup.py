import random

import numpy as np
import pyarrow as pa
import pytest

from paychron.llm.count_min import MAX_COUNT, CountMin
from paychron.llm.routing import Route
from paychron.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    split,
    with_conflicting_columns,
)


def compute_removed_positions(texts, width):
    seen_windows = set()
    for words in map(split, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicate_starts = (
            start for start, window in enumerate(windows) if window in seen_windows
        )
        yield {
            position
            for start in duplicate_starts
            for position in range(start, start + width)
        }
        seen_windows.update(windows)


@pytest.mark.parametrize(
    "width, cost",
    [
        (13, {}),
        (13, {"block_bytes": 30_000, "sketch": CountMin(Route(5), line_bits=12)}),
        (13, {"block_bytes": 30_000, "sketch": CountMin(Route(11, 4), line_bits=11)}),
        (3, {"block_bytes": 60_000, "sketch": CountMin(Route(2), line_bits=0)}),
    ],
    ids=["one block", "many blocks", "relays", "saturated sketch"],
)
def test_removed_words_match_brute_force(spark, width, cost):
    rng = random.Random(width)
    passages = [generate_text(n, n) for n in (5, 12, 13, 14, 26, 60)] + ["la " * 30]
    texts = [
        "\n".join(
            rng.choice([*passages, generate_text(rng.random(), 9)])
            for _ in range(n % 5)
        )
        for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        f"new {generate_text(1, 19_000)}",
        passages[-2].upper(),
    ]
    rng.shuffle(texts)
    rows = records(remove_repeated_passages(documents(spark, texts), width, **cost))
    for row, text, removed in zip(
        rows, texts, compute_removed_positions(texts, width), strict=True
    ):
        spans = [range(span["start"], span["stop"]) for span in row["removed_spans"]]
        assert [position for span in spans for position in span] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(split(text)), len(removed))
        assert split(row["kept_text"]) == [
            w for n, w in enumerate(split(text)) if n not in removed
        ]
        assert removed or row["kept_text"] == text


def test_same_id_rows_are_not_deduplicated_and_null_ids_rank_last(spark):
    texts = ["a b c", "a b c", " x\ta b c\n\ny\nz", "a b c d e f"]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 2, None]))
    rows = records(remove_repeated_passages(docs, width=3, block_bytes=8))
    assert [row["kept_text"] for row in rows] == ["d e f", "a b c", "a b c", " x\ty\nz"]
    assert {(row["block"], row["a.b"]) for row in rows} == {("mine", "mine")}


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = [
        "timestamp_micros(5) AS at",
        "map('k', array(1.50)) AS nested",
        "NULL AS nothing",
    ]
    docs = documents(spark, ["a b", "a b"]).selectExpr(
        "int(doc_id)", "text", *extra_columns
    )
    assert records(
        remove_repeated_passages(docs, width=2).select(*docs.columns)
    ) == records(docs)


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_input_shorter_than_window_is_unchanged(spark, texts):
    rows = records(remove_repeated_passages(documents(spark, texts)))
    assert [row["kept_text"] for row in rows] == texts


def test_all_passes_reuse_one_text_shuffle(spark, data_root):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_relayed_routing_scans_input_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    deduplicated_df = remove_repeated_passages(
        docs, sketch=CountMin(Route(4, 2), line_bits=14)
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_merged_sketches_never_underestimate_and_rarely_overestimate(spark):
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64))
    sketch = CountMin(Route(3), line_bits=13)
    frequent_hashes = hashes[::50]
    counts = np.where(np.arange(len(frequent_hashes)) == 0, 10**6, 2)
    sketches = [
        sketch.sketch(0, hashes, np.ones(len(hashes))),
        sketch.sketch(1, frequent_hashes, counts),
    ]
    responses_df = sketch.merge(
        spark.createDataFrame(pa.concat_tables(sketches), sketch.schema)
    )
    estimates = sketch.estimates(responses_df.where("block = 0").toArrow())
    assert (
        estimates[0] == MAX_COUNT
        and (estimates[::50] >= 3).all()
        and (estimates >= 1).all()
    )
    assert (np.delete(estimates, np.s_[::50]) > 1).mean() < 0.02
