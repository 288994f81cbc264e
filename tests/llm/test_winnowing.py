import random

import pytest
import xxhash
from pyspark.sql import functions as F

from paychron.llm.winnowing import (
    GRAM_SIZE,
    WINDOW,
    format_fingerprint,
    fingerprint,
    likeness,
    matches,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def hash_ngram(words):
    value = 0
    for word in words:
        value = (value << 1 | value >> 63) % 2**64 ^ xxhash.xxh64_intdigest(
            word.encode(), 42
        )
    return value - 2**64 * (value >> 63)


def select_fingerprints(hashes, window):
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    spans = (range(start, min(start + window, len(hashes))) for start in starts)
    positions = {
        min(span, key=lambda position: (hashes[position], -position)) for span in spans
    }
    return [
        {"position": position, "hash": hashes[position]}
        for position in sorted(positions)
    ]


def compare_pairs(spark, pairs):
    left, right = zip(*pairs)
    fingerprint_columns = {
        "a": fingerprint(F.col("text")),
        "b": fingerprint(F.col("source")),
    }
    pairs_df = documents(spark, left, source=right).withColumns(fingerprint_columns)
    a, b = F.col("a"), F.col("b")
    return records(
        pairs_df.withColumns({"likeness": likeness(a, b), "matches": matches(a, b)})
    )


@pytest.mark.parametrize("gram, window", [(GRAM_SIZE, WINDOW), (1, 1), (7, 3)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    texts = [generate_text(n, n, 3) for n in range(45)] + [
        generate_text(1, 30_000),
        "same " * 40,
    ]
    fingerprints_df = documents(spark, texts).withColumn(
        "f", fingerprint(F.col("text"), gram, window)
    )
    for row in records(fingerprints_df):
        words = row["text"].split()
        starts = range(max(len(words) - gram + 1, bool(words)))
        assert row["f"] == select_fingerprints(
            [hash_ngram(words[start : start + gram]) for start in starts], window
        )


def test_ties_select_rightmost_minimum(spark):
    hashes = F.lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    (entries,) = spark.range(1).select(winnow(hashes, 4)).first()
    assert list(map(tuple, entries)) == [(3, 17), (6, 17), (8, 8), (11, 39), (15, 17)]


def test_passage_at_guarantee_threshold_is_always_matched_at_correct_offset(spark):
    rng = random.Random(1)
    length = GRAM_SIZE + WINDOW - 1
    offsets = [(rng.randrange(30), rng.randrange(30)) for _ in range(100)]

    def make_text_with_passage(passage_seed, offset):
        prefix = generate_text(rng.random(), offset)
        suffix = generate_text(rng.random(), 9)
        return f"{prefix} {generate_text(passage_seed, length)} {suffix}"

    pairs = [
        (
            make_text_with_passage(n, left_offset),
            make_text_with_passage(n, right_offset),
        )
        for n, (left_offset, right_offset) in enumerate(offsets)
    ]
    for row, (left_offset, right_offset) in zip(compare_pairs(spark, pairs), offsets):
        assert row["matches"]
        for match in row["matches"]:
            assert (
                0
                <= match["position"] - left_offset
                == match["other"] - right_offset
                <= length - GRAM_SIZE
            )


def test_matches_in_long_texts_point_to_first_occurrence(spark):
    text = generate_text(1, 100_000)
    (row,) = compare_pairs(spark, [(text, f"new {text} {text}")])
    assert len(row["matches"]) > 100_000 / WINDOW
    assert {match["other"] - match["position"] for match in row["matches"]} == {1}


def test_similarity_ignores_formatting_and_decreases_with_edits(spark):
    text = generate_text(1, 600)
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (text, f"{generate_text(1, 400)} {generate_text(2, 200)}"),
        (text, generate_text(3, 600)),
        (None, "!?"),
        ("", "word"),
        (
            "今日は天気が良いので公園を散歩しました",
            "昨日も今日は天気が良いので公園を散歩しました",
        ),
    ]
    rows = compare_pairs(spark, pairs)
    reformatted, edited, unrelated, both_empty, one_empty, cjk = (
        row["likeness"] for row in rows
    )
    assert (reformatted, unrelated, both_empty, one_empty) == (1, 0, 1, 0)
    assert 0.4 < edited < 0.6 and cjk > 0


def test_identical_edge_case_texts_have_identical_fingerprints(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    formatted = [
        row["f"]
        for row in records(
            docs.withColumn("f", format_fingerprint(fingerprint(docs.text)))
        )
    ]
    assert formatted[: len(EDGE_CASE_TEXTS)] == formatted[len(EDGE_CASE_TEXTS) :]
    assert formatted[:3] == ["", "", ""] and all(formatted[3 : len(EDGE_CASE_TEXTS)])
    assert documents(spark, []).select(fingerprint(F.col("text"))).count() == 0
