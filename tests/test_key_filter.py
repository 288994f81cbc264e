import pytest

from paychron.operators import key_filter
from paychron.operators.key_filter import KeyBloomFilter
from paychron.operators.resolving import resolve_history
from tests.support import assert_same_rows, history, version


@pytest.mark.parametrize(
    "max_words, most_passing", [(key_filter.MAX_WORDS, 1500), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    bloom_filter = KeyBloomFilter.of(df.where("id < 1000"), ["key"])
    matched_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in bloom_filter.split(df)
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(10_000))
    assert set(range(1000)) <= set(matched_ids) and len(matched_ids) <= most_passing
    assert bloom_filter.words.count() <= max_words


def test_resolve_history_with_few_rewrites_matches_full_resolution(spark):
    rows = [version(i, i) for i in range(1, 200)]
    rewrites = [rows[0], version(2, 2, end=3), version(3, 3, end=4, written=3)]
    history_df = history(
        spark, [*rows, *rewrites, version(4, 4, card_token="wins the tie")]
    )
    resolved_df = resolve_history(history_df, few_rewrites=True)
    assert_same_rows(resolved_df.toArrow(), resolve_history(history_df).toArrow())
