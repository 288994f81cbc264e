import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paychron.llm import language_id
from paychron.llm.language_id import (
    START,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": ["der Hund läuft über die Straße", "die Katze schläft auf dem Dach"],
    "en": ["the dog runs over the street", "the cat sleeps on the roof"],
}


def iter_byte_contexts(text, order):
    data = bytes([START] * order) + (text or "").encode()
    for position in range(order, len(data)):
        yield [
            data[position - depth : position] for depth in range(order, -1, -1)
        ], data[position]


def compute_reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length (method C with exclusion), one byte and one escape at a time."""
    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for sample in training_texts for step in iter_byte_contexts(sample, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_language_models(spark, texts_by_lang=TRAINING_TEXTS, **options):
    langs, texts = zip(
        *((lang, text) for lang in texts_by_lang for text in texts_by_lang[lang])
    )
    return fit_language_model(
        with_conflicting_columns(documents(spark, texts, lang=langs)), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_models(
        spark, TRAINING_TEXTS | {None: ["unlabelled"], "xx": [None, "123"]}
    )


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_are_exact_across_chunks(spark, monkeypatch, order):
    fitted_model = fit_language_models(spark, order=order)
    monkeypatch.setattr(language_id, "_CHUNK_BYTES", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "the cat runs",
        "die Straße schläft",
        generate_text(1, 40),
    ]
    expected = [
        [
            compute_reference_ppm_bits(TRAINING_TEXTS[lang], text, order)
            for lang in TRAINING_TEXTS
        ]
        for text in texts
    ]
    assert fitted_model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 + 3!",
        "the dog",
        "the dog " * 1000 + "die Katze schläft " * 300_000,
    ]
    docs = with_conflicting_columns(documents(spark, texts, lang=["de"] * 5))
    rows = records(identify_languages(docs, model))
    assert list(model.trees) == ["de", "en"]
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "en", "de"]
    assert [round(row["score"], 3) for row in rows] == [0, 0, 0, 1, 1]
    assert {row["row"] for row in rows} == {"mine"} and "Score" not in rows[0]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_three_way_tie_is_broken_alphabetically_and_filtered_out(spark):
    tied_model = fit_language_models(spark, dict.fromkeys("cab", ["same"]))
    docs = documents(spark, ["same"])
    (row,) = records(identify_languages(docs, tied_model))
    assert (row["lang_pred"], row["score"]) == ("a", pytest.approx(1 / 3))
    assert filter_by_language_score(docs, tied_model).count() == 0


def test_filter_keeps_duplicate_rows_and_fills_missing_labels(spark, model):
    texts = ["the cat", "the cat", "the dog", "...", None]
    langs = [None, None, "fr", "en", "en"]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, 2, 3], lang=langs)
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row["lang"] for row in records(filtered_df)] == ["fr", "en", "en"]


def test_model_fit_without_labels_only_filters_texts_without_letters(spark):
    docs = documents(spark, ["text", "123"])
    empty_model = fit_language_model(docs)
    assert [
        row["lang_pred"] for row in records(identify_languages(docs, empty_model))
    ] == ["und", "und"]
    assert [
        row["text"] for row in records(filter_by_language_score(docs, empty_model))
    ] == ["text"]


def test_training_sample_is_bounded(spark):
    texts_by_lang = {"en": [letter * 10 for letter in "abcdefgh"]}
    assert (
        len(
            fit_language_models(spark, texts_by_lang, sample_docs=3)
            .trees["en"]
            .levels[0]
            .grams
        )
        == 3
    )
    assert (
        len(
            fit_language_models(spark, texts_by_lang, sample_bytes=15)
            .trees["en"]
            .levels[0]
            .grams
        )
        == 2
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_models(spark, max_languages=1)
