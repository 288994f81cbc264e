import corpus_pipeline
from paychron.sources.workspace import materialize
from tests.llm.support import (
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    passage = generate_text("passage", 55)
    texts = {
        0: f"{generate_text(0, 200)}\n{passage}",
        1: generate_text(1, 30_000),
        2: generate_text(2, 100),
        3: generate_text(2, 100),
        4: generate_text(2, 100).upper() + " more",
        5: f"{generate_text(5, 80)}\n{passage}\nThe  end.",
        6: passage,
        7: "404 --- 500",
        8: None,
        9: "",
        None: generate_text(10, 20),
    }
    ids = [*texts, 2]
    langs = ["en", None] * 6
    sources = ["a", "b", None] * 4
    input_df = documents(
        spark, [*texts.values(), texts[2]], ids, lang=langs, source=sources
    )
    docs = with_conflicting_columns(input_df)
    rows_by_stage = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        rows_by_stage[name] = records(docs)
        assert name == "bpe" or docs.columns == columns
    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in rows_by_stage.items()
    }

    assert ids_by_stage["language_id"] == [None, 0, 1, 2, 2, 3, 4, 5, 6]
    assert ids_by_stage["jaccard_join"] == [None, 0, 1, 2, 5, 6]
    expected_texts = {n: texts[n] for n in (None, 0, 1, 2)} | {
        5: f"{generate_text(5, 80)}\nThe  end."
    }
    assert {
        row["doc_id"]: row["text"] for row in rows_by_stage["substring_dedup"]
    } == expected_texts
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows_by_stage["substring_dedup"]
    )
    assert (
        len(ids_by_stage["source_mix"]) > len(expected_texts)
        and ids_by_stage["bpe"] == ids_by_stage["source_mix"]
    )
    assert all(
        row["round_trips"] and row["n_tokens"] > 0 for row in rows_by_stage["bpe"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
