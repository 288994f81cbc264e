"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, including any extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paychron.llm.bpe import BpeCodec
from paychron.llm.frames import select_with_aliases
from paychron.llm.jaccard_join import drop_near_duplicates
from paychron.llm.language_id import fit_language_model, filter_by_language_score
from paychron.llm.mixing import mix
from paychron.llm.queries import BYTE_TOKENIZER, read_documents
from paychron.llm.runtime import keeping_only_result, tokenizer_path
from paychron.llm.substring_dedup import remove_repeated_passages
from paychron.sources.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no single labelled language.

    A null `lang` is filled with the predicted language.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all their words.

    `n_chars` is recomputed from the new text. Documents with nothing removed are unchanged.
    """
    other_columns = F.struct("*").dropFields("text")
    deduplicated = remove_repeated_passages(
        select_with_aliases(docs, "doc_id", "text", rest=other_columns)
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("kept_text"),
        "n_chars": F.when(is_unchanged, F.col("rest.n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    filtered_docs = deduplicated.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the default mixture. Repeated documents keep their id."""
    return mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and check that it round-trips, treating null as empty."""
    codec = BpeCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    metadata_columns = "doc_id", "lang", "source"
    return select_with_aliases(
        select_with_aliases(
            docs, *metadata_columns, "text", trip=codec.round_trip("text")
        ),
        *metadata_columns,
        token_ids=F.col("trip.token_ids"),
        n_tokens=F.size("trip.token_ids").cast("long"),
        round_trips=F.col("trip.decoded") == F.coalesce("text", F.lit("")),
    )


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


@keeping_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate Parquet tables to the shared directory."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
