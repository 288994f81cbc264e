"""Queries that run the operators on a data directory's `documents` and `embeddings` tables.

Texts and token ids are reported as digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paychron.llm.bpe import BpeCodec
from paychron.llm.embedding_dedup import embedding_components
from paychron.llm.frames import select_with_aliases, extract_words
from paychron.llm.jaccard_join import jaccard_components
from paychron.llm.language_id import fit_language_model, identify_languages
from paychron.llm.licenses import scan_licenses
from paychron.llm.mixing import with_copy_counts
from paychron.llm.runtime import tokenizer_path
from paychron.llm.sharding import write_shards
from paychron.llm.substring_dedup import remove_repeated_passages
from paychron.llm.token_files import read_token_files, write_token_files
from paychron.sources.files import Files
from paychron.sources.tables import table_path
from paychron.sources.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    round_trip = codec.round_trip("text", packed=True)
    return select_with_aliases(
        select_with_aliases(read_documents(spark, data_dir), "doc_id", trip=round_trip),
        "doc_id",
        n_tokens=(F.octet_length("trip.token_ids") / 4).cast("long"),
        ids_sha256=F.sha2("trip.token_ids", 256),
        decoded_sha256=F.sha2("trip.decoded", 256),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mixture."""
    return select_with_aliases(
        with_copy_counts(read_documents(spark, data_dir)),
        *("doc_id", "size", "source_size", "target"),
        taken=F.col("size") * F.col("copies"),
        copies=F.col("copies"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    components = jaccard_components(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence phrase positions and notice template matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return select_with_aliases(
        scan_licenses(read_documents(spark, data_dir)),
        *("doc_id", "n_words"),
        n_base=F.size("places").cast("long"),
        first_word=F.array_min("places.start"),
        last_word=F.array_max("places.start"),
        base_labels=format_labels(F.col("places.label")),
        labels=format_labels(F.col("labels")),
        score=F.col("score"),
        n_matches=F.size("matches").cast("long"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~is_held_out))
    predictions = identify_languages(
        select_with_aliases(docs, "doc_id", "text", held_out=is_held_out), model
    )
    return predictions.drop("text")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards, then read back each document's shard assignment and the shard's size."""
    output_path = new_scratch_path(spark, "shards")
    sharded_docs = write_shards(read_documents(spark, data_dir), output_path)
    Files(spark, output_path).remove_own(output_path, at_exit=True)
    return sharded_docs.select("doc_id", "shard", "depth", "n_bytes", "shard_bytes")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    return select_with_aliases(
        remove_repeated_passages(
            read_documents(spark, data_dir).select("doc_id", "text")
        ),
        *("doc_id", "n_words", "n_removed"),
        kept_sha256=F.sha2(F.array_join(extract_words(F.col("kept_text")), " "), 256),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), output_path, tokenizer, end_id)
    Files(spark, output_path).remove_own(output_path, at_exit=True)
    return select_with_aliases(
        read_token_files(spark, output_path, packed=True),
        *("doc_id", "start"),
        n_tokens=(F.octet_length("token_ids") / 4).cast("long"),
        ids_crc32=F.crc32("token_ids"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return embedding_components(spark.read.parquet(table_path(data_dir, "embeddings")))
