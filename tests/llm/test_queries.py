import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from paychron.llm import queries, queries_sql
from paychron.llm.runtime import tokenizer_path
from tests.llm.support import run_duckdb_query, records
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def table(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def encode_with_reference_tokenizer(tokenizer_name, docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in docs
    ]


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "embedding_dedup"])
def test_results_match_reference_sql(spark, data_dir, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert_same_rows(
        actual, run_duckdb_query(data_dir, getattr(queries_sql, name.upper()))
    )


def test_round_trip_digests_match_reference_tokenizer(spark, data_dir, table):
    rows = records(queries.bpe_round_trip(spark, data_dir))
    for row, doc, ids in zip(
        rows,
        table,
        encode_with_reference_tokenizer(queries.BYTE_TOKENIZER, table),
        strict=True,
    ):
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256((doc["text"] or "").encode()).hexdigest()
        )


def test_token_files_round_trip_every_document_at_expected_offset(
    spark, data_dir, table
):
    rows = records(queries.token_files(spark, data_dir))
    start = 0
    for row, doc, ids in zip(
        rows,
        table,
        encode_with_reference_tokenizer(queries.WORD_TOKENIZER, table),
        strict=True,
    ):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4"))
        assert tuple(row.values()) == (doc["doc_id"], start, len(ids) + 1, checksum)
        start += len(ids) + 1


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, table):
    rows = zip(records(queries.language_id(spark, data_dir)), table, strict=True)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in rows if row["held_out"]
    ]
    assert len(is_correct) == sum(
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in table
    )
    assert np.mean(is_correct) >= 0.95


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.license_scan, queries.shards]
)
def test_native_queries_cover_all_documents_without_python_udfs(
    spark, data_dir, table, query
):
    result = query(spark, data_dir)
    assert [row["doc_id"] for row in records(result)] == [
        doc["doc_id"] for doc in table
    ]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
