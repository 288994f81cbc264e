from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from paychron.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from paychron.llm.runtime import tokenizer_path
from paychron.llm.token_files import BatchEncoder, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 1), (BYTE_TOKENIZER, 70_000)]
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, settings, tmp_path, name, end_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        "no id",
        "twin a",
        "twin b",
        "twin b",
        *EDGE_CASE_TEXTS,
        "a ́b",
        generate_text(1, 20_000, 900),
    ]
    ids = [None, -5, -5, -5, *range(0, 7 * (len(texts) - 4), 7)]
    docs = with_conflicting_columns(documents(spark, texts[::-1], ids[::-1]))
    output_dir, tokenizer = tmp_path / "run #1", Tokenizer.from_file(
        str(tokenizer_path(name))
    )
    expected = [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id]
        for t in texts
    ]
    starts = [0, *accumulate(map(len, expected))]

    parts = records(
        write_token_files(docs, str(output_dir), tokenizer_path(name), end_id),
        by="part",
    )
    (output_dir / "parts" / "000000-lost-attempt.tokens").write_bytes(
        b"left by a lost executor"
    )
    rows = records(read_token_files(spark, str(output_dir)), by="start")
    assert [tuple(row.values()) for row in rows] == list(zip(ids, starts, expected))

    assert len(parts) > 3
    for part in parts:
        stem = output_dir / "parts" / part["name"]
        tokens = np.memmap(f"{stem}.tokens", "<u2" if end_id < 2**16 else "<u4", "r")
        offsets = np.memmap(f"{stem}.offsets", "<u8", "r")
        assert tokens[: offsets[1]].tolist() == expected[part["doc_base"]]
        assert (part["token_base"], offsets[-1]) == (
            starts[part["doc_base"]],
            len(tokens),
        )


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert BatchEncoder(tokenizer_path(WORD_TOKENIZER).read_text()).is_word_wise
    assert not BatchEncoder(tokenizer_path(BYTE_TOKENIZER).read_text()).is_word_wise


def test_empty_input_writes_no_parts_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, args[1]).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
