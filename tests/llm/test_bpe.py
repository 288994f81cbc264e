import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paychron.llm.bpe import (
    BpeCodec,
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from paychron.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from paychron.llm.runtime import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'stlrve1!é漢🙂 ՘",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|end",
    "aaaa",
    "====",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(BYTE_TOKENIZER))


def encode_in_chunks(vocabulary, text, chunk_size):
    encoder = Encoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(
        b"".join(encoded_chunks) + encoder.feed("", is_last=True), np.int32
    ).tolist()


def build_vocabulary(merges):
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    return Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40),
    st.integers(1, 9),
)
def test_encoding_matches_reference_for_any_chunk_size(
    library, vocabulary, fragments, chunk_size
):
    text = "".join(fragments)
    assert (
        encode_in_chunks(vocabulary, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_unicode_character_classes_match_reference(library, vocabulary):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x40000, 13),
    ]
    text = "".join(
        f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
    )
    assert (
        encode_in_chunks(vocabulary, text, 500)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("alphabet", ["a", "=-", " ", "01", "etaoinshr", "ÃÂ"])
def test_encodes_long_word_incrementally_in_constant_memory(
    library, vocabulary, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=6 * vocabulary.window))
    encoder, encoded = Encoder(vocabulary), b""
    for offset in range(0, len(text), 100):
        encoded += encoder.feed(text[offset : offset + 100])
        assert len(encoder.open_piece) < vocabulary.window and len(encoder.unread) < 20
    encoded += encoder.feed("", is_last=True)
    assert np.frombuffer(encoded, np.int32).tolist() == library.encode(text).ids


def test_lookahead_equals_longest_merge_chain():
    chain = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_lookahead_bytes(chain) == 4
    assert (
        build_vocabulary(chain).merged(b"abcd")[1]
        != build_vocabulary(chain).merged(b"abcde")[1]
    )
    assert compute_lookahead_bytes(chain[::-1]) == 1
    assert compute_lookahead_bytes([]) == 0


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: rng.randint(3, len(tokens))], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    small_vocab = build_vocabulary(merges)
    data = b"".join(rng.choices(tokens, k=300))
    assert np.frombuffer(
        small_vocab.whole_piece(data), np.int32
    ).tolist() == small_vocab.merged(data)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_on_invalid_utf8(
    library, vocabulary, token_ids
):
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed(np.array([token_id])) for token_id in token_ids)
    text += decoder.feed(np.zeros(0, int), is_last=True)
    assert text == library.decode(token_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="earlier"):
        build_vocabulary([(b"ab", b"c"), (b"a", b"b")])


def test_loads_merges_in_string_format(tmp_path, vocabulary):
    config = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text())
    config["model"]["merges"] = [" ".join(pair) for pair in config["model"]["merges"]]
    (tmp_path / "older.json").write_text(json.dumps(config))
    assert Vocabulary.load(tmp_path / "older.json").merged(
        b" the"
    ) == vocabulary.merged(b" the")


def test_dataframe_encode_decode_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 400_000, 500)]
    codec = BpeCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    encoded_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    round_trip_cols = {"back": codec.decode("ids"), "trip": codec.round_trip("text")}
    rows = records(encoded_df.withColumns(round_trip_cols))
    assert all(
        row["trip"] == {"token_ids": row["ids"], "decoded": row["back"]} for row in rows
    )
    assert [row["ids"] for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row["back"] for row in rows] == [text or "" for text in texts]
    assert documents(spark, []).select(codec.encode("text")).count() == 0

    invalid_ids_df = spark.range(2).select(
        F.when(F.col("id") == 1, F.lit([64, None, -5, 65])).alias("ids")
    )
    assert sorted(
        row[0] for row in invalid_ids_df.select(codec.decode("ids")).collect()
    ) == ["", "ab"]
