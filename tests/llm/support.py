"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from paychron.schemas import LONG, STRING, build_schema
from tests.support import create_df

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "block",
    "place",
    "salt",
    "hash",
    "size",
    "Score",
    "n_words",
    "a.b",
]

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words\n",
    "no break and wide spaces, \x00 NUL \x85 and \x1c controls",
    "Ünïcödé İ ΟΔΟΣ é 漢字かな 🙂👩‍👩‍👧 \U00011de0 ՘x",
    "It's they'll 're '' 12345 <|endoftext|><|endoftext <|startoftext|>",
    "12 34 -- !!",
]


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame from `texts`, with IDs starting at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        | {name: values[index] for name, values in columns.items()}
        for index, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def records(df, by="doc_id"):
    return df.orderBy(by).toArrow().to_pylist()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, vocab_size=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        ids_to_merge = {component_ids[src], component_ids[dst]}
        if len(ids_to_merge) > 1:
            component_ids = {
                node: min(ids_to_merge) if old_id in ids_to_merge else old_id
                for node, old_id in component_ids.items()
            }
    return component_ids


def run_duckdb_query(data_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()
