"""DataFrame helpers for avoiding column name collisions and handling skewed joins."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.operators.rows import lookup

WORD = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 500_000
MIN_SALTED_ROWS = 1_000
MAX_SALTED_KEYS = 1_000
SALTS = 512


def extract_words(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of `text`, for use as a fixed-width key."""
    return F.unhex(F.sha2(text, 256))


def document_hash(seed: int = 0) -> Column:
    """Return a deterministic hash of each document's id, or of its text if the id is null."""
    return F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    )


def row_hash(seed: int = 0) -> Column:
    """Like `document_hash`, but also hash the text to distribute rows that share an id."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")


def select_with_aliases(
    rows: DataFrame, *columns: Column | str, **aliases: Column
) -> DataFrame:
    return rows.select(
        *columns, *(column.alias(name) for name, column in aliases.items())
    )


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct so they cannot collide with `temp_columns`."""
    return select_with_aliases(rows, row=F.struct("*"), **temp_columns)


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `row` struct and append `result_columns`, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    count_column: str,
    salt_hash: Column,
) -> DataFrame:
    """Left-join `rows` to a materialized `lookup_table` with per-key row counts in `count_column`.

    Hot keys are salted with `salt_hash` to distribute them across tasks. Every other key has few
    rows or accounts for less than 0.1% of the total.
    """
    frequent_keys = lookup_table.where(F.col(count_column) >= MIN_SALTED_ROWS).orderBy(
        F.desc(count_column)
    )
    hot_key_hashes = [
        row[0]
        for row in frequent_keys.limit(MAX_SALTED_KEYS)
        .select(F.xxhash64(key))
        .collect()
    ]
    if not hot_key_hashes:
        return lookup(rows, lookup_table, [key])
    n_salts = (
        F.when(F.xxhash64(key).isin(hot_key_hashes), SALTS).otherwise(1).cast("long")
    )
    salted_rows = rows.withColumn("salt", F.pmod(salt_hash, n_salts))
    replicated_table = lookup_table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup(salted_rows, replicated_table, [key, "salt"]).drop("salt")


def broadcast_or_salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    count_column: str,
    salt_hash: Column,
) -> DataFrame:
    """Like `salted_lookup`, but broadcast `lookup_table` if it has few rows. Assumes narrow rows."""
    if lookup_table.count() <= MAX_BROADCAST_ROWS:
        return lookup(rows, F.broadcast(lookup_table), [key])
    return salted_lookup(rows, lookup_table, key, count_column, salt_hash)
