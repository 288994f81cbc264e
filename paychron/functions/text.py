"""Hashing, identifier tokenization and base64 helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PREFIX = "TOK-"
TOKEN_DIGITS = 16


def content_hash(column_names: Sequence[str]) -> Column:
    """Return the SHA-256 of the '|'-joined columns. Nulls become 'None' to match stored hashes."""
    null_placeholder = F.lit("None")
    return F.sha2(
        F.concat_ws(
            "|", *(F.coalesce(name, null_placeholder) for name in column_names)
        ),
        256,
    )


def token(column_name: str, salt: str = "") -> Column:
    """Mask an identifier with a deterministic token. Nulls and empty strings are unchanged."""
    value = F.col(column_name)
    digest = F.substring(F.sha2(F.concat(F.lit(salt), value), 256), 1, TOKEN_DIGITS)
    masked = F.concat(F.lit(TOKEN_PREFIX), F.upper(digest))
    return F.when(value != "", masked).otherwise(value)


def to_base64(column_name: str) -> Column:
    """Encode UTF-8 text as padded base64 without line breaks. Null becomes an empty string."""
    encoded = F.base64(F.coalesce(column_name, F.lit("")).cast("binary"))
    return F.replace(encoded, F.lit("\r\n"), F.lit(""))


def from_base64(column_name: str) -> Column:
    """Decode standard padded base64 to text, or return null for invalid base64 or UTF-8."""
    encoded = F.col(column_name)
    is_valid_base64 = (F.octet_length(encoded) % 4 == 0) & encoded.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.try_validate_utf8(
        F.unbase64(F.when(is_valid_base64, encoded)).cast("string")
    )
