"""Build, query and reprocess dead-letter records for rejected messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from paychron.functions import json_objects as js
from paychron.functions.expressions import let
from paychron.functions.text import from_base64, to_base64
from paychron.functions.times import from_millis
from paychron.operators.decoding import decode_events
from paychron.operators.rows import with_columns_evaluated_once
from paychron.operators.validation import build_message_rules, validate
from paychron.schemas import ARRIVAL_ORDER, build_schema
from paychron.vocabulary import RAW_TOPIC, UNKNOWN_CURRENCY, UNKNOWN_SOURCE, Vocabulary

# Errors that can be resolved by adding the currency or source to the `Vocabulary`.
RETRYABLE_CODES = (UNKNOWN_CURRENCY, UNKNOWN_SOURCE)

# Dead letters can share a log position, so the payload is the tiebreaker.
RESUBMISSION_ORDER = [*ARRIVAL_ORDER, "original_payload_b64"]


def to_dead_letters(validated: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Build one dead letter per invalid message, with its origin, first error and raw payload."""
    return validated.where("NOT is_valid").select(
        F.lit(topic).alias("original_topic"),
        F.col("log_partition").alias("original_partition"),
        F.col("log_offset").alias("original_offset"),
        "error_code",
        "error_message",
        F.unix_millis("arrived_at").alias("failed_at_ts"),
        to_base64("payload").alias("original_payload_b64"),
    )


def with_payload(dead_letters: DataFrame) -> DataFrame:
    """Add the decoded `payload` string (null if decoding fails) and the `failed_at` timestamp."""
    decoded = with_columns_evaluated_once(
        dead_letters, payload=from_base64("original_payload_b64")
    )
    return decoded.withColumn("failed_at", from_millis("failed_at_ts"))


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse dead letters into a queryable table, extracting the event id where present."""
    parsed = js.parse_object(F.col("payload"), build_schema(event_id=VariantType()))
    event_id = let(
        parsed, lambda fields: js.variant_value_if_type(fields["event_id"], "STRING")
    )
    return with_payload(dead_letters).select(
        event_id.alias("event_id"),
        "payload",
        "error_code",
        "error_message",
        F.col("original_topic").alias("source_topic"),
        F.col("failed_at").alias("received_at"),
    )


def search_payloads(dead_letters: DataFrame, substring: str) -> DataFrame:
    """Return the dead letters whose payload contains the literal `substring`."""
    return with_payload(dead_letters).where(F.col("payload").contains(substring))


def count_by_code(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters and distinct messages per error code, ranked by descending frequency."""
    message_key = ["original_topic", "original_partition", "original_offset"]
    counts = dead_letters.groupBy("error_code").agg(
        F.count("*").alias("letters"), F.count_distinct(*message_key).alias("messages")
    )
    # There is only one row per error code, so an unpartitioned window is safe.
    rank = F.row_number().over(Window.orderBy(F.desc("letters"), "error_code"))
    return counts.withColumn("rank_no", rank.cast("bigint"))


def revalidate(dead_letters: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode and revalidate retryable dead letters as of their original failure time.

    Every input row is preserved in the `letter` struct, and `is_valid` flags those that now pass.
    """
    is_retryable = F.col("error_code").isin(*RETRYABLE_CODES) & F.isnotnull("failed_at")
    messages = with_payload(dead_letters.withColumn("letter", F.struct("*"))).select(
        "letter",
        F.col("failed_at").alias("arrived_at"),
        F.col("original_partition").alias("log_partition"),
        F.col("original_offset").alias("log_offset"),
        "original_payload_b64",
        F.when(is_retryable, F.col("payload")).alias("payload"),
    )
    return validate(decode_events(messages), build_message_rules(vocabulary)).drop(
        "payload", "metadata"
    )
