"""Ingestion plans that decode, validate and enrich raw records and handle dead letters."""

from pyspark.sql import DataFrame, SparkSession

from paychron.functions.times import from_millis
from paychron.jobs import load
from paychron.operators import dead_letters, decoding, drift, enrichment, validation
from paychron.plans.inputs import read_dimensions, read_valid_events
from paychron.schemas import EVENT_FIELDS, LOG_POSITION, PAYMENT_KEY
from paychron.sources.store import PaymentStore
from paychron.sources.tables import read_table
from paychron.sources.workspace import new_scratch_path
from paychron.sources.writing import build_monthly_writer, write_and_read_by_flag

CONVERSION = [
    "currency",
    "amount_original",
    "exchange_rate",
    "rate_source",
    "amount_rub",
]


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message into a typed event, setting `decoded` to false if parsing fails."""
    decoded = decoding.decode_events(read_table(spark, data_dir, "payment_messages"))
    return decoded.select(*LOG_POSITION, "decoded", *EVENT_FIELDS.names, "metadata")


def decode_evolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages of both schema versions; the newer schema adds `channel`."""
    messages = read_table(spark, data_dir, "payment_messages")
    decoded = decoding.decode_events(messages, added_fields=["channel"]).where(
        "decoded"
    )
    return decoded.select(
        *LOG_POSITION, "event_id", *PAYMENT_KEY, "schema_version", "channel"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields each source added, removed or retyped in a week of messages, and when."""
    return drift.schema_drift(read_table(spark, data_dir, "week_messages"))


def unwrap_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract events from a source database's CDC insert and update envelopes."""
    cdc_events = decoding.open_envelopes(read_table(spark, data_dir, "cdc_envelopes"))
    return cdc_events.where("decoded").select(
        *LOG_POSITION, "op", "ts_ms", *EVENT_FIELDS.names
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected events separately, recording the first failed rule for each reject."""
    validated = validation.validate(read_table(spark, data_dir, "payment_events"))
    results = validated.select(
        *LOG_POSITION, "event_id", "is_valid", "error_code", "failed_rule"
    )
    return write_and_read_by_flag(
        results, "is_valid", new_scratch_path(spark, "validated")
    )


def validation_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structural check failures by source and rule, including every rule an event fails."""
    return validation.count_rule_failures(read_table(spark, data_dir, "payment_events"))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's source-specific status to its canonical value."""
    normalized = enrichment.normalize_status(
        read_table(spark, data_dir, "payment_events")
    )
    return normalized.select(
        *LOG_POSITION, "source_system", "status", "status_normalized", "is_mapped"
    )


def convert_to_rub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid event's amount to RUB at the latest rate and record the rate source."""
    rates = read_table(spark, data_dir, "exchange_rates")
    converted = enrichment.convert_amounts(read_valid_events(spark, data_dir), rates)
    return converted.select(*LOG_POSITION, *CONVERSION)


def convert_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid event's amount to RUB using the exchange rate as of its event time."""
    events = read_valid_events(spark, data_dir)
    rates = read_table(spark, data_dir, "exchange_rates")
    converted = enrichment.convert_amounts(events, rates, as_of=from_millis("event_ts"))
    return converted.select(*LOG_POSITION, *CONVERSION, "rate_valid_from")


def attach_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its merchant's latest name and category, if the ID has a match."""
    enriched = enrichment.attach_merchant(
        read_table(spark, data_dir, "payment_events"),
        read_table(spark, data_dir, "merchants"),
    )
    return enriched.select(
        *LOG_POSITION, "merchant_id", "merchant_found", *enrichment.MERCHANT_FIELDS
    )


def latest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each merchant."""
    return enrichment.get_latest_merchants(read_table(spark, data_dir, "merchants"))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and enrich valid events, adding the change-detection hash."""
    events = read_valid_events(spark, data_dir)
    enriched = enrichment.enrich(events, read_dimensions(spark, data_dir))
    return enriched.select(*LOG_POSITION, *enrichment.ENRICHED_FIELDS)


def enrichment_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmapped statuses, missing rates and unknown merchants per day (DQ-010 to DQ-012)."""
    events = read_valid_events(spark, data_dir)
    return enrichment.enrichment_misses(events, read_dimensions(spark, data_dir))


def tokenize_personal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace payer, payee and card identifiers with deterministic tokens so events can be shared."""
    tokenized = enrichment.tokenize(read_table(spark, data_dir, "payment_events"))
    return tokenized.select(
        *LOG_POSITION, "event_id", "payment_id", *enrichment.PERSONAL_IDS
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events and rejects separately and return the dead letters."""
    store = PaymentStore.create(spark, new_scratch_path(spark, "quarantine"))
    load.quarantine(read_table(spark, data_dir, "payment_messages"), store)
    return store.dead_letters()


def load_dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dead letters with decoded payloads into a table partitioned by month."""
    parsed = dead_letters.parse_dead_letters(
        read_table(spark, data_dir, "dead_letters")
    )
    output_path = new_scratch_path(spark, "dead-letter-table")
    build_monthly_writer(
        parsed, "received_month", "received_at", ["received_at"]
    ).parquet(output_path)
    return spark.read.schema(parsed.schema).parquet(output_path).drop("received_month")


def search_dead_letters(
    spark: SparkSession, data_dir: str, text: str = "MCH-00000000"
) -> DataFrame:
    """Return the dead letters whose original payload contains `text`."""
    matches = dead_letters.search_payloads(
        read_table(spark, data_dir, "dead_letters"), text
    )
    position_columns = ["original_partition", "original_offset"]
    return matches.select(
        *position_columns, "error_code", "error_message", "failed_at", "payload"
    )


def dead_letters_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by error code, ranked by descending frequency."""
    return dead_letters.count_by_code(read_table(spark, data_dir, "dead_letters"))
