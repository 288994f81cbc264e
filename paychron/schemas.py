"""Key columns and explicit schemas for the payment history. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Composite key: payment IDs are only unique within a source system.
PAYMENT_KEY = ["payment_id", "source_system"]
VERSION_KEY = [*PAYMENT_KEY, "version"]
EVENT_KEY = [*PAYMENT_KEY, "event_id"]
SERIES_KEY = [
    "site",
    "metric",
    "instance",
    "topic",
    "topic_partition",
    "consumer_group",
]

LOG_POSITION = ["log_partition", "log_offset"]
# Shuffles do not preserve log order, so rows carry explicit sort keys. Both define a total order.
ARRIVAL_ORDER = ["arrived_at", *LOG_POSITION]
EVENT_ORDER = ["event_ts", *ARRIVAL_ORDER]

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
EPOCH_MILLIS = LongType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)
RATE = DecimalType(18, 6)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


LOG_RECORD = build_schema(log_partition=LONG, log_offset=LONG, arrived_at=TIMESTAMP)
MESSAGES = build_schema(LOG_RECORD, message_key=STRING, payload=STRING)
CDC_ENVELOPES = build_schema(LOG_RECORD, payload=STRING)

EVENT_FIELDS = build_schema(
    event_id=STRING,
    payment_id=STRING,
    source_system=STRING,
    event_type=STRING,
    event_ts=EPOCH_MILLIS,
    ingestion_ts=EPOCH_MILLIS,
    amount=STRING,
    currency=STRING,
    status=STRING,
    payer_id=STRING,
    payee_id=STRING,
    merchant_id=STRING,
    card_token=STRING,
)
EVENTS = build_schema(LOG_RECORD, EVENT_FIELDS, metadata=STRING)

HISTORY = build_schema(
    payment_id=STRING,
    source_system=STRING,
    version=LONG,
    event_id=STRING,
    event_type=STRING,
    status_normalized=STRING,
    event_ts=TIMESTAMP,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    processed_ts=TIMESTAMP,
    amount_original=AMOUNT,
    currency_original=STRING,
    amount_rub=AMOUNT,
    exchange_rate=RATE,
    payer_id=STRING,
    payee_id=STRING,
    merchant_id=STRING,
    merchant_name=STRING,
    merchant_category=STRING,
    card_token=STRING,
    is_current=INT,
    field_hash=STRING,
    processed_at=TIMESTAMP,
)
CURRENT = drop_fields(
    HISTORY, "event_id", "effective_from", "effective_to", "field_hash", "processed_at"
)
# Includes the RUB amount exactly as published, since the version's closing record must match it.
HISTORY_WITH_AMOUNT_TEXT = build_schema(HISTORY, amount_text=STRING)
ACCEPTED_IDS = build_schema(
    payment_id=STRING, source_system=STRING, event_id=STRING, arrived_at=TIMESTAMP
)

FEED_RECORD = build_schema(
    payment_id=STRING,
    source_system=STRING,
    version=LONG,
    event_type=STRING,
    status_normalized=STRING,
    event_ts=EPOCH_MILLIS,
    effective_from=EPOCH_MILLIS,
    effective_to=EPOCH_MILLIS,
    amount_rub=STRING,
    merchant_category=STRING,
)
PUBLISHED_CHANGES = build_schema(FEED_RECORD, published_at=TIMESTAMP)

DEAD_LETTERS = build_schema(
    original_topic=STRING,
    original_partition=LONG,
    original_offset=LONG,
    error_code=STRING,
    error_message=STRING,
    failed_at_ts=EPOCH_MILLIS,
    original_payload_b64=STRING,
)

# Message metrics per micro-batch. A message's wait time ends when its batch starts, and its
# latency is measured up to the batch commit.
COUNTERS = build_schema(
    committed_at=TIMESTAMP,
    messages=LONG,
    rejected=LONG,
    late=LONG,
    duplicates=LONG,
    new_versions=LONG,
    messages_per_s=DOUBLE,
    waiting_max_s=DOUBLE,
    working_s=DOUBLE,
    latency_p50_s=DOUBLE,
    latency_p99_s=DOUBLE,
    latency_max_s=DOUBLE,
    sla_met=BOOLEAN,
)

AUDIT_REQUESTS = build_schema(
    request_id=LONG, payment_id=STRING, source_system=STRING, as_of=TIMESTAMP
)

MERCHANTS = build_schema(
    merchant_id=STRING,
    merchant_name=STRING,
    merchant_category=STRING,
    valid_from=TIMESTAMP,
)
EXCHANGE_RATES = build_schema(
    currency=STRING,
    rate_to_eur=RATE,
    rate_to_rub=RATE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

METRIC_SAMPLES = build_schema(
    **dict.fromkeys(SERIES_KEY, STRING), sampled_at=TIMESTAMP, reading=DOUBLE
)
LOAD_SENDS = build_schema(
    send_id=LONG,
    run_id=LONG,
    site=STRING,
    scenario=STRING,
    step_no=INT,
    target_rps=DOUBLE,
    sent_at=TIMESTAMP,
    send_ms=DOUBLE,
    failed=BOOLEAN,
    processed_at=TIMESTAMP,
)
STAGE_SPANS = build_schema(
    span_id=LONG, trace_id=LONG, stage=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP
)
