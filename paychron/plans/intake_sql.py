"""DuckDB reference queries for the `intake` plans. Requires a UTC session with the tables as views.

Constants are duplicated rather than imported so that an error in either implementation causes a mismatch.
"""


def parse_amount_sql(amount_expr: str) -> str:
    pattern = r"[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*"
    return f"if(regexp_full_match({amount_expr}, '{pattern}'), try_cast({amount_expr} AS DECIMAL(18, 4)), NULL)"


def decoded(messages: str) -> str:
    """Return SQL that adds the event fields parsed from the `payload` column of `messages`."""
    return f"""
    WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM {messages}),
    judged AS (
        SELECT *, coalesce(
            json_type(doc) = 'OBJECT'
            AND list_has_all(json_keys(doc), ['event_id', 'payment_id', 'source_system',
                'event_type', 'event_ts', 'ingestion_ts', 'amount', 'currency', 'status'])
            AND regexp_full_match(doc ->> 'event_ts', '-?[0-9]+')
            AND regexp_full_match(doc ->> 'ingestion_ts', '-?[0-9]+')
            AND try_cast(doc ->> 'event_ts' AS BIGINT) IS NOT NULL
            AND try_cast(doc ->> 'ingestion_ts' AS BIGINT) IS NOT NULL, false) AS decoded,
            if(decoded, doc, NULL) AS event
        FROM parsed)
    SELECT * EXCLUDE (doc),
        event ->> 'event_id' AS event_id, event ->> 'payment_id' AS payment_id,
        event ->> 'source_system' AS source_system, event ->> 'event_type' AS event_type,
        (event ->> 'event_ts')::BIGINT AS event_ts,
        (event ->> 'ingestion_ts')::BIGINT AS ingestion_ts,
        event ->> 'amount' AS amount, event ->> 'currency' AS currency,
        event ->> 'status' AS status, event ->> 'payer_id' AS payer_id,
        event ->> 'payee_id' AS payee_id, event ->> 'merchant_id' AS merchant_id,
        event ->> 'card_token' AS card_token
    FROM judged"""


def validate_sql(
    events: str, extra_sources: str = "", extra_currencies: str = ""
) -> str:
    """Return SQL that validates `events`, adding `amount_original`, `failed_rule` and `error_code`."""
    return rf"""
    SELECT *, {parse_amount_sql("amount")} AS amount_original,
        CASE
            WHEN coalesce(event_id, '') = '' THEN 'required_event_id'
            WHEN coalesce(payment_id, '') = '' THEN 'required_payment_id'
            WHEN coalesce(source_system, '') = '' THEN 'required_source_system'
            WHEN coalesce(event_type, '') = '' THEN 'required_event_type'
            WHEN coalesce(amount, '') = '' THEN 'required_amount'
            WHEN coalesce(currency, '') = '' THEN 'required_currency'
            WHEN regexp_full_match(payment_id, '[\s\v\x85\pZ]+') THEN 'blank_payment_id'
            WHEN source_system NOT IN ({_SOURCES} {extra_sources}) THEN 'unknown_source'
            WHEN currency NOT IN ({_CURRENCIES} {extra_currencies}) THEN 'unknown_currency'
            WHEN coalesce(amount_original, 0) <= 0 THEN 'bad_amount'
            WHEN {_CLOCK_SKEW_SECONDS} > 60 THEN 'future_event'
            WHEN {_CLOCK_SKEW_SECONDS} < -30 * 86400 THEN 'stale_event'
            WHEN status IS NULL THEN 'null_status'
        END AS failed_rule,
        CASE
            WHEN failed_rule = 'unknown_source' THEN 'E004'
            WHEN failed_rule = 'unknown_currency' THEN 'E003'
            WHEN failed_rule IN ('bad_amount', 'future_event', 'stale_event') THEN 'E001'
            WHEN failed_rule IS NOT NULL THEN 'E002'
        END AS error_code
    FROM {events}"""


def filter_valid_sql(
    events: str, extra_sources: str = "", extra_currencies: str = ""
) -> str:
    validated = validate_sql(events, extra_sources, extra_currencies)
    return f"(SELECT * FROM ({validated}) WHERE failed_rule IS NULL)"


def normalize_status_sql(events: str) -> str:
    return f"""
    WITH spellings (source_system, status, common) AS (VALUES
        ('ACQUIRING', 'NEW', 'PENDING'), ('ACQUIRING', 'AUTH_OK', 'AUTHORIZED'),
        ('ACQUIRING', 'SETTLED', 'COMPLETED'), ('ACQUIRING', 'DECLINED', 'FAILED'),
        ('ACQUIRING', 'REVERSED', 'REFUNDED'), ('ACQUIRING', 'VOID', 'CANCELLED'),
        ('MOBILE_APP', 'processing', 'PENDING'), ('MOBILE_APP', 'authorized', 'AUTHORIZED'),
        ('MOBILE_APP', 'done', 'COMPLETED'), ('MOBILE_APP', 'failed', 'FAILED'),
        ('MOBILE_APP', 'refund', 'REFUNDED'), ('MOBILE_APP', 'cancelled', 'CANCELLED'),
        ('INTERNET_BANKING', 'INIT', 'PENDING'), ('INTERNET_BANKING', 'CONFIRMED', 'AUTHORIZED'),
        ('INTERNET_BANKING', 'EXECUTED', 'COMPLETED'), ('INTERNET_BANKING', 'ERROR', 'FAILED'),
        ('INTERNET_BANKING', 'REVERSED', 'REFUNDED'), ('INTERNET_BANKING', 'CANCELED', 'CANCELLED'),
        ('BATCH_TRANSFER', 'QUEUED', 'PENDING'), ('BATCH_TRANSFER', 'PROCESSED', 'COMPLETED'),
        ('BATCH_TRANSFER', 'REJECTED', 'FAILED'))
    SELECT e.*, coalesce(common, upper(status)) AS status_normalized,
        common IS NOT NULL AS is_mapped
    FROM {events} e LEFT JOIN spellings USING (source_system, status)"""


def converted(events: str, as_of: str = "TIMESTAMPTZ '9999-12-31'") -> str:
    """Return SQL that converts valid `events` to RUB at the rates effective at `as_of` (default: latest)."""
    return f"""
    WITH quotes AS (
        SELECT currency, valid_from, max(rate_to_rub) AS quote
        FROM exchange_rates WHERE currency <> 'RUB' GROUP BY ALL),
    fallbacks (currency, fallback) AS (
        VALUES ('USD', 90), ('EUR', 97), ('CNY', 12.5), ('GBP', 113))
    SELECT e.*, valid_from AS rate_valid_from,
        coalesce(quote, fallback, 1)::DECIMAL(18, 6) AS exchange_rate,
        CASE WHEN e.currency = 'RUB' THEN 'base' WHEN quote IS NOT NULL THEN 'table'
             WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'default' END AS rate_source,
        try_cast(round(amount_original::DECIMAL(20, 4) * exchange_rate, 4) AS DECIMAL(18, 4))
            AS amount_rub
    FROM (SELECT *, {as_of} AS rate_clock FROM {events}) e
    ASOF LEFT JOIN quotes q ON e.currency = q.currency AND rate_clock >= valid_from
    LEFT JOIN fallbacks f ON e.currency = f.currency"""


def attach_merchant_sql(relation: str) -> str:
    return rf"""
    SELECT e.*, m.merchant_id IS NOT NULL AS merchant_found,
        nullif(m.merchant_name, '') AS merchant_name,
        nullif(m.merchant_category, '') AS merchant_category
    FROM {relation} e LEFT JOIN ({LATEST_MERCHANTS}) m
        ON regexp_replace(e.merchant_id, '[^\pL\pN_-]', '', 'g') = nullif(m.merchant_id, '')"""


def enrich_sql(events: str) -> str:
    """Return SQL that normalizes and enriches valid `events`, keeping their log partition and offset."""
    joined = attach_merchant_sql(f"({converted(f'({normalize_status_sql(events)})')})")
    return f"""(
    SELECT * REPLACE (make_timestamptz(event_ts * 1000) AS event_ts),
        arrived_at AS processed_ts, currency AS currency_original,
        if(currency = 'RUB', amount, amount_rub::VARCHAR) AS amount_text,
        sha256(concat_ws('|', payment_id, status_normalized, event_type,
            coalesce(amount_text, 'None'), coalesce(merchant_id, 'None'), currency)) AS field_hash
    FROM ({joined}))"""


_SOURCES = "'ACQUIRING', 'MOBILE_APP', 'INTERNET_BANKING', 'BATCH_TRANSFER'"
_CURRENCIES = "'RUB', 'USD', 'EUR', 'CNY', 'GBP', 'CHF', 'JPY', 'AED', 'TRY', 'KZT'"
_CLOCK_SKEW_SECONDS = "(event_ts::HUGEINT * 1000 - epoch_us(arrived_at)) / 1e6"
_EVENT_FIELDS = """event_id, payment_id, source_system, event_type, event_ts, ingestion_ts, amount,
    currency, status, payer_id, payee_id, merchant_id, card_token"""
CONVERSION_COLUMNS = """log_partition, log_offset, currency, amount_original, exchange_rate,
    rate_source, amount_rub"""

LATEST_MERCHANTS = """
    SELECT DISTINCT ON (merchant_id) merchant_id, valid_from, merchant_name, merchant_category
    FROM merchants ORDER BY valid_from DESC, merchant_name DESC, merchant_category DESC"""

VALID_EVENTS = filter_valid_sql("payment_events")
DECODED_MESSAGES = f"({decoded('payment_messages')})"

_CDC_UPSERTS = """(
    WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM cdc_envelopes)
    SELECT log_partition, log_offset, arrived_at, doc ->> 'op' AS op,
        if(json_type(doc, '$.ts_ms') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'ts_ms' AS BIGINT), NULL) AS ts_ms,
        doc ->> 'after' AS payload
    FROM parsed WHERE op IN ('c', 'u') AND json_type(doc, '$.after') = 'OBJECT')"""
CDC_EVENTS = f"(SELECT * FROM ({decoded(_CDC_UPSERTS)}) WHERE decoded)"

DEAD_LETTER_PAYLOADS = """(
    SELECT *, make_timestamptz(failed_at_ts * 1000) AS failed_at,
        if(regexp_full_match(original_payload_b64,
                '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'),
            try(decode(from_base64(original_payload_b64))), NULL) AS payload
    FROM dead_letters)"""

DECODE_EVENTS = f"""
    SELECT log_partition, log_offset, decoded, {_EVENT_FIELDS},
        CASE WHEN json_type(event, '$.metadata') = 'OBJECT' THEN event -> 'metadata'
             WHEN decoded THEN '{{}}'::JSON END::MAP(VARCHAR, VARCHAR) AS metadata
    FROM {DECODED_MESSAGES}"""

DECODE_EVOLVED_EVENTS = f"""
    SELECT log_partition, log_offset, event_id, payment_id, source_system,
        if(list_contains(json_keys(event), 'channel'), 2, 1) AS schema_version,
        event ->> 'channel' AS channel
    FROM {DECODED_MESSAGES} WHERE decoded"""

UNWRAP_CDC = (
    f"SELECT log_partition, log_offset, op, ts_ms, {_EVENT_FIELDS} FROM {CDC_EVENTS}"
)

VALIDATE_EVENTS = f"""
    SELECT log_partition, log_offset, event_id, failed_rule IS NULL AS is_valid, error_code,
        failed_rule
    FROM ({validate_sql("payment_events")})"""

VALIDATION_RULE_FAILURES = rf"""
    WITH verdicts AS (
        SELECT if(source_system IN ({_SOURCES}), source_system, 'OTHER') AS source_group,
            unnest(['DQ-001', 'DQ-002', 'DQ-003', 'DQ-004', 'DQ-005', 'DQ-006']) AS rule_code,
            unnest([
                starts_with(failed_rule, 'required_') OR status IS NULL,
                regexp_full_match(payment_id, '[\s\v\x85\pZ]+'),
                nullif(currency, '') NOT IN ({_CURRENCIES}),
                nullif(source_system, '') NOT IN ({_SOURCES}),
                amount <> '' AND coalesce(amount_original, 0) <= 0,
                {_CLOCK_SKEW_SECONDS} NOT BETWEEN -30 * 86400 AND 60]) AS fails
        FROM ({validate_sql("payment_events")}))
    SELECT source_group, rule_code, count(*) AS events, count(*) FILTER (fails) AS failures
    FROM verdicts GROUP BY ALL"""

NORMALIZE_STATUS = f"""
    SELECT log_partition, log_offset, source_system, status, status_normalized, is_mapped
    FROM ({normalize_status_sql("payment_events")})"""

CONVERT_TO_RUB = f"SELECT {CONVERSION_COLUMNS} FROM ({converted(VALID_EVENTS)})"

CONVERT_AT_EVENT_TIME = f"""
    SELECT {CONVERSION_COLUMNS}, rate_valid_from
    FROM ({converted(VALID_EVENTS, "make_timestamptz(event_ts * 1000)")})"""

ATTACH_MERCHANT = f"""
    SELECT log_partition, log_offset, merchant_id, merchant_found, merchant_name, merchant_category
    FROM ({attach_merchant_sql("payment_events")})"""

ENRICHED_EVENTS = enrich_sql(VALID_EVENTS)

ENRICH_EVENTS = f"""
    SELECT log_partition, log_offset, event_id, payment_id, source_system, event_type,
        status_normalized, event_ts, processed_ts, amount_original, currency_original, amount_rub,
        exchange_rate, payer_id, payee_id, merchant_id, merchant_name, merchant_category,
        card_token, field_hash
    FROM {ENRICHED_EVENTS}"""

ENRICHMENT_MISSES = f"""
    SELECT arrived_at::DATE AS arrival_date, source_system, count(*) AS events,
        count(*) FILTER (NOT is_mapped) AS unmapped_status,
        count(*) FILTER (rate_source = 'fallback') AS fallback_rate,
        count(*) FILTER (rate_source = 'default') AS default_rate,
        count(*) FILTER (merchant_id <> '' AND NOT merchant_found) AS unknown_merchant
    FROM {ENRICHED_EVENTS} GROUP BY ALL"""

TOKENIZE_PERSONAL_IDS = """
    SELECT log_partition, log_offset, event_id, payment_id,
        if(payer_id = '', '', 'TOK-' || upper(sha256(payer_id)[:16])) AS payer_id,
        if(payee_id = '', '', 'TOK-' || upper(sha256(payee_id)[:16])) AS payee_id,
        if(card_token = '', '', 'TOK-' || upper(sha256(card_token)[:16])) AS card_token
    FROM payment_events"""

QUARANTINE_REJECTS = f"""
    SELECT 'payments.raw' AS original_topic, log_partition AS original_partition,
        log_offset AS original_offset, if(decoded, error_code, 'E001') AS error_code,
        CASE
            WHEN NOT decoded THEN 'payload cannot be decoded'
            WHEN failed_rule = 'blank_payment_id' THEN 'payment_id is blank'
            WHEN failed_rule = 'unknown_source'
                THEN printf('Unknown source_system: ''%s''', source_system)
            WHEN failed_rule = 'unknown_currency' THEN printf('Unknown currency: ''%s''', currency)
            WHEN failed_rule = 'bad_amount' AND amount_original IS NULL
                THEN printf('amount is not a valid decimal: ''%s''', amount)
            WHEN failed_rule = 'bad_amount' THEN printf('amount must be > 0, got ''%s''', amount)
            WHEN failed_rule = 'future_event' THEN 'event_ts is too far in future: ' || event_ts
            WHEN failed_rule = 'stale_event' THEN 'event_ts is older than 30 days: ' || event_ts
            ELSE printf('Required field ''%s'' is null or empty',
                regexp_replace(failed_rule, '^(required|null)_', ''))
        END AS error_message,
        epoch_us(arrived_at) // 1000 AS failed_at_ts,
        to_base64(encode(coalesce(payload, ''))) AS original_payload_b64
    FROM ({validate_sql(DECODED_MESSAGES)}) WHERE failed_rule IS NOT NULL"""

LOAD_DEAD_LETTER_TABLE = f"""
    WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM {DEAD_LETTER_PAYLOADS})
    SELECT if(json_type(doc, '$.event_id') = 'VARCHAR', doc ->> 'event_id', NULL) AS event_id,
        payload, error_code, error_message, original_topic AS source_topic, failed_at AS received_at
    FROM parsed"""

SEARCH_DEAD_LETTERS = f"""
    SELECT original_partition, original_offset, error_code, error_message, failed_at, payload
    FROM {DEAD_LETTER_PAYLOADS} WHERE contains(payload, 'MCH-00000000')"""

DEAD_LETTERS_BY_CODE = """
    SELECT error_code, count(*) AS letters,
        count(DISTINCT (original_topic, original_partition, original_offset)) AS messages,
        row_number() OVER (ORDER BY count(*) DESC, error_code) AS rank_no
    FROM dead_letters GROUP BY error_code"""
