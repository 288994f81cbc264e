"""DuckDB SQL equivalents of `reads`. Assumes a UTC session with the tables registered as views."""


def order_desc_sql(columns: str) -> str:
    return ", ".join(f"{name.strip()} DESC NULLS LAST" for name in columns.split(","))


_KEY_FIRST = (
    "payment_id, source_system, version, * EXCLUDE (payment_id, source_system, version)"
)
_AMOUNTS_AND_PARTIES = """amount_original, currency_original, amount_rub, exchange_rate, payer_id,
    payee_id, merchant_id, merchant_name, merchant_category, card_token, is_current"""
LATEST_WRITE_ORDER = order_desc_sql(
    f"""processed_at, effective_to IS NOT NULL, event_id, event_type,
    status_normalized, event_ts, effective_from, effective_to, processed_ts, {_AMOUNTS_AND_PARTIES},
    field_hash"""
)
LATEST_VERSION_ORDER = order_desc_sql(
    f"version, processed_ts, event_type, status_normalized, event_ts, {_AMOUNTS_AND_PARTIES}"
)
SUMMARY_COLUMNS = """payment_id, source_system, version, event_id, event_type, status_normalized,
    amount_rub, effective_from, effective_to"""

RESOLVE_HISTORY = f"""
    SELECT {_KEY_FIRST} FROM payment_history
    QUALIFY row_number()
        OVER (PARTITION BY payment_id, source_system, version ORDER BY {LATEST_WRITE_ORDER}) = 1"""

CURRENT_STATE = f"""
    SELECT {_KEY_FIRST} FROM payment_current
    QUALIFY row_number()
        OVER (PARTITION BY payment_id, source_system ORDER BY {LATEST_VERSION_ORDER}) = 1"""

_LATEST_VERSION_FILTER = (
    """QUALIFY version = max(version) OVER (PARTITION BY payment_id, source_system)"""
)

LATEST_VERSIONS = f"SELECT {SUMMARY_COLUMNS}, merchant_id FROM ({RESOLVE_HISTORY}) {_LATEST_VERSION_FILTER}"

LOGICAL_VERSIONS = f"""
    SELECT {SUMMARY_COLUMNS}, is_current, processed_at
    FROM payment_history {_LATEST_VERSION_FILTER} OR effective_to IS NOT NULL"""

PENDING_TODAY = f"""
    SELECT payment_id, source_system, version, status_normalized, event_ts, amount_rub
    FROM ({CURRENT_STATE}) WHERE status_normalized = 'PENDING' AND event_ts >= '2026-03-30'"""

LOOKUP_CURRENT = f"""
    SELECT payment_id, source_system, version, event_type, status_normalized, event_ts,
        amount_original, currency_original, amount_rub, merchant_id
    FROM ({CURRENT_STATE}) SEMI JOIN audit_requests USING (payment_id, source_system)"""

STATE_AS_OF = f"""
    SELECT {SUMMARY_COLUMNS}, merchant_id FROM ({RESOLVE_HISTORY})
    WHERE effective_from <= '2026-03-30 11:30:00'
        AND coalesce(effective_to > '2026-03-30 11:30:00', true)
    {_LATEST_VERSION_FILTER}"""

AUDIT_POINT_IN_TIME = f"""
    SELECT r.*, version IS NOT NULL AS found, version, event_type, status_normalized, amount_rub,
        effective_from, effective_to
    FROM audit_requests r LEFT JOIN ({RESOLVE_HISTORY}) h
        ON r.payment_id = h.payment_id AND r.source_system = h.source_system
        AND effective_from <= as_of AND coalesce(effective_to, 'infinity') > as_of
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY version DESC) = 1"""

AUDIT_TRAIL = f"""
    SELECT {SUMMARY_COLUMNS},
        row_number() OVER (PARTITION BY payment_id, source_system ORDER BY version) AS trail_no
    FROM ({RESOLVE_HISTORY}) SEMI JOIN audit_requests USING (payment_id, source_system)"""

VERSION_FIELD_CHANGES = f"""
    WITH tracked AS (
        SELECT *, [status_normalized, event_type, amount_rub::VARCHAR, merchant_id,
            currency_original] AS fields
        FROM ({RESOLVE_HISTORY})),
    pairs AS (
        SELECT *, lag(version) OVER payment AS previous_version, lag(fields) OVER payment AS former
        FROM tracked WINDOW payment AS (PARTITION BY payment_id, source_system ORDER BY version)),
    compared AS (
        SELECT payment_id, source_system, version,
            unnest(['status_normalized', 'event_type', 'amount_rub', 'merchant_id',
                'currency_original']) AS field_name,
            previous_version, unnest(former) AS old_value, unnest(fields) AS new_value,
            effective_from AS changed_at
        FROM pairs WHERE previous_version IS NOT NULL)
    SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value"""

REPORTING_VIEW = f"""
    SELECT * FROM ({RESOLVE_HISTORY}) WHERE status_normalized IN ('COMPLETED', 'REFUNDED')"""

MERCHANT_MONTHLY_TOTALS = f"""
    SELECT merchant_id, strftime(event_ts, '%Y-%m') AS event_month, count(*) AS open_versions,
        sum(amount_rub)::DECIMAL(28, 4) AS total_rub
    FROM ({RESOLVE_HISTORY}) WHERE effective_to IS NULL AND merchant_id <> '' GROUP BY ALL"""

DAILY_CATEGORY_TURNOVER = f"""
    SELECT event_ts::DATE AS event_date,
        if(merchant_category <> '', merchant_category, 'UNKNOWN') AS merchant_category,
        status_normalized, count(*) AS payments, sum(amount_rub)::DECIMAL(28, 4) AS total_rub,
        count(DISTINCT payer_id) FILTER (payer_id <> '') AS payers
    FROM ({CURRENT_STATE}) GROUP BY 1, 2, 3"""

MONTH_END_STATUS_BALANCES = f"""
    WITH states AS (
        SELECT *
        FROM generate_series(
            TIMESTAMPTZ '2022-10-01', TIMESTAMPTZ '2026-04-01', INTERVAL 1 MONTH) months (as_of)
        JOIN ({RESOLVE_HISTORY})
            ON effective_from <= as_of AND coalesce(effective_to, 'infinity') > as_of
        QUALIFY version = max(version) OVER (PARTITION BY as_of, payment_id, source_system))
    SELECT as_of, source_system, status_normalized, count(*) AS payments,
        sum(amount_rub)::DECIMAL(28, 4) AS total_rub
    FROM states GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
    WITH moves AS (
        SELECT source_system, lag(status_normalized) OVER payment AS from_status,
            status_normalized AS to_status,
            (epoch_us(effective_from) - lag(epoch_us(effective_from)) OVER payment) / 1e6 AS took
        FROM ({RESOLVE_HISTORY})
        WINDOW payment AS (PARTITION BY payment_id, source_system ORDER BY version)
        QUALIFY lag(version) OVER payment = version - 1)
    SELECT source_system, from_status, to_status, count(*) AS transitions,
        count(*) FILTER (took < 0) AS backward,
        avg(took) FILTER (took >= 0) AS mean_seconds, max(took) FILTER (took >= 0) AS max_seconds,
        count(*) / sum(count(*)) OVER (PARTITION BY source_system, from_status) AS share
    FROM moves GROUP BY 1, 2, 3"""

RATE_REVALUATION = f"""
    WITH latest AS (SELECT * FROM ({RESOLVE_HISTORY}) {_LATEST_VERSION_FILTER}),
    quotes AS (
        SELECT currency, valid_from, max(rate_to_rub) AS quote FROM exchange_rates GROUP BY ALL)
    SELECT currency_original, strftime(event_ts, '%Y-%m') AS event_month, count(*) AS payments,
        count(*) - count(quote) AS unquoted,
        coalesce(sum(amount_rub) FILTER (quote IS NOT NULL), 0) AS stored_rub,
        coalesce(sum(round(amount_original::DECIMAL(20, 4) * quote, 4)), 0) AS revalued_rub,
        revalued_rub - stored_rub AS difference_rub
    FROM latest ASOF LEFT JOIN quotes ON currency = currency_original AND event_ts >= valid_from
    WHERE currency_original <> 'RUB' AND amount_original IS NOT NULL AND amount_rub IS NOT NULL
    GROUP BY 1, 2"""

LOOKUP_PAYMENT = f"""
    WITH asked AS (
        SELECT * FROM audit_requests WHERE COLUMNS(*) IS NOT NULL ORDER BY request_id LIMIT 1),
    trail AS (SELECT * FROM ({RESOLVE_HISTORY}) JOIN asked USING (payment_id, source_system)),
    sections AS (
        SELECT 'trail' AS section, * FROM trail
        UNION ALL BY NAME
        SELECT 'current' AS section, *
        FROM ({CURRENT_STATE}) JOIN asked USING (payment_id, source_system)
        UNION ALL BY NAME
        SELECT 'as_of' AS section, * FROM trail
        WHERE effective_from <= as_of AND coalesce(effective_to > as_of, true) {_LATEST_VERSION_FILTER})
    SELECT section, {SUMMARY_COLUMNS}, event_ts, amount_original, currency_original, merchant_id
    FROM sections"""

MERCHANT_PERIOD_TOTALS = f"""
    WITH days AS (
        SELECT merchant_id, event_ts::DATE AS event_date, count(*) AS open_versions,
            sum(amount_rub)::DECIMAL(28, 4) AS total_rub
        FROM ({RESOLVE_HISTORY})
        WHERE effective_to IS NULL AND merchant_id = 'MCH-00000000'
            AND event_ts >= '2026-02-01' AND event_ts < '2026-03-30'
        GROUP BY 1, 2)
    SELECT *, (sum(open_versions) OVER ())::BIGINT AS period_versions,
        (sum(total_rub) OVER ())::DECIMAL(28, 4) AS period_rub
    FROM days"""
