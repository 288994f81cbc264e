"""DuckDB reference queries for the `history` plans. Requires a UTC session with the tables as views."""

from paychron.plans.intake_sql import (
    CDC_EVENTS,
    DECODED_MESSAGES,
    ENRICHED_EVENTS,
    DEAD_LETTER_PAYLOADS,
    VALID_EVENTS,
    decoded,
    enrich_sql,
    parse_amount_sql,
    filter_valid_sql,
)
from paychron.plans.reads_sql import RESOLVE_HISTORY, SUMMARY_COLUMNS, order_desc_sql

ARRIVAL_ORDER_SQL = "arrived_at, log_partition, log_offset"
PAYMENT_KEY_SQL = "payment_id, source_system"
FULL_COLUMNS = """payment_id, source_system, version, event_id, event_type, status_normalized,
    event_ts, effective_from, effective_to, processed_ts, amount_original, currency_original,
    amount_rub, exchange_rate, payer_id, payee_id, merchant_id, merchant_name, merchant_category,
    card_token, is_current, field_hash"""


def deduplicate_sql(events: str, order_by: str = ARRIVAL_ORDER_SQL) -> str:
    return f"""(
    SELECT * FROM {events}
    QUALIFY row_number() OVER (PARTITION BY {PAYMENT_KEY_SQL}, event_id ORDER BY {order_by}) = 1)"""


def deduplicate_with_ttl_sql(events: str, hours: int = 24) -> str:
    """Return SQL that adds `accepted` and `remembered_since` using a recursive CTE over duplicates."""
    return f"""(
    WITH RECURSIVE copies AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {PAYMENT_KEY_SQL}, event_id ORDER BY {ARRIVAL_ORDER_SQL}) AS copy_no
        FROM {events}),
    walk AS (
        SELECT {PAYMENT_KEY_SQL}, event_id, copy_no, true AS accepted, arrived_at AS remembered_since
        FROM copies WHERE copy_no = 1
        UNION ALL
        SELECT {PAYMENT_KEY_SQL}, event_id, copies.copy_no,
            arrived_at >= remembered_since + INTERVAL {hours} HOUR AS expired,
            if(expired, arrived_at, remembered_since)
        FROM walk JOIN copies USING ({PAYMENT_KEY_SQL}, event_id) WHERE copies.copy_no = walk.copy_no + 1)
    SELECT * FROM copies JOIN walk USING ({PAYMENT_KEY_SQL}, event_id, copy_no))"""


def build_versions_sql(
    events: str, order_by: str = ARRIVAL_ORDER_SQL, stored: str = "WHERE false"
) -> str:
    """Return SQL for the versions `events` add to the existing history, filtered by the `stored` clause."""
    return f"""(
    WITH heads AS (
        SELECT {PAYMENT_KEY_SQL}, max(version) AS head, arg_max(field_hash, version) AS head_hash
        FROM ({RESOLVE_HISTORY}) {stored} GROUP BY ALL),
    changes AS (
        SELECT * FROM {events} LEFT JOIN heads USING ({PAYMENT_KEY_SQL})
        QUALIFY field_hash IS DISTINCT FROM
            coalesce(lag(field_hash) OVER (PARTITION BY {PAYMENT_KEY_SQL} ORDER BY {order_by}), head_hash))
    SELECT *, coalesce(head, 0) + row_number() OVER payment AS version, event_ts AS effective_from,
        lead(event_ts) OVER payment AS effective_to, (effective_to IS NULL)::INT AS is_current
    FROM changes WINDOW payment AS (PARTITION BY {PAYMENT_KEY_SQL} ORDER BY {order_by}))"""


def repair_history_sql(history: str, late_events: str, details: str = "") -> str:
    """Return SQL that backfills `late_events` into the resolved `history` and renumbers versions."""
    return f"""
    WITH history AS MATERIALIZED ({history}),
    together AS (
        SELECT *, version AS place, false AS inserted FROM history
        UNION ALL BY NAME
        SELECT *, event_ts AS effective_from, true AS inserted, (
            SELECT max(version) FROM history h
            WHERE h.payment_id = e.payment_id AND h.source_system = e.source_system
                AND h.effective_from <= e.event_ts) AS place
        FROM {late_events} e),
    renumbered AS (
        SELECT *, bool_or(inserted) OVER (PARTITION BY {PAYMENT_KEY_SQL}) AS touched,
            row_number() OVER payment AS new_version, lead(effective_from) OVER payment AS new_end
        FROM together
        WINDOW payment AS (PARTITION BY {PAYMENT_KEY_SQL}
            ORDER BY place NULLS FIRST, inserted, event_ts, {ARRIVAL_ORDER_SQL}))
    SELECT {PAYMENT_KEY_SQL}, if(touched, new_version, version) AS version, event_id, event_type,
        status_normalized, amount_rub, effective_from,
        if(touched, new_end, effective_to) AS effective_to, {details}
        renumbered.version AS old_version
    FROM renumbered"""


def _exclude_stored_sql(events: str) -> str:
    return f"(SELECT * FROM {events} ANTI JOIN payment_history USING ({PAYMENT_KEY_SQL}, event_id))"


_ARRIVAL_VERSIONS = build_versions_sql(deduplicate_sql(ENRICHED_EVENTS))
_MESSAGE_VERSIONS = build_versions_sql(
    deduplicate_sql(enrich_sql(filter_valid_sql(DECODED_MESSAGES)))
)
_LATE_EVENTS = _exclude_stored_sql(
    deduplicate_sql(
        f"(SELECT * FROM {ENRICHED_EVENTS} WHERE event_ts < '2026-03-30 11:50:00')"
    )
)

CLASSIFY_EVENTS = f"""
    SELECT log_partition, log_offset, e.payment_id, e.source_system, e.event_id,
        CASE WHEN v.version IS NOT NULL THEN 'new_version'
             WHEN f.event_id IS NOT NULL THEN 'content_duplicate'
             ELSE 'id_duplicate' END AS outcome,
        v.version IS NULL AS is_duplicate,
        max(v.version) OVER (PARTITION BY e.payment_id, e.source_system
            ORDER BY e.arrived_at, log_partition, log_offset) AS version
    FROM {VALID_EVENTS} e
    LEFT JOIN {deduplicate_sql(VALID_EVENTS)} f USING (log_partition, log_offset)
    LEFT JOIN {_ARRIVAL_VERSIONS} v USING (log_partition, log_offset)"""

DEDUPE_WITH_EXPIRY = f"""
    SELECT log_partition, log_offset, {PAYMENT_KEY_SQL}, event_id, accepted, remembered_since
    FROM {deduplicate_with_ttl_sql(VALID_EVENTS)}"""

CONFLICTING_EVENT_IDS = f"""
    SELECT {PAYMENT_KEY_SQL}, event_id, count(*) AS copies, count(DISTINCT field_hash) AS contents,
        min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
    FROM {ENRICHED_EVENTS} GROUP BY ALL HAVING min(field_hash) < max(field_hash)"""

SCD2_ARRIVAL_HISTORY = f"""
    SELECT {SUMMARY_COLUMNS}, merchant_id, merchant_category, is_current, field_hash
    FROM {_ARRIVAL_VERSIONS}"""

SCD2_EVENT_TIME_HISTORY = f"""
    SELECT {SUMMARY_COLUMNS}, merchant_id, merchant_category, is_current, field_hash
    FROM {build_versions_sql(deduplicate_sql(ENRICHED_EVENTS), f"event_ts, {ARRIVAL_ORDER_SQL}")}"""

SCD2_CHANGE_LOG = f"""
    WITH history AS (
        SELECT *, lead(arrived_at) OVER (PARTITION BY {PAYMENT_KEY_SQL} ORDER BY version) AS closed_at
        FROM {_ARRIVAL_VERSIONS})
    SELECT {SUMMARY_COLUMNS}, merchant_category, 'close' AS change_kind, 2 * version AS change_no,
        0 AS is_current, processed_ts, closed_at AS emitted_at
    FROM history WHERE effective_to IS NOT NULL
    UNION ALL
    SELECT {SUMMARY_COLUMNS}, merchant_category, 'open', 2 * version - 1, 1, processed_ts,
        arrived_at
    FROM (SELECT * REPLACE (NULL::TIMESTAMPTZ AS effective_to) FROM history)"""

MERCHANT_TOTALS_FROM_MESSAGES = f"""
    SELECT merchant_id, strftime(event_ts, '%Y-%m') AS event_month, merchant_name,
        merchant_category, count(*) AS payments, sum(amount_rub)::DECIMAL(28, 4) AS total_rub
    FROM {_MESSAGE_VERSIONS} WHERE is_current = 1 AND merchant_id <> '' GROUP BY ALL"""

REBUILD_FROM_LOG = f"SELECT {FULL_COLUMNS} FROM {_MESSAGE_VERSIONS}"

INGEST_CDC_HISTORY = f"""
    SELECT {SUMMARY_COLUMNS}, merchant_id, merchant_category, field_hash
    FROM {build_versions_sql(deduplicate_sql(enrich_sql(filter_valid_sql(CDC_EVENTS))))}"""

MERGED_VERSIONS = build_versions_sql(
    _exclude_stored_sql(deduplicate_sql(ENRICHED_EVENTS)), stored=""
)

MERGE_EVENT_INCREMENT = f"""
    WITH added AS {MERGED_VERSIONS},
    closings AS (
        SELECT {PAYMENT_KEY_SQL}, head AS version, effective_from AS closed_at
        FROM added WHERE added.version = head + 1),
    kept AS (
        SELECT * REPLACE (coalesce(closed_at, effective_to) AS effective_to)
        FROM ({RESOLVE_HISTORY}) LEFT JOIN closings USING ({PAYMENT_KEY_SQL}, version))
    SELECT {SUMMARY_COLUMNS}, field_hash, false AS is_new FROM kept
    UNION ALL
    SELECT {SUMMARY_COLUMNS}, field_hash, true FROM added"""

_RECOVERABLE_DEAD_LETTERS = f"""(
    SELECT failed_at AS arrived_at, original_partition AS log_partition,
        original_offset AS log_offset, original_payload_b64, payload
    FROM {DEAD_LETTER_PAYLOADS} WHERE error_code IN ('E003', 'E004'))"""
_RECOVERED_EVENTS = filter_valid_sql(
    f"({decoded(_RECOVERABLE_DEAD_LETTERS)})", ", 'PARTNER_GATEWAY'", ", 'BYN', 'INR'"
)
_DEAD_LETTER_ORDER = f"{ARRIVAL_ORDER_SQL}, original_payload_b64"
_RESUBMITTED_EVENTS = _exclude_stored_sql(
    deduplicate_sql(enrich_sql(_RECOVERED_EVENTS), _DEAD_LETTER_ORDER)
)

REPLAY_DEAD_LETTERS = f"""
    SELECT {SUMMARY_COLUMNS}, currency_original
    FROM {build_versions_sql(_RESUBMITTED_EVENTS, _DEAD_LETTER_ORDER, stored="")}"""

_RECOVERED_AND_INCOMING_EVENTS = f"""(
    SELECT *, 1 AS job_no FROM {enrich_sql(_RECOVERED_EVENTS)}
    UNION ALL BY NAME
    SELECT *, 2 AS job_no FROM {ENRICHED_EVENTS})"""
_JOB_ORDER = f"job_no, {_DEAD_LETTER_ORDER}"
_NEW_EVENTS = _exclude_stored_sql(
    deduplicate_sql(_RECOVERED_AND_INCOMING_EVENTS, _JOB_ORDER)
)

PUBLISH_BATCH_CHANGES = f"""
    WITH added AS MATERIALIZED {build_versions_sql(_NEW_EVENTS, _JOB_ORDER, stored="")},
    closings AS (
        SELECT {PAYMENT_KEY_SQL}, head AS version, effective_from AS closed_at
        FROM added WHERE added.version = head + 1),
    records AS (
        SELECT *, amount_rub::VARCHAR AS amount_text
        FROM ({RESOLVE_HISTORY}) JOIN closings USING ({PAYMENT_KEY_SQL}, version)
        UNION ALL BY NAME
        SELECT * FROM added
        UNION ALL BY NAME
        SELECT *, effective_to AS closed_at FROM added WHERE effective_to IS NOT NULL)
    SELECT {PAYMENT_KEY_SQL}, version, closed_at IS NOT NULL AS is_closing, event_type, status_normalized,
        epoch_us(event_ts) // 1000 AS event_ts, epoch_us(effective_from) // 1000 AS effective_from,
        epoch_ms(closed_at) AS effective_to, amount_text AS amount_rub, merchant_category
    FROM records"""

_FEED_RECORD_RANKING = order_desc_sql(
    """effective_to IS NOT NULL, published_at, event_type,
    status_normalized, event_ts, effective_from, effective_to, amount_rub, merchant_category"""
)

RESTORE_FROM_CHANGE_FEED = f"""
    WITH picked AS (
        SELECT * FROM published_changes
        QUALIFY row_number() OVER (PARTITION BY {PAYMENT_KEY_SQL}, version ORDER BY {_FEED_RECORD_RANKING}) = 1)
    SELECT {PAYMENT_KEY_SQL}, version, if(h.processed_at IS NULL, 'insert', 'close') AS action,
        p.event_type, p.status_normalized, {parse_amount_sql("p.amount_rub")} AS amount_rub,
        p.merchant_category, make_timestamptz(p.effective_from * 1000) AS effective_from,
        make_timestamptz(p.effective_to * 1000) AS effective_to
    FROM picked p LEFT JOIN ({RESOLVE_HISTORY}) h USING ({PAYMENT_KEY_SQL}, version)
    WHERE h.processed_at IS NULL OR (h.effective_to IS NULL AND p.effective_to IS NOT NULL)"""

ROUTE_LATE_EVENTS = f"""
    WITH marked AS (
        SELECT *, max(event_ts) OVER earlier - 600000 AS watermark FROM {VALID_EVENTS}
        WINDOW earlier AS (ORDER BY {ARRIVAL_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT log_partition, log_offset, event_id, payment_id,
        make_timestamptz(event_ts * 1000) AS event_ts,
        make_timestamptz(watermark * 1000) AS watermark_at,
        coalesce(marked.event_ts < watermark, false) AS is_late
    FROM marked"""

HISTORY_WITH_LATE = f"""
    WITH together AS (
        SELECT *, false AS is_late FROM ({RESOLVE_HISTORY})
        UNION ALL BY NAME
        SELECT *, true AS is_late, event_ts AS effective_from FROM {_LATE_EVENTS})
    SELECT {PAYMENT_KEY_SQL},
        row_number() OVER (PARTITION BY {PAYMENT_KEY_SQL}
            ORDER BY effective_from, is_late, version, {ARRIVAL_ORDER_SQL}) AS timeline_no,
        is_late, version, event_id, event_type, status_normalized, amount_rub, effective_from,
        effective_to
    FROM together"""

REPAIR_LATE_HISTORY = repair_history_sql(RESOLVE_HISTORY, _LATE_EVENTS)
