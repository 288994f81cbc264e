"""DuckDB SQL equivalents of the `maintenance` plans. Requires a UTC session with tables as views."""

from paychron.plans.history_sql import MERGED_VERSIONS, PAYMENT_KEY_SQL
from paychron.plans.reads_sql import (
    CURRENT_STATE,
    LATEST_VERSION_ORDER,
    LATEST_WRITE_ORDER,
    RESOLVE_HISTORY,
    SUMMARY_COLUMNS,
)


def _compaction_stats_sql(table: str, dedup_sql: str) -> str:
    return f"""(
    WITH stored AS (
        SELECT strftime(event_ts, '%Y-%m') AS event_month, count(*) AS rows_before
        FROM {table} GROUP BY 1),
    kept AS (SELECT *, strftime(event_ts, '%Y-%m') AS event_month FROM ({dedup_sql}))
    SELECT '{table}' AS table_name, event_month, rows_before, count(version) AS rows_after,
        coalesce(sum(version), 0)::BIGINT AS version_sum,
        sum(amount_rub)::DECIMAL(28, 4) AS total_rub
    FROM stored LEFT JOIN kept USING (event_month) GROUP BY 1, 2, 3)"""


def _format_timestamps_sql(*columns: str) -> str:
    return ", ".join(
        f"strftime({column}, '%Y-%m-%d %H:%M:%S.%g') AS {column}" for column in columns
    )


def _cast_to_string_sql(*columns: str) -> str:
    return ", ".join(
        f"coalesce({column}::VARCHAR, '') AS {column}" for column in columns
    )


COMPACT_TABLES = f"""
    {_compaction_stats_sql("payment_history", RESOLVE_HISTORY)}
    UNION ALL {_compaction_stats_sql("payment_current", CURRENT_STATE)}"""

UPSERT_CURRENT_TABLE = f"""
    WITH incoming AS (
        SELECT * FROM payment_history WHERE effective_to IS NULL
        QUALIFY row_number()
            OVER (PARTITION BY payment_id, source_system ORDER BY {LATEST_VERSION_ORDER}) = 1),
    rivals AS (
        SELECT *, false AS is_incoming FROM ({CURRENT_STATE})
        UNION ALL BY NAME SELECT *, true AS is_incoming FROM incoming)
    SELECT payment_id, source_system, version, event_type, status_normalized, event_ts,
        processed_ts, amount_rub, merchant_id,
        CASE WHEN NOT is_incoming THEN 'kept' WHEN count(*) OVER payment = 1 THEN 'inserted'
             ELSE 'updated' END AS action
    FROM rivals WINDOW payment AS (PARTITION BY payment_id, source_system)
    QUALIFY row_number() OVER (payment ORDER BY version DESC, is_incoming) = 1"""

APPLY_RETENTION = """
    WITH judged (table_name, instant, is_kept) AS (
        SELECT 'payment_history', event_ts, event_ts >= '2023-03-31' FROM payment_history
        UNION ALL
        SELECT 'dead_letters', make_timestamptz(failed_at_ts * 1000) AS failed_at,
            failed_at >= '2026-03-01'
        FROM dead_letters)
    SELECT table_name, strftime(instant, '%Y-%m') AS data_month,
        count(*) FILTER (is_kept) AS rows_kept, count(*) FILTER (NOT is_kept) AS rows_dropped,
        min(instant) FILTER (is_kept) AS oldest_kept
    FROM judged GROUP BY 1, 2"""

TIER_HISTORY = """
    SELECT CASE WHEN event_ts > '2025-12-30 12:00:00' THEN 'hot'
                WHEN event_ts > '2025-03-30 12:00:00' THEN 'warm'
                WHEN event_ts > '2023-03-30 12:00:00' THEN 'cold' ELSE 'archive' END AS tier,
        strftime(event_ts, '%Y-%m') AS event_month, count(*) AS row_count,
        count(DISTINCT (payment_id, source_system)) AS payments,
        min(event_ts) AS oldest_event, max(event_ts) AS newest_event
    FROM payment_history GROUP BY 1, 2"""

EXPORT_STORAGE_ROWS = f"""
    SELECT payment_id, source_system, version, event_id, event_type, status_normalized,
        {_format_timestamps_sql("event_ts", "effective_from", "effective_to", "processed_ts")},
        {_cast_to_string_sql("amount_original", "currency_original", "amount_rub", "exchange_rate")},
        {_cast_to_string_sql("payer_id", "payee_id", "merchant_id", "merchant_name", "merchant_category")},
        {_cast_to_string_sql("card_token")}, (h.effective_to IS NULL)::INT AS is_current, field_hash
    FROM payment_history h"""

TABLE_RANGES = """
    WITH instants (table_name, instant) AS (
        SELECT 'payment_history', event_ts FROM payment_history
        UNION ALL SELECT 'payment_current', event_ts FROM payment_current
        UNION ALL SELECT 'dead_letters', make_timestamptz(failed_at_ts * 1000) FROM dead_letters)
    SELECT table_name, count(*) AS row_count, min(instant) AS oldest_at, max(instant) AS newest_at
    FROM instants GROUP BY 1"""

HISTORY_GROWTH = """
    WITH payments AS (
        SELECT strftime(min(event_ts), '%Y-%m') AS first_month, count(DISTINCT version) AS made,
            count(*) AS written
        FROM payment_history GROUP BY payment_id, source_system)
    SELECT first_month, count(*) AS payments, sum(made)::BIGINT AS versions,
        sum(written)::BIGINT AS log_rows, avg(made) AS versions_per_payment,
        max(made) AS most_versions
    FROM payments GROUP BY 1"""

RETAIN_LIVE_STORE = f"""
    WITH added AS MATERIALIZED {MERGED_VERSIONS},
    closings AS (
        SELECT {PAYMENT_KEY_SQL}, head AS version, effective_from AS closed_at
        FROM added WHERE added.version = head + 1),
    written AS (
        SELECT *, false AS is_merged FROM payment_history
        UNION ALL BY NAME
        SELECT * REPLACE (closed_at AS effective_to), true AS is_merged
        FROM ({RESOLVE_HISTORY}) JOIN closings USING ({PAYMENT_KEY_SQL}, version)
        UNION ALL BY NAME
        SELECT *, true AS is_merged FROM added)
    SELECT {SUMMARY_COLUMNS}, event_ts, event_ts < '2023-04-02' AS is_archived FROM written
    QUALIFY row_number() OVER (
        PARTITION BY {PAYMENT_KEY_SQL}, version, is_archived ORDER BY is_merged DESC, {LATEST_WRITE_ORDER}) = 1"""
