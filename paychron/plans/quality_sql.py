"""DuckDB SQL equivalents of the `quality` plans. Requires a UTC session with tables as views."""

from paychron.plans.reads_sql import RESOLVE_HISTORY

_SINCE = "TIMESTAMPTZ '2026-03-30 11:00:00'"

DQ_DUPLICATE_EVENTS = f"""
    SELECT event_id, count(*) AS versions, count(DISTINCT (payment_id, source_system)) AS payments,
        count(*) - count(effective_to) AS open_versions, max(processed_at) >= {_SINCE} AS recent
    FROM ({RESOLVE_HISTORY}) GROUP BY event_id HAVING count(*) > 1"""

DQ_VERSION_GAPS = f"""
    SELECT payment_id, source_system, min(version) AS min_version, max(version) AS max_version,
        count(DISTINCT version) AS distinct_versions,
        max_version - min_version + 1 - distinct_versions AS inner_gaps,
        max(processed_at) >= {_SINCE} AS recent
    FROM payment_history GROUP BY 1, 2 HAVING max_version <> distinct_versions"""

DQ_MISSING_VERSIONS = """
    WITH expected AS (
        SELECT payment_id, source_system, unnest(generate_series(1, max(version))) AS version
        FROM payment_history GROUP BY 1, 2),
    lost AS (
        SELECT *, row_number() OVER (PARTITION BY payment_id, source_system ORDER BY version) AS nth
        FROM expected ANTI JOIN payment_history USING (payment_id, source_system, version))
    SELECT payment_id, source_system, min(version) AS first_missing, max(version) AS last_missing
    FROM lost GROUP BY payment_id, source_system, version - nth"""

DQ_INTERVAL_GAPS = f"""
    SELECT payment_id, source_system, version, effective_to,
        lead(effective_from) OVER payment AS next_from,
        (epoch_us(next_from) - epoch_us(effective_to)) / 1e3 AS gap_ms,
        processed_at >= {_SINCE} AS recent
    FROM ({RESOLVE_HISTORY})
    WINDOW payment AS (PARTITION BY payment_id, source_system ORDER BY version)
    QUALIFY lead(version) OVER payment = version + 1 AND gap_ms <> 0"""

DQ_SINGLE_CURRENT = """
    WITH marked AS (
        SELECT payment_id, source_system, version, c AS whole_row,
            version = max(version) OVER (PARTITION BY payment_id, source_system) AS is_top
        FROM payment_current c)
    SELECT payment_id, source_system, count(*) AS row_count, max(version) AS top_version,
        count(*) FILTER (is_top) AS top_rows,
        count(DISTINCT whole_row) FILTER (is_top) > 1 AS conflicting
    FROM marked GROUP BY 1, 2 HAVING count(*) > 1"""

DQ_OPEN_VERSIONS = f"""
    SELECT payment_id, source_system, count(*) AS open_versions, min(version) AS lowest_open,
        max(version) AS highest_open
    FROM ({RESOLVE_HISTORY}) WHERE effective_to IS NULL GROUP BY 1, 2 HAVING count(*) > 1"""

DQ_BAD_AMOUNTS = f"""
    SELECT check_code, payment_id, source_system, version, amount_original, currency_original,
        exchange_rate, amount_rub, processed_at, processed_at >= {_SINCE} AS recent
    FROM (
        SELECT 'DQ-024' AS check_code, * FROM payment_history WHERE amount_rub <= 0
        UNION ALL
        SELECT 'DQ-026', * FROM payment_history WHERE exchange_rate = 0 AND amount_original > 0)"""

DQ_CURRENT_MATCHES_HISTORY = f"""
    WITH in_current AS (
        SELECT payment_id, source_system, max(version) AS top FROM payment_current GROUP BY ALL)
    SELECT payment_id, source_system, max(version) AS history_version, max(top) AS current_version,
        CASE WHEN current_version > history_version THEN 'ahead'
             WHEN current_version < history_version THEN 'behind' ELSE 'missing' END AS problem,
        max(processed_at) >= {_SINCE} AS recent
    FROM payment_history LEFT JOIN in_current USING (payment_id, source_system)
    GROUP BY 1, 2 HAVING history_version IS DISTINCT FROM current_version"""

DQ_UNKNOWN_STATUS = f"""
    SELECT status_normalized, count(*) AS row_count,
        count(*) FILTER (processed_at >= {_SINCE}) AS recent_rows
    FROM payment_history
    WHERE status_normalized NOT IN ('PENDING', 'AUTHORIZED', 'COMPLETED', 'FAILED', 'REFUNDED',
        'CANCELLED', 'INITIATED', 'PROCESSING', 'REVERSED')
    GROUP BY 1"""

DQ_DEAD_LETTER_VOLUME = """
    SELECT date_trunc('hour', make_timestamptz(failed_at_ts * 1000)) AS hour_start,
        count(*) AS letters, letters > 100 AS over_limit
    FROM dead_letters GROUP BY 1"""

DQ_COVERAGE = f"""
    SELECT payment_id, source_system, version, count(*) AS records,
        min(published_at) AS first_published_at, bool_or(published_at >= {_SINCE}) AS recent
    FROM published_changes ANTI JOIN payment_history USING (payment_id, source_system, version)
    GROUP BY ALL"""

DQ_COVERAGE_TOTALS = f"""
    WITH totals AS (
        SELECT count(*) AS lost, count(*) FILTER (recent) AS recently_lost, (
            SELECT count(DISTINCT (payment_id, source_system, version)) FROM published_changes
        ) AS published_versions
        FROM ({DQ_COVERAGE}))
    SELECT published_versions, published_versions - lost AS stored_versions, recently_lost,
        stored_versions / nullif(published_versions, 0) AS coverage
    FROM totals"""

DQ_VERSION_CHRONOLOGY = f"""
    WITH setbacks AS (
        SELECT *, (max(epoch_us(effective_from)) OVER payment - epoch_us(effective_from)) / 1e6 AS s
        FROM ({RESOLVE_HISTORY})
        WINDOW payment AS (PARTITION BY payment_id, source_system ORDER BY version))
    SELECT payment_id, source_system, count(*) AS versions, count(*) FILTER (s > 0) AS misplaced,
        min(version) FILTER (s > 0) AS first_misplaced, max(s) AS max_setback_s
    FROM setbacks GROUP BY 1, 2 HAVING misplaced > 0"""

DQ_VIOLATION_EXAMPLES = f"""
    WITH findings (check_code, shown, payment_id, source_system, version) AS (
        SELECT 'DQ-021', 5, payment_id, source_system, max_version FROM ({DQ_VERSION_GAPS})
        UNION ALL
        SELECT 'DQ-022', 10, payment_id, source_system, version FROM ({DQ_INTERVAL_GAPS})
        UNION ALL
        SELECT 'DQ-023', 5, payment_id, source_system, top_version FROM ({DQ_SINGLE_CURRENT}))
    SELECT check_code,
        (row_number() OVER (own ORDER BY payment_id, source_system, version))::INT AS example_no,
        payment_id, source_system, version, count(*) OVER own AS violations
    FROM findings WINDOW own AS (PARTITION BY check_code) QUALIFY example_no <= shown"""

DQ_REPORT = f"""
    WITH counts (check_code, violations) AS (
        SELECT 'DQ-020', count(*) - count(DISTINCT event_id) FROM ({RESOLVE_HISTORY})
        WHERE effective_to IS NULL AND processed_at >= {_SINCE}
        UNION ALL SELECT 'DQ-021', count(*) FROM ({DQ_VERSION_GAPS}) WHERE recent
        UNION ALL SELECT 'DQ-022', count(*) FROM ({DQ_INTERVAL_GAPS}) WHERE recent
        UNION ALL SELECT 'DQ-023', count(*) FROM ({DQ_SINGLE_CURRENT})
        UNION ALL SELECT 'DQ-024', count(*) FROM ({DQ_BAD_AMOUNTS})
        WHERE recent AND check_code = 'DQ-024'
        UNION ALL SELECT 'DQ-025', count(*) FROM ({DQ_CURRENT_MATCHES_HISTORY}) WHERE recent
        UNION ALL SELECT 'DQ-026', count(*) FROM ({DQ_BAD_AMOUNTS})
        WHERE recent AND check_code = 'DQ-026'
        UNION ALL SELECT 'DQ-027', coalesce(sum(recent_rows), 0)::BIGINT FROM ({DQ_UNKNOWN_STATUS})
        UNION ALL SELECT 'DQ-030', count(*) FROM dead_letters
        WHERE failed_at_ts >= epoch_ms({_SINCE})),
    verdicts AS (SELECT *, violations <= if(check_code = 'DQ-030', 100, 0) AS passed FROM counts)
    SELECT *, count(*) FILTER (NOT passed) OVER () AS failed_checks FROM verdicts"""
