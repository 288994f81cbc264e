"""DuckDB SQL equivalents of the `monitoring` plans. Requires a UTC session with tables as views."""

from paychron.plans.history_sql import (
    ARRIVAL_ORDER_SQL,
    CLASSIFY_EVENTS,
    ROUTE_LATE_EVENTS,
)
from paychron.plans.intake_sql import VALID_EVENTS
from paychron.plans.reads_sql import RESOLVE_HISTORY


def _elapsed_seconds_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def _percentile_sql(column: str, percentile: int = 99) -> str:
    return f"list_sort(list({column}))[({percentile} * count({column}) + 99) // 100]"


def _alert_periods_sql(
    signals_sql: str, label_columns: str, agg_expr: str = "max(value) AS peak"
) -> str:
    """Build SQL that groups consecutive threshold breaches into alert periods.

    `signals_sql` must provide `label_columns`, plus `sampled_at`, `value`, `breach` and `minutes`.
    """
    return f"""
    WITH marked AS (
        SELECT *, coalesce(lag(breach) OVER signal
            AND sampled_at <= lag(sampled_at) OVER signal + INTERVAL 5 MINUTE, false) AS goes_on
        FROM {signals_sql} WINDOW signal AS (PARTITION BY {label_columns} ORDER BY sampled_at)),
    runs AS (
        SELECT *, max(sampled_at) FILTER (NOT goes_on)
            OVER (PARTITION BY {label_columns} ORDER BY sampled_at) AS started_at
        FROM marked WHERE breach)
    SELECT {label_columns}, started_at,
        min(sampled_at) FILTER (sampled_at >= started_at + to_minutes(minutes)) AS fired_at,
        max(sampled_at) AS ended_at, {agg_expr}
    FROM runs GROUP BY {label_columns}, started_at HAVING fired_at IS NOT NULL"""


def _trailing_rates_sql(metric: str, window_minutes: int) -> str:
    return f"""(
    WITH instants AS (
        SELECT site, instance, sampled_at, sum(increase) AS increase
        FROM {_COUNTER_INCREASES} WHERE metric = '{metric}' GROUP BY ALL)
    SELECT *, {window_minutes} AS minutes, min(sampled_at) OVER worker AS first_at,
        sum(increase) OVER (worker RANGE {window_minutes * 60_000_000 - 1} PRECEDING) / {window_minutes * 60}
            AS value
    FROM instants WINDOW worker AS (PARTITION BY site, instance ORDER BY epoch_us(sampled_at)))"""


_OUTCOMES = (
    f"payment_events LEFT JOIN ({CLASSIFY_EVENTS}) USING (log_partition, log_offset)"
)
_SERIES_KEY_SQL = "site, metric, instance, topic, topic_partition, consumer_group"
_SAMPLES = "(SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))"
_COUNTER_INCREASES = f"""(
    SELECT *, reading - lag(reading) OVER (PARTITION BY {_SERIES_KEY_SQL} ORDER BY sampled_at) AS step,
        CASE WHEN step IS NULL THEN 0 WHEN step < 0 THEN reading ELSE step END AS increase
    FROM {_SAMPLES})"""
WORKER_READINGS = f"""(
    SELECT site, instance, metric, sampled_at, max(reading) AS value
    FROM {_SAMPLES} GROUP BY ALL)"""
LATENCIES = f"""(
    SELECT source_system, processed_ts, {_elapsed_seconds_sql("event_ts", "processed_ts")} AS latency
    FROM ({RESOLVE_HISTORY}) WHERE processed_ts >= event_ts)"""

INGEST_COUNTERS = f"""
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS events_seen,
        count(*) - count(outcome) AS rejected, count(*) FILTER (is_duplicate) AS duplicates,
        count(*) FILTER (outcome = 'new_version') AS new_versions,
        rejected / events_seen AS reject_ratio, 100 * reject_ratio AS reject_pct,
        100 * rejected > events_seen AS over_limit
    FROM {_OUTCOMES} GROUP BY 1"""

THROUGHPUT_PER_MINUTE = f"""
    SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) / 60 AS raw_per_s,
        (count(*) - count(outcome)) / 60 AS dead_letter_per_s,
        count(*) FILTER (is_late) / 60 AS late_per_s,
        count(*) FILTER (NOT is_duplicate) / 60 AS new_versions_per_s,
        sum(if(NOT is_duplicate, least(version, 2), 0)) / 60 AS processed_per_s
    FROM {_OUTCOMES} LEFT JOIN ({ROUTE_LATE_EVENTS}) USING (log_partition, log_offset) GROUP BY 1"""

DAILY_LOAD = """
    WITH minutes AS (
        SELECT date_trunc('minute', arrived_at) AS minute, count(*) AS arrivals,
            min(epoch(minute)) OVER () AS first_s, max(epoch(minute)) OVER () + 60 AS last_s
        FROM payment_events GROUP BY 1)
    SELECT minute::DATE AS arrival_date, sum(arrivals)::BIGINT AS events,
        (least(epoch(arrival_date) + 86400, max(last_s))
            - greatest(epoch(arrival_date), min(first_s)))::BIGINT
            AS covered_s,
        events / covered_s AS mean_per_s, max(arrivals) / 60 AS peak_per_s,
        first(minute ORDER BY arrivals DESC, minute) AS peak_minute
    FROM minutes GROUP BY 1"""

LATENESS_PROFILE = f"""
    WITH delays AS (
        SELECT source_system, max(event_ts) OVER (ORDER BY {ARRIVAL_ORDER_SQL}) - event_ts AS behind_ms
        FROM {VALID_EVENTS})
    SELECT source_system, allowed_minutes,
        count(*) FILTER (behind_ms > allowed_minutes * 60000) AS late, late / count(*) AS late_share
    FROM (SELECT *, unnest([0, 1, 5, 10, 30, 60, 1440]) AS allowed_minutes FROM delays)
    GROUP BY 1, 2"""

ARRIVAL_GAPS = f"""
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS silent_from, arrived_at AS resumed_at,
        {_elapsed_seconds_sql("silent_from", "resumed_at")} AS silent_s
    FROM payment_events QUALIFY silent_s >= 300"""

EXACT_ACTIVE_PAYMENTS = f"""
    SELECT date_trunc('hour', arrived_at) + to_hours(ahead) AS window_end, count(*) AS events,
        count(DISTINCT (payment_id, source_system)) AS active_payments,
        count(DISTINCT (payment_id, source_system, event_id)) AS remembered_ids
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM {VALID_EVENTS}) GROUP BY 1"""

LATENCY_GAUGE = f"""
    SELECT source_system, date_trunc('minute', processed_ts) AS minute_start, count(*) AS versions,
        last(latency ORDER BY processed_ts, latency) AS last_latency_s,
        max(latency) AS max_latency_s
    FROM {LATENCIES} GROUP BY 1, 2"""

LATENCY_PERCENTILES = f"""
    SELECT source_system, processed_ts::DATE AS processed_date, count(*) AS versions,
        median(latency) AS p50_s, {_percentile_sql("latency")} AS p99_s,
        p50_s <= 5 AND p99_s <= 30 AS sla_met
    FROM {LATENCIES} GROUP BY 1, 2"""

LATENCY_BY_STAGE = f"""
    WITH steps (source_system, stage, took) AS (
        SELECT source_system, 'source', ingestion_ts::DOUBLE - event_ts FROM {VALID_EVENTS}
        UNION ALL
        SELECT source_system, 'transport', epoch_us(arrived_at) / 1000 - ingestion_ts
        FROM {VALID_EVENTS}
        UNION ALL
        SELECT source_system, 'storage', (epoch_us(processed_at) - epoch_us(processed_ts)) / 1000
        FROM payment_history WHERE effective_to IS NULL
        QUALIFY row_number() OVER (PARTITION BY payment_id, source_system, version
            ORDER BY processed_at, processed_ts) = 1)
    SELECT source_system, stage, count(*) AS measurements, {_percentile_sql("took", 50)} AS p50_ms,
        {_percentile_sql("took", 95)} AS p95_ms, {_percentile_sql("took", 99)} AS p99_ms
    FROM steps WHERE took >= 0 GROUP BY 1, 2"""

SLOWEST_JOB_STAGES = f"""
    WITH steps AS (
        SELECT DISTINCT span_id, date_trunc('hour', started_at) AS hour_start,
            lower(stage) AS stage, (epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS took
        FROM stage_spans),
    stages AS (
        SELECT hour_start, stage, count(*) AS measurements, {_percentile_sql("took", 50)} AS p50_ms,
            {_percentile_sql("took", 95)} AS p95_ms, {_percentile_sql("took", 99)} AS p99_ms
        FROM steps WHERE took >= 0 GROUP BY 1, 2)
    SELECT *, p99_ms = max(p99_ms) OVER (PARTITION BY hour_start) AS slowest FROM stages"""

LATENCY_HISTOGRAM = f"""
    WITH bounded AS (
        SELECT *, date_trunc('hour', processed_ts) AS hour_start,
            list_filter([1, 2, 5, 10, 30, 60, 120], lambda bound: latency <= bound)[1] AS bound
        FROM {LATENCIES})
    SELECT source_system, hour_start, coalesce(bound::VARCHAR, '+Inf') AS bucket,
        count(*) AS versions,
        (sum(count(*)) OVER (PARTITION BY source_system, hour_start ORDER BY bound NULLS LAST))
            ::BIGINT AS cumulative
    FROM bounded GROUP BY source_system, hour_start, bound"""

COUNTER_RATES = f"""
    SELECT site, metric, date_trunc('minute', sampled_at) AS minute_start,
        sum(increase) AS increase, sum(increase) / 60 AS per_second
    FROM {_COUNTER_INCREASES} WHERE ends_with(metric, '_total') GROUP BY 1, 2, 3"""

CONSUMER_LAG = f"""
    WITH lags AS (
        SELECT *, max(reading) FILTER (metric = 'produced_offset')
            OVER (PARTITION BY site, topic, topic_partition, sampled_at) - reading AS behind
        FROM {_SAMPLES} QUALIFY metric = 'committed_offset' AND behind IS NOT NULL)
    SELECT site, consumer_group, topic, sampled_at, count(*) AS partition_count,
        sum(behind) AS total_lag, max(behind) AS max_lag
    FROM lags GROUP BY ALL"""

LAG_RECOVERY = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (total_lag <= 0) OVER signal AS backlog_no,
            lead(sampled_at) OVER signal AS next_at
        FROM ({CONSUMER_LAG})
        WINDOW signal AS (PARTITION BY site, consumer_group, topic ORDER BY sampled_at))
    SELECT site, consumer_group, topic, min(sampled_at) AS started_at,
        first(sampled_at ORDER BY total_lag DESC, sampled_at) AS peak_at,
        max(total_lag) AS peak_lag, last(next_at ORDER BY sampled_at) AS cleared_at,
        {_elapsed_seconds_sql("peak_at", "cleared_at")} AS recovery_s,
        coalesce(recovery_s <= 300, false) AS within_target
    FROM numbered WHERE total_lag > 0
    GROUP BY site, consumer_group, topic, backlog_no HAVING peak_lag > 1000"""

METRICS_SNAPSHOT_REPORT = f"""
    WITH fresh AS (
        SELECT *, max(sampled_at) OVER (PARTITION BY site) AS report_at FROM {_SAMPLES}
        QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY {_SERIES_KEY_SQL})
            AND sampled_at >= report_at - INTERVAL 5 MINUTE),
    sites AS (
        SELECT site, report_at,
            quantile_cont(reading, 0.5) FILTER (metric = 'e2e_latency_seconds') AS latency_p50_s,
            quantile_cont(reading, 0.99) FILTER (metric = 'e2e_latency_seconds') AS latency_p99_s,
            max(reading) FILTER (metric = 'checkpoint_duration_ms') AS checkpoint_ms,
            100 * sum(reading) FILTER (metric = 'validation_errors_total')
                / nullif(sum(reading) FILTER (metric = 'events_total'), 0) AS reject_pct,
            coalesce(sum(reading) FILTER (metric = 'insert_errors_total'), 0) AS insert_errors
        FROM fresh GROUP BY 1, 2)
    SELECT *, (
        SELECT last(max_lag ORDER BY sampled_at, max_lag) FROM ({CONSUMER_LAG}) lags
        WHERE lags.site = sites.site AND topic = 'payments.raw'
            AND sampled_at >= report_at - INTERVAL 5 MINUTE) AS max_lag
    FROM sites"""

_GAUGE_SIGNALS = f"""(
    WITH readings AS {WORKER_READINGS},
    signals (rule_name, severity, threshold, minutes, site, instance, sampled_at, value) AS (
        SELECT 'high_latency', 'critical', 30, 5, site, instance, sampled_at, value
        FROM readings WHERE metric = 'e2e_latency_seconds'
        UNION ALL
        SELECT 'slow_checkpoint', 'warning', 25000, 3, site, instance, sampled_at, value
        FROM readings WHERE metric = 'checkpoint_duration_ms'
        UNION ALL
        SELECT 'memory_pressure', 'warning', 80, 5, site, instance, sampled_at,
            100 * used.value / most.value
        FROM readings used JOIN readings most USING (site, instance, sampled_at)
        WHERE used.metric = 'heap_used_bytes' AND most.metric = 'heap_max_bytes' AND most.value > 0)
    SELECT *, value > threshold AS breach FROM signals)"""

GAUGE_ALERTS = _alert_periods_sql(_GAUGE_SIGNALS, "rule_name, site, instance, severity")

_LAG_SIGNALS = f"""(
    WITH lags AS ({CONSUMER_LAG}),
    signals (rule_name, severity, threshold, minutes, site, consumer_group, topic, sampled_at,
        value) AS (
        SELECT 'consumer_lag_high', 'warning', 10000, 5, site, consumer_group, topic, sampled_at,
            total_lag
        FROM lags
        UNION ALL
        SELECT 'dead_letters_growing', 'info', 0, 1, site, consumer_group, topic, sampled_at,
            max_lag
        FROM lags WHERE topic = 'payments.dlq'
        UNION ALL
        SELECT 'dead_letters_large', 'warning', 100, 15, site, '', topic, sampled_at, sum(total_lag)
        FROM lags WHERE topic = 'payments.dlq' GROUP BY site, topic, sampled_at)
    SELECT *, value > threshold AS breach FROM signals)"""

LAG_ALERTS = _alert_periods_sql(
    _LAG_SIGNALS, "rule_name, site, consumer_group, topic, severity"
)

WRITE_ERROR_ALERTS = _alert_periods_sql(
    f"(SELECT *, value > 0 AS breach FROM {_trailing_rates_sql('insert_errors_total', 2)})",
    "site, instance",
    "max(value) AS peak_per_s",
)

DETECT_STALLS = _alert_periods_sql(
    f"""(SELECT *, value < 1 AS breach FROM {_trailing_rates_sql("events_total", 5)}
         WHERE sampled_at >= first_at + INTERVAL 5 MINUTE)""",
    "site, instance",
    "min(value) AS lowest_per_s",
)

LOAD_STEP_STATS = f"""
    SELECT run_id, step_no, max(target_rps) AS rps_target, count(*) AS events_sent,
        count(*) FILTER (failed) AS errors, 100 * errors / (events_sent + errors) AS error_pct,
        {_elapsed_seconds_sql("min(sent_at)", "max(sent_at)")} AS duration_s,
        if(duration_s = 0, 0, events_sent / duration_s) AS rps_actual,
        coalesce(median(took), 0) AS p50_ms, coalesce({_percentile_sql("took")}, 0) AS p99_ms
    FROM (SELECT *, if(isfinite(send_ms), send_ms, NULL) AS took FROM load_sends) GROUP BY 1, 2"""

LOAD_TEST_SLA_REPORT = f"""
    WITH sends AS (
        SELECT *, if(processed_at >= sent_at, {_elapsed_seconds_sql("sent_at", "processed_at")}, NULL) AS took
        FROM load_sends),
    runs AS (
        SELECT run_id, site, scenario, min(sent_at) AS started_at, max(sent_at) AS ended_at,
            count(*) AS events_sent, count(*) FILTER (failed) AS errors,
            100 * errors / (events_sent + if(scenario = 'ramp', 0, errors)) AS error_pct,
            {_percentile_sql("took")} AS e2e_p99_s
        FROM sends GROUP BY 1, 2, 3),
    measured AS (
        SELECT *, (
            SELECT last(max_lag ORDER BY sampled_at, max_lag) FROM ({CONSUMER_LAG}) lags
            WHERE lags.site = runs.site AND topic = 'payments.raw' AND sampled_at
                BETWEEN ended_at - INTERVAL 4 MINUTE AND ended_at + INTERVAL 60 SECOND) AS lag_after
        FROM runs)
    SELECT *, error_pct < 1
        AND coalesce(if(scenario = 'ramp', lag_after < 1000, e2e_p99_s <= 30), true) AS sla_passed
    FROM measured"""
