"""DuckDB SQL equivalents of `streams`. Assumes a UTC session with the tables registered as views."""

from paychron.plans.history_sql import (
    ARRIVAL_ORDER_SQL,
    FULL_COLUMNS,
    PAYMENT_KEY_SQL,
    deduplicate_sql,
    repair_history_sql,
    build_versions_sql,
    deduplicate_with_ttl_sql,
)
from paychron.plans.intake_sql import (
    CONVERSION_COLUMNS,
    DECODED_MESSAGES,
    VALID_EVENTS,
    converted,
    enrich_sql,
    parse_amount_sql,
    filter_valid_sql,
)
from paychron.plans.monitoring_sql import GAUGE_ALERTS, WORKER_READINGS
from paychron.plans.reads_sql import RESOLVE_HISTORY, SUMMARY_COLUMNS, order_desc_sql

_LIVE_VERSIONS = build_versions_sql(
    enrich_sql(
        f"(SELECT * FROM {deduplicate_with_ttl_sql(filter_valid_sql(DECODED_MESSAGES))} WHERE accepted)"
    )
)


def _assign_daily_batches_sql(events: str) -> str:
    return f"""(
    WITH batched AS (
        SELECT *, (arrived_at >= '2026-03-31 12:00:00')::INT
            + (arrived_at >= '2026-04-01 12:00:00')::INT AS batch_no
        FROM {events}),
    batches AS (
        SELECT batch_no, greatest(lag(newest) OVER days, lag(newest, 2) OVER days) - 600000
            AS watermark
        FROM (SELECT batch_no, max(event_ts) AS newest FROM batched GROUP BY 1)
        WINDOW days AS (ORDER BY batch_no))
    SELECT *, coalesce(event_ts < watermark, false) AS is_late
    FROM batched JOIN batches USING (batch_no))"""


_DAILY_BATCHES = _assign_daily_batches_sql(VALID_EVENTS)

STREAM_PAYMENT_HISTORY = f"SELECT {FULL_COLUMNS} FROM {_LIVE_VERSIONS}"

PUBLISH_CHANGE_FEED = f"""
    SELECT {PAYMENT_KEY_SQL}, version, is_closing, event_type, status_normalized,
        epoch_ms(event_ts) AS event_ts, epoch_ms(effective_from) AS effective_from,
        if(is_closing, epoch_ms(effective_to), NULL) AS effective_to, amount_text AS amount_rub,
        merchant_category
    FROM (SELECT *, unnest([false, true]) AS is_closing FROM {_LIVE_VERSIONS})
    WHERE is_current = 0 OR NOT is_closing"""

LIVE_STORE_REPORT = f"""
    WITH reports (report_no, until) AS (
        VALUES (1, '2026-03-31 12:00:00'), (2, '2026-04-01 12:00:00'), (3, '9999-01-01')),
    known AS (
        SELECT *, version = max(version) OVER (PARTITION BY report_no, {PAYMENT_KEY_SQL}) AS is_open
        FROM {_LIVE_VERSIONS} JOIN reports ON arrived_at < until::TIMESTAMPTZ)
    SELECT report_no, source_system, status_normalized, count(*) FILTER (is_open) AS payments,
        coalesce(sum(amount_rub) FILTER (is_open), 0)::DECIMAL(28, 4) AS total_rub,
        count(*) AS versions, payments AS open_versions, payments AS feed_payments,
        total_rub AS feed_rub
    FROM known GROUP BY 1, 2, 3"""

_ROUTED_MESSAGES = _assign_daily_batches_sql(filter_valid_sql(DECODED_MESSAGES))
_ON_TIME_MESSAGES = deduplicate_with_ttl_sql(
    f"(SELECT * FROM {_ROUTED_MESSAGES} WHERE NOT is_late)", hours=12
)
_LATE_MESSAGES = deduplicate_sql(
    enrich_sql(f"(SELECT * FROM {_ROUTED_MESSAGES} WHERE is_late)")
)

STREAM_WITH_LATE_CORRECTION = repair_history_sql(
    f"SELECT * FROM {build_versions_sql(enrich_sql(f'(SELECT * FROM {_ON_TIME_MESSAGES} WHERE accepted)'))}",
    f"(SELECT * FROM {_LATE_MESSAGES} ANTI JOIN history USING ({PAYMENT_KEY_SQL}, event_id))",
    details="merchant_category, field_hash,",
)

RESUME_PAYMENT_STREAM = f"""
    SELECT {PAYMENT_KEY_SQL}, version, event_type, status_normalized, event_ts, amount_rub,
        version AS history_versions, 1::BIGINT AS open_versions,
        count(*) FILTER (arrived_at < '2026-03-31 15:00:00') OVER (PARTITION BY {PAYMENT_KEY_SQL})
            AS versions_before_stop
    FROM {_LIVE_VERSIONS} QUALIFY is_current = 1"""

STREAM_START_POSITION = """
    SELECT start_mode, log_partition, count(*) AS messages, min(log_offset) AS first_offset,
        max(log_offset) AS last_offset
    FROM (SELECT *, unnest(['earliest', 'latest']) AS start_mode FROM payment_messages)
    WHERE start_mode = 'earliest' OR arrived_at >= '2026-04-01' GROUP BY 1, 2"""

STREAM_DEDUPE = f"""
    SELECT log_partition, log_offset, arrived_at, {PAYMENT_KEY_SQL}, event_id, event_ts, amount, status
    FROM {deduplicate_with_ttl_sql(VALID_EVENTS)} WHERE accepted"""

STREAM_STORE_WITH_RETRY = f"""
    WITH opened AS (
        SELECT {PAYMENT_KEY_SQL}, max(version) AS top FROM payment_history
        WHERE effective_to IS NULL GROUP BY ALL)
    SELECT {PAYMENT_KEY_SQL}, count(*) AS versions, count(effective_to) AS closed_versions,
        max(top) AS current_version
    FROM ({RESOLVE_HISTORY}) LEFT JOIN opened USING ({PAYMENT_KEY_SQL}) GROUP BY ALL"""

STREAM_ROUTE_LATE = f"""
    SELECT log_partition, log_offset, event_id, payment_id,
        make_timestamptz(event_ts * 1000) AS event_ts,
        make_timestamptz(watermark * 1000) AS watermark_at, is_late
    FROM {_DAILY_BATCHES}"""

_ON_TIME_EVENTS = deduplicate_sql(
    enrich_sql(f"(SELECT * FROM {_DAILY_BATCHES} WHERE NOT is_late)")
)

STREAM_EVENT_TIME_HISTORY = f"""
    SELECT {SUMMARY_COLUMNS}, merchant_category
    FROM {build_versions_sql(_ON_TIME_EVENTS, f"event_ts, {ARRIVAL_ORDER_SQL}")}"""

STREAM_RATE_REFRESH = (
    f"SELECT {CONVERSION_COLUMNS} FROM ({converted(VALID_EVENTS, 'arrived_at')})"
)

STREAM_THROUGHPUT = f"""
    WITH copies AS (
        SELECT epoch_us(e.arrived_at) // 15000000 - unnest(range(4)) AS slide_no,
            v.event_id IS NULL AS is_rejected
        FROM payment_events e LEFT JOIN {VALID_EVENTS} v USING (log_partition, log_offset))
    SELECT make_timestamptz(slide_no * 15000000) AS window_start, count(*) AS events,
        count(*) FILTER (is_rejected) AS rejected, events / 60 AS events_per_s,
        rejected / events AS reject_ratio
    FROM copies GROUP BY 1"""

STREAM_STATUS_TOTALS = f"""
    WITH states AS (
        SELECT * FROM published_changes WHERE effective_to IS NULL
        QUALIFY row_number() OVER (PARTITION BY {PAYMENT_KEY_SQL}
            ORDER BY {order_desc_sql("version, published_at, status_normalized, amount_rub")}) = 1)
    SELECT source_system, status_normalized, count(*) AS payments,
        coalesce(sum({parse_amount_sql("amount_rub")}), 0)::DECIMAL(28, 4) AS total_rub
    FROM states GROUP BY 1, 2"""

STREAM_LATENCY_ALERTS = f"""
    WITH runs AS (SELECT * FROM ({GAUGE_ALERTS}) WHERE rule_name = 'high_latency'),
    readings AS (SELECT * FROM {WORKER_READINGS} WHERE metric = 'e2e_latency_seconds')
    SELECT site, instance, started_at, 'firing' AS state, fired_at AS notified_at, value AS reading
    FROM runs JOIN readings USING (site, instance) WHERE sampled_at = fired_at
    UNION ALL
    SELECT runs.site, runs.instance, started_at, 'resolved', sampled_at, value
    FROM runs ASOF JOIN readings
        ON runs.site = readings.site AND runs.instance = readings.instance AND ended_at < sampled_at
"""
