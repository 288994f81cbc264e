"""Post-load data quality checks for the stored tables.

Each check returns its violations over the whole log, so a clean history yields no rows. The
`recent` column flags violations that involve a row written at or after `since`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paychron.functions.expressions import literal_map
from paychron.functions.times import (
    HOUR,
    from_millis,
    micros_between,
    period_start,
    seconds_between,
)
from paychron.operators.ordered import preceding_max, previous
from paychron.operators.resolving import (
    order_by_version,
    columns_to_resolve,
    resolve_history,
    pair_successive_versions,
)
from paychron.operators.rows import salted_semi_join, union_all
from paychron.schemas import PAYMENT_KEY, VERSION_KEY
from paychron.sources.workspace import materialize
from paychron.vocabulary import ACCEPTED_STATUSES

# Start of the lookback window. If None, all rows count as recent.
Since = datetime | None

MAX_RECENT_DEAD_LETTERS = 100

# How many example payments to show for each structural check.
EXAMPLE_COUNTS = {"DQ-021": 5, "DQ-022": 10, "DQ-023": 5}

_NON_POSITIVE_AMOUNT = "amount_rub <= 0"
_ZERO_RATE = "exchange_rate = 0 AND amount_original > 0"


def duplicate_events(log: DataFrame, since: Since = None) -> DataFrame:
    """DQ-020: Find event IDs that produced multiple versions, within or across payments."""
    return (
        resolve_history(log, [*VERSION_KEY, "event_id", "effective_to", "processed_at"])
        .groupBy("event_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct(*PAYMENT_KEY).alias("payments"),
            F.count_if(F.isnull("effective_to")).alias("open_versions"),
            F.bool_or(_is_written_since(since)).alias("recent"),
        )
        .where("versions > 1")
    )


def version_gaps(log: DataFrame, since: Since = None) -> DataFrame:
    """DQ-021: Find payments whose version numbers are not contiguous from 1."""
    return (
        log.groupBy(*PAYMENT_KEY)
        .agg(
            F.min("version").alias("min_version"),
            F.max("version").alias("max_version"),
            F.count_distinct("version").alias("distinct_versions"),
            F.bool_or(_is_written_since(since)).alias("recent"),
        )
        .where("max_version <> distinct_versions")
        .selectExpr(
            "* EXCEPT (recent)",
            "max_version - min_version + 1 - distinct_versions AS inner_gaps",
            "recent",
        )
    )


def find_missing_versions(log: DataFrame) -> DataFrame:
    """Return the ranges of missing version numbers that need to be restored."""
    return (
        order_by_version(log, [])
        .scan(stored_below=previous("version"))
        .rows()
        .selectExpr(
            *PAYMENT_KEY,
            "coalesce(stored_below, 0) + 1 AS first_missing",
            "version - 1 AS last_missing",
        )
        .where("first_missing <= last_missing")
    )


def interval_gaps(log: DataFrame, since: Since = None) -> DataFrame:
    """DQ-022: Find gaps between a closed version and the next. Overlaps have negative `gap_ms`."""
    return (
        pair_successive_versions(
            log, ["effective_from", "effective_to", "processed_at"]
        )
        .where("effective_to <> next.effective_from")
        .select(
            *VERSION_KEY,
            "effective_to",
            F.col("next.effective_from").alias("next_from"),
            (micros_between("effective_to", "next.effective_from") / 1000).alias(
                "gap_ms"
            ),
            _is_written_since(since).alias("recent"),
        )
    )


def find_duplicate_current_rows(current_log: DataFrame) -> DataFrame:
    """DQ-023: Find payments with multiple current rows and flag conflicts in the latest version."""
    payload = F.struct(
        *(name for name in current_log.columns if name not in VERSION_KEY)
    )
    versions = current_log.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    return (
        versions.groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.max("version").alias("top_version"),
            F.max_by("copies", "version").alias("top_rows"),
            F.max_by("conflicting", "version").alias("conflicting"),
        )
        .where("row_count > 1")
    )


def several_open_versions(log: DataFrame) -> DataFrame:
    """Find payments with more than one open version."""
    return (
        resolve_history(log, [*VERSION_KEY, "effective_to"])
        .where("effective_to IS NULL")
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.count("*").alias("open_versions"),
            F.min("version").alias("lowest_open"),
            F.max("version").alias("highest_open"),
        )
        .where("open_versions > 1")
    )


def bad_amounts(log: DataFrame, since: Since = None) -> DataFrame:
    """Find log rows with a non-positive rouble amount (DQ-024) or a zero exchange rate (DQ-026)."""
    codes_sql = f"array(if({_NON_POSITIVE_AMOUNT}, 'DQ-024', NULL), if({_ZERO_RATE}, 'DQ-026', NULL))"
    return log.where(f"{_NON_POSITIVE_AMOUNT} OR {_ZERO_RATE}").select(
        F.expr(f"explode(array_compact({codes_sql})) AS check_code"),
        *VERSION_KEY,
        "amount_original",
        "currency_original",
        "exchange_rate",
        "amount_rub",
        "processed_at",
        _is_written_since(since).alias("recent"),
    )


def find_current_mismatches(
    log: DataFrame, current_log: DataFrame, since: Since = None
) -> DataFrame:
    """DQ-025: Find payments whose current row is missing, behind the history or ahead of it."""
    history_versions = log.groupBy(*PAYMENT_KEY).agg(
        F.max("version").alias("history_version"),
        F.bool_or(_is_written_since(since)).alias("recent"),
    )
    current_versions = current_log.groupBy(*PAYMENT_KEY).agg(
        F.max("version").alias("current_version")
    )
    problem_sql = """CASE WHEN current_version IS NULL THEN 'missing'
                      WHEN current_version < history_version THEN 'behind' ELSE 'ahead' END"""
    return (
        history_versions.join(current_versions, PAYMENT_KEY, "left")
        .where("current_version IS DISTINCT FROM history_version")
        .selectExpr("* EXCEPT (recent)", f"{problem_sql} AS problem", "recent")
    )


def unknown_statuses(log: DataFrame, since: Since = None) -> DataFrame:
    """DQ-027: Count log rows for each status not in `ACCEPTED_STATUSES`."""
    return (
        log.where(~F.col("status_normalized").isin(*ACCEPTED_STATUSES))
        .groupBy("status_normalized")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(_is_written_since(since)).alias("recent_rows"),
        )
    )


def dead_letter_volume(
    dead_letters: DataFrame, limit: int = MAX_RECENT_DEAD_LETTERS
) -> DataFrame:
    """DQ-030: Count dead-letter messages per hour and flag the hours that exceed `limit`."""
    hour = period_start(from_millis("failed_at_ts"), HOUR)
    counts = dead_letters.groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("letters")
    )
    return counts.withColumn("over_limit", F.col("letters") > limit)


def published_versions(
    published: DataFrame, log: DataFrame, since: Since = None
) -> DataFrame:
    """Return each version published downstream, with `is_stored` set if it is in the history."""
    versions = published.groupBy(*VERSION_KEY).agg(
        F.count("*").alias("records"),
        F.min("published_at").alias("first_published_at"),
        _is_written_since(since, F.max("published_at")).alias("recent"),
    )
    stored_versions = (
        log.select(*VERSION_KEY).distinct().withColumn("is_stored", F.lit(True))
    )
    return versions.join(stored_versions, VERSION_KEY, "left").fillna(
        {"is_stored": False}
    )


def coverage_totals(versions: DataFrame) -> DataFrame:
    """Aggregate the output of `published_versions` into version counts and a coverage ratio."""
    return versions.selectExpr(
        "count(*) AS published_versions",
        "count_if(is_stored) AS stored_versions",
        "count_if(recent AND NOT is_stored) AS recently_lost",
        "try_divide(count_if(is_stored), count(*)) AS coverage",
    )


def misplaced_versions(log: DataFrame) -> DataFrame:
    """Find payments that need repair because a version starts before a lower-numbered one."""
    versions = order_by_version(log, ["effective_from"])
    lateness_s = seconds_between("effective_from", "latest_start")
    return (
        versions.scan(latest_start=preceding_max("effective_from"))
        .rows()
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(lateness_s > 0).alias("misplaced"),
            F.min(F.when(lateness_s > 0, F.col("version"))).alias("first_misplaced"),
            F.max(lateness_s).alias("max_setback_s"),
        )
        .where("misplaced > 0")
    )


def violation_examples(log: DataFrame, current_log: DataFrame) -> DataFrame:
    """Return the first few violations of each structural check, with its total violation count."""
    check_results = [
        ("DQ-021", version_gaps(log), "max_version"),
        ("DQ-022", interval_gaps(log), "version"),
        ("DQ-023", find_duplicate_current_rows(current_log), "top_version"),
    ]
    violations = union_all(
        df.selectExpr(
            f"'{code}' AS check_code", *PAYMENT_KEY, f"{version_column} AS version"
        )
        for code, df, version_column in check_results
    ).transform(materialize)
    row_number = F.row_number().over(
        Window.partitionBy("check_code").orderBy(*VERSION_KEY)
    )
    examples = (
        violations.withColumn("example_no", row_number)
        # A constant limit lets Spark prune each task's rows before the shuffle.
        .where(F.col("example_no") <= max(EXAMPLE_COUNTS.values())).where(
            F.col("example_no") <= literal_map(EXAMPLE_COUNTS)[F.col("check_code")]
        )
    )
    counts = violations.groupBy("check_code").agg(F.count("*").alias("violations"))
    return examples.join(counts, "check_code").select(
        "check_code", "example_no", *VERSION_KEY, "violations"
    )


def report(
    log: DataFrame, current_log: DataFrame, dead_letters: DataFrame, since: Since = None
) -> DataFrame:
    """Report pass/fail per check and the failure count for data written at or after `since`.

    Only payments with a recent row are checked, but their full history is read so that versions
    from before the lookback window are not reported as gaps.
    """
    recent_log = log.where(_is_written_since(since)).select(
        *columns_to_resolve(["exchange_rate"])
    )
    affected_log = log.select(*columns_to_resolve(["effective_to"]))
    recent_dead_letters = dead_letters
    if since is not None:
        # Materialize the recent rows so Spark knows their size and can broadcast their keys.
        recent_log = materialize(recent_log)
        affected_log = materialize(
            salted_semi_join(affected_log, recent_log, PAYMENT_KEY)
        )
        recent_dead_letters = dead_letters.where(
            F.col("failed_at_ts") >= F.unix_millis(F.lit(since))
        )
    # If any write of a version is recent, so is its last, so resolving needs only the recent rows.
    open_versions = resolve_history(recent_log, ["event_id", "effective_to"]).where(
        "effective_to IS NULL"
    )
    stored_versions = affected_log.select(*VERSION_KEY).distinct()
    payments = (
        union_all(
            [
                stored_versions,
                current_log.selectExpr(*PAYMENT_KEY, "version AS current"),
            ]
        )
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.expr("max(version) <> count(version) AS has_gaps"),
            F.expr("count(current) > 1 AS has_several"),
            F.expr(
                "count(version) > 0 AND NOT max(version) <=> max(current) AS is_mismatched"
            ),
        )
    )
    payment_checks = {
        "DQ-021": "has_gaps",
        "DQ-023": "has_several",
        "DQ-025": "is_mismatched",
    }
    row_checks = {
        "DQ-024": F.expr(_NON_POSITIVE_AMOUNT),
        "DQ-026": F.expr(_ZERO_RATE),
        "DQ-027": ~F.col("status_normalized").isin(*ACCEPTED_STATUSES),
    }
    check_groups = [
        (open_versions, {"DQ-020": F.count("*") - F.count_distinct("event_id")}),
        (
            payments,
            {
                code: F.count_if(is_violation)
                for code, is_violation in payment_checks.items()
            },
        ),
        (interval_gaps(affected_log, since), {"DQ-022": F.count_if("recent")}),
        (
            recent_log,
            {
                code: F.count_if(is_violation)
                for code, is_violation in row_checks.items()
            },
        ),
        (recent_dead_letters, {"DQ-030": F.count("*")}),
    ]
    counts = union_all(
        df.agg(literal_map(checks).alias("found")).selectExpr(
            "explode(found) AS (check_code, violations)"
        )
        for df, checks in check_groups
    )
    max_violations = F.when(
        F.col("check_code") == "DQ-030", MAX_RECENT_DEAD_LETTERS
    ).otherwise(0)
    check_results = counts.withColumn("passed", F.col("violations") <= max_violations)
    return check_results.selectExpr(
        "sort_array(collect_list(struct(*))) AS verdicts",
        "count_if(NOT passed) AS failed_checks",
    ).selectExpr("inline(verdicts)", "failed_checks")


def _is_written_since(since: Since, written_at: Column | None = None) -> Column:
    written_at = F.col("processed_at") if written_at is None else written_at
    return F.lit(True) if since is None else written_at >= F.lit(since)
