"""Structural validation rules for events. They are stateless and also work on streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.money import parse_amount
from paychron.functions.times import MILLISECOND
from paychron.operators.rows import with_columns_evaluated_once
from paychron.vocabulary import (
    MALFORMED,
    MISSING_FIELD,
    DEFAULT_VOCABULARY,
    UNKNOWN_CURRENCY,
    UNKNOWN_SOURCE,
    Vocabulary,
)

REQUIRED_FIELDS = (
    "event_id",
    "payment_id",
    "source_system",
    "event_type",
    "amount",
    "currency",
)
MAX_CLOCK_SKEW = timedelta(seconds=60)
MAX_EVENT_AGE = timedelta(days=30)


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A predicate that an event must satisfy, and the error to report if it fails."""

    name: str
    error_code: str
    # The data quality check under which failures are counted.
    check_code: str
    # As in a WHERE clause, only true passes; false and null both fail.
    passes: Column
    message: Column | str


def build_structural_rules(
    vocabulary: Vocabulary = DEFAULT_VOCABULARY, reference_column: str = "arrived_at"
) -> list[ValidationRule]:
    """Build the rules in priority order. An empty field fails only its `required_` rule.

    Event times are validated against `reference_column` rather than the wall clock, so that a
    replay gives the same results as the first run.
    """

    def build_required_rule(name: str, field: str, condition: str) -> ValidationRule:
        message = f"Required field '{field}' is null or empty"
        return ValidationRule(name, MISSING_FIELD, "DQ-001", F.expr(condition), message)

    amount = parse_amount("amount")
    event_ms = F.col("event_ts")
    reference_ms_floor = F.unix_millis(reference_column)
    reference_ms_ceil = -F.unix_millis(
        F.timestamp_micros(-F.unix_micros(reference_column))
    )
    return [
        *(
            build_required_rule(
                f"required_{field}", field, f"{field} IS NOT NULL AND {field} <> ''"
            )
            for field in REQUIRED_FIELDS
        ),
        ValidationRule(
            "blank_payment_id",
            MISSING_FIELD,
            "DQ-002",
            ~F.col("payment_id").rlike(r"(?U)\A\s++\z"),
            "payment_id is blank",
        ),
        ValidationRule(
            "unknown_source",
            UNKNOWN_SOURCE,
            "DQ-004",
            F.col("source_system").isin(*vocabulary.sources, ""),
            F.format_string("Unknown source_system: '%s'", "source_system"),
        ),
        ValidationRule(
            "unknown_currency",
            UNKNOWN_CURRENCY,
            "DQ-003",
            F.col("currency").isin(*vocabulary.currencies, ""),
            F.format_string("Unknown currency: '%s'", "currency"),
        ),
        ValidationRule(
            "bad_amount",
            MALFORMED,
            "DQ-005",
            F.coalesce(amount > 0, F.col("amount") == ""),
            F.nvl2(
                amount,
                F.format_string("amount must be > 0, got '%s'", "amount"),
                F.format_string("amount is not a valid decimal: '%s'", "amount"),
            ),
        ),
        ValidationRule(
            "future_event",
            MALFORMED,
            "DQ-006",
            event_ms <= reference_ms_floor + MAX_CLOCK_SKEW // MILLISECOND,
            F.format_string("event_ts is too far in future: %s", event_ms),
        ),
        ValidationRule(
            "stale_event",
            MALFORMED,
            "DQ-006",
            event_ms >= reference_ms_ceil - MAX_EVENT_AGE // MILLISECOND,
            F.format_string(
                f"event_ts is older than {MAX_EVENT_AGE.days} days: %s", event_ms
            ),
        ),
        build_required_rule("null_status", "status", "status IS NOT NULL"),
    ]


def build_message_rules(
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> list[ValidationRule]:
    """Build the rules for the output of `decode_events`. Decoding failures take priority."""
    return [
        ValidationRule(
            "undecodable",
            MALFORMED,
            "DQ-001",
            F.col("decoded"),
            "payload cannot be decoded",
        ),
        *build_structural_rules(vocabulary),
    ]


def validate(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add `is_valid`, and the first failure's `failed_rule`, `error_code` and `error_message`."""
    rules = build_structural_rules() if rules is None else rules
    failures = (
        F.when(rule.passes, None).otherwise(index)
        for index, rule in enumerate(rules, 1)
    )
    failed_index = F.col("_failed_rule_no")
    result_columns = {
        "is_valid": failed_index.isNull(),
        "failed_rule": F.elt(failed_index, *(F.lit(rule.name) for rule in rules)),
        "error_code": F.elt(failed_index, *(F.lit(rule.error_code) for rule in rules)),
        "error_message": F.elt(failed_index, *(F.lit(rule.message) for rule in rules)),
    }
    evaluated = with_columns_evaluated_once(
        events, _failed_rule_no=F.coalesce(*failures)
    )
    return evaluated.withColumns(result_columns).drop("_failed_rule_no")


def passes_all(rules: Sequence[ValidationRule] | None = None) -> Column:
    """Return a predicate that is true for valid events, and false or null otherwise."""
    return reduce(
        and_,
        (
            rule.passes
            for rule in (build_structural_rules() if rules is None else rules)
        ),
    )


def valid_events(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Filter to events that pass every rule. Simple rules are pushed down to the Parquet scan."""
    return events.where(passes_all(rules))


def split(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate` into valid and rejected rows. Each event is in exactly one."""
    validated = validate(events, rules)
    return validated.where("is_valid"), validated.where("NOT is_valid")


def count_rule_failures(
    events: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count each check's failures per source, so that the first error does not mask the others."""
    rules = build_structural_rules(vocabulary)
    codes = sorted({rule.check_code for rule in rules})
    source = F.col("source_system")
    source_group = F.when(source.isin(*vocabulary.sources), source).otherwise("OTHER")
    failure_counts = [
        F.count_if(
            ~passes_all([rule for rule in rules if rule.check_code == code])
        ).alias(code)
        for code in codes
    ]
    counts = events.groupBy(source_group.alias("source_group")).agg(
        F.count("*").alias("events"), *failure_counts
    )
    return counts.unpivot(
        ["source_group", "events"], codes, "rule_code", "failures"
    ).select("source_group", "rule_code", "events", "failures")
