"""Audit queries: payment lookups, audit trails and field-level changes between versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.operators.ordered import position, previous
from paychron.operators.point_in_time import state_as_of
from paychron.operators.resolving import (
    VERSION_FIELDS,
    order_by_version,
    current_state,
    resolve_history,
)
from paychron.operators.rows import salted_semi_join, union_all
from paychron.schemas import PAYMENT_KEY, VERSION_KEY
from paychron.sources.workspace import materialize

TRACKED_FIELDS = (
    "status_normalized",
    "event_type",
    "amount_rub",
    "merchant_id",
    "currency_original",
)


def filter_requested_payments(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the log to the payments in `requests`. Apply this before resolving history."""
    return salted_semi_join(log, requests.dropna(subset=PAYMENT_KEY), PAYMENT_KEY)


def audit_payment(
    log: DataFrame,
    current_log: DataFrame,
    payment_id: str,
    source_system: str,
    as_of: datetime,
) -> DataFrame:
    """Return a payment's 'current' row, full 'trail' and 'as_of' state, labelled by `section`.

    The id predicate is pushed down so scans can skip data using statistics and Bloom filters. Month
    partitions cannot be pruned because a version's latest write may be in any of them.
    """
    is_requested = (F.col("payment_id") == payment_id) & (
        F.col("source_system") == source_system
    )
    trail = materialize(resolve_history(log.where(is_requested)))
    sections = {
        "trail": trail,
        "current": current_state(current_log.where(is_requested)),
        "as_of": state_as_of(trail, as_of),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS section", "*") for name, df in sections.items()
    )


def audit_trail(log: DataFrame) -> DataFrame:
    """Number versions with `trail_no`, which differs from `version` when versions are missing."""
    return order_by_version(log, VERSION_FIELDS).scan(trail_no=position()).rows()


def field_changes(log: DataFrame, fields: Sequence[str] = TRACKED_FIELDS) -> DataFrame:
    """Return one row per field changed since the previous stored version, with values as text."""
    versions = order_by_version(log, ["effective_from", *fields])
    version_pairs = versions.scan(old=previous(F.struct("version", *fields))).rows()
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in fields
    )
    return (
        version_pairs.where("old IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *VERSION_KEY,
            "field_name",
            "old.version AS previous_version",
            "old_value",
            "new_value",
            "effective_from AS changed_at",
        )
    )
