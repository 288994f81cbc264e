"""Scheduled data quality job."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from paychron.operators import quality
from paychron.operators.quality import Since
from paychron.sources.workspace import materialize
from paychron.sources.writing import write_and_read_json

logger = logging.getLogger(__name__)

LOOKBACK = timedelta(minutes=60)


class ChecksFailed(RuntimeError):
    """Raised when quality checks fail. The message lists each one with its violation count."""


def check_tables(
    history_log: DataFrame,
    current_log: DataFrame,
    dead_letters: DataFrame,
    since: Since,
    target: str,
) -> DataFrame:
    """Run all checks, even if some fail, and write the results to `target`."""
    return write_and_read_json(
        quality.report(history_log, current_log, dead_letters, since), target
    )


def check_coverage(
    published: DataFrame, history_log: DataFrame, since: Since, target: str
) -> DataFrame:
    """Report how many published versions are in the history, and return the missing ones."""
    versions = materialize(quality.published_versions(published, history_log, since))
    totals = write_and_read_json(quality.coverage_totals(versions), target).first()
    logger.info("coverage of the change feed: %s", totals)
    return versions.where("NOT is_stored").drop("is_stored")


def require_passed(check_results: DataFrame) -> None:
    """Raise `ChecksFailed` if any check failed, so that the scheduler marks the task as failed."""
    failed_checks = check_results.where("NOT passed").collect()
    if failed_checks:
        raise ChecksFailed(
            ", ".join(f"{row.check_code}: {row.violations}" for row in failed_checks)
        )
