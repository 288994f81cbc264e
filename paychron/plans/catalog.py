"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paychron.plans import (
    history,
    intake,
    maintenance,
    monitoring,
    quality,
    reads,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    return {
        name: member
        for module in (
            intake,
            history,
            reads,
            quality,
            monitoring,
            maintenance,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
