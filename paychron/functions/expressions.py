"""General helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def literal_map(entries: Mapping[str, object]) -> Column:
    """Build a map literal for lookups that need neither a join nor a broadcast."""
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def count_at_most(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of length `size`, using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(size.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            can_advance = F.get(sorted_values, count + step - 1) <= target
            return F.when(can_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, binary_search)
