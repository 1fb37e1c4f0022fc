"""Helpers for combining column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so predicate pushdown does not duplicate it."""
    return explode(array(expr))
