"""Filter predicates for building data cleaning rules."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions.dates import local_time


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def all_positive(columns: Sequence[str]) -> Column:
    """Check that all given columns are greater than 0."""
    return all_of(col(name) > 0 for name in columns)


def at_or_after(timestamp_col: str, lower_bound: str) -> Column:
    """Check that a `timestamp_ntz` column is at or after `lower_bound`, an ISO date or timestamp."""
    return col(timestamp_col) >= local_time(lower_bound)
