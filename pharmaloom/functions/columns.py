"""Building blocks for column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def product_of(factors: Iterable[Column]) -> Column:
    return reduce(operator.mul, factors, lit(1))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def record(**fields: object) -> Column:
    """Build a struct from named fields, wrapping non-column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator column that explodes each input row into one row per struct."""
    return inline(array(*structs))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    parts = (part for name in columns for part in (col(name).isNull(), col(name)))
    return xxhash64(lit(seed), *parts)


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    summand = value if condition is None else when(condition, as_column(value))
    return coalesce(F.sum(summand), lit(0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the ``value`` with the highest ``count`` in a group, breaking ties by lowest value."""
    return F.min(record(rank=-as_column(count), value=as_column(value)))["value"]
