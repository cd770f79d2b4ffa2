"""Small helpers for writing column expressions."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, inline, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names, in argument order."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it multiple times."""
    return transform(array(value), lambda x: func(x))[0]


def with_columns_no_pushdown(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add expensive columns and prevent predicate pushdown of later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse the same JSON once per reference. Filters on a generator's output cannot be pushed down.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_df = df.withColumns(
        {name: as_column(value) for name, value in columns.items()}
    )
    return computed_df.select(*passthrough_cols, inline(array(struct(*columns))))
