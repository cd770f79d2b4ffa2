"""Exact quantity and money arithmetic that is independent of row order.

Pricing truncates quantities, so floating-point error would change billed amounts: ten events of
0.1 must bill one unit, not zero. Quantities are therefore summed as decimals with a scale of 9.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error

from tallymill.functions.columns import ColumnOrName, as_column

QUANTITY_LIMIT = 1e19
QUANTITY_TYPE = "decimal(28,9)"

# One digit below Spark's maximum precision, so that adding two such values preserves the scale.
QUANTITY_TOTAL_TYPE = "decimal(37,9)"
WIDE_INTEGER_TYPE = "decimal(37,0)"


def is_summable(quantity: ColumnOrName) -> Column:
    """Check whether a quantity is within the meterable range. False for NaN and infinities."""
    quantity = as_column(quantity)
    return (quantity > -QUANTITY_LIMIT) & (quantity < QUANTITY_LIMIT)


def is_finite(number: ColumnOrName) -> Column:
    return F.abs(number) < float("inf")


def to_decimal_quantity(quantity: ColumnOrName) -> Column:
    """Cast a quantity to a decimal with scale 9, rounding half up; null if it is not summable."""
    return as_column(quantity).try_cast(QUANTITY_TYPE).cast(QUANTITY_TOTAL_TYPE)


def exact_sum(quantity: ColumnOrName) -> Column:
    """Sum in-range quantities as decimals and return the nearest double, or 0 if there are none."""
    return coalesce(F.sum(to_decimal_quantity(quantity)).cast("double"), lit(0.0))


def to_billionths(quantity: ColumnOrName) -> Column:
    """Scale a summable quantity to integer billionths for exact multiplication and division."""
    return (as_column(quantity).try_cast(QUANTITY_TYPE) * 10**9).cast("decimal(28,0)")


def from_billionths(billionths: ColumnOrName) -> Column:
    """Convert billionths to the nearest double via a string, since division would round twice."""
    return concat(as_column(billionths).cast("string"), lit("e-9")).cast("double")


def to_wide_integer(cents: ColumnOrName) -> Column:
    """Cast an integer to a wide decimal so that intermediate sums can exceed 64 bits."""
    return as_column(cents).cast(WIDE_INTEGER_TYPE)


def to_long_cents(cents: ColumnOrName) -> Column:
    """Cast cents to bigint, treating null as 0. Overflow fails the job instead of wrapping."""
    cents = coalesce(cents, lit(0))
    overflow_error = raise_error("An amount of money does not fit into 64 bits.")
    return coalesce(cents.try_cast("bigint"), overflow_error)


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum a column of cents, returning 0 if there are no values."""
    return to_long_cents(F.sum(to_wide_integer(cents)))


def subtract_cents(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right` in cents, failing on overflow."""
    return to_long_cents(to_wide_integer(left) - to_wide_integer(right))
