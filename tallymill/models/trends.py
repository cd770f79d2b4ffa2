"""Linear trends in daily usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tallymill.functions.amounts import is_summable, to_billionths, to_wide_integer
from tallymill.functions.times import DAY, Period, instant, interval_number
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import SERIES_KEY


def usage_trends(
    aggregates: DataFrame, period: Period, min_active_days: int = 7
) -> DataFrame:
    """Fit a least-squares line to each series, from its first active day to the end of `period`.

    Inactive days count as 0 and add nothing to the sums, so they need no rows. The sums are exact
    integers, which makes the slope of a constant series exactly 0.
    """
    age_days = interval_number(instant(period.end - DAY), DAY) - interval_number(
        "window_start", DAY
    )
    quantity = to_billionths("total_quantity")
    series_stats = (
        filter_daily_windows(aggregates, period)
        .where(is_summable("total_quantity"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("active_days"),
            (F.max(age_days) + 1).cast("int").alias("series_days"),
            to_wide_integer(F.sum(quantity)).alias("total"),
            to_wide_integer(F.sum(quantity * age_days.cast("int"))).alias("aged_total"),
        )
        .where(col("active_days") >= min_active_days)
    )
    n = col("series_days").cast("double")
    slope_numerator = col("total") * (col("series_days") - 1) - col("aged_total") * 2
    mean = col("total").cast("double") / 1e9 / n
    slope = coalesce(
        try_divide(slope_numerator.cast("double") / 1e9 * 6, n * (n * n - 1)), lit(0.0)
    )
    return series_stats.select(
        *SERIES_KEY,
        "series_days",
        _snap_to_zero(mean).alias("mean_quantity"),
        _snap_to_zero(slope).alias("slope_per_day"),
        _snap_to_zero(mean + slope * (n - 1) / 2).alias("fitted_last"),
    )


def _snap_to_zero(value: Column) -> Column:
    """Return 0 for magnitudes below 1e-9, since quantities have nine decimal places."""
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)
