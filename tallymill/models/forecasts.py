"""Forecast daily usage and monthly bills.

Both forecasts use a run rate: an exponentially weighted mean of all earlier days, with outliers
clipped. Each series is summed in date order, so floating-point results are deterministic.
"""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asinh,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sinh,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from tallymill.functions.amounts import (
    is_summable,
    to_long_cents,
    sum_cents,
    to_wide_integer,
)
from tallymill.functions.columns import make_struct
from tallymill.functions.times import (
    DAY,
    Period,
    first_of_month,
    instant,
    month_before,
    utc_date,
)
from tallymill.operators.pricing import filter_charges
from tallymill.operators.skew import prepare_skew_join_lookup
from tallymill.operators.windows import filter_daily_windows
from tallymill.schemas import SERIES_KEY
from tallymill.scratch import materialize

_DAILY_DECAY = 0.5 ** (1 / 21)
_SPIKE_FACTOR = 3.0

# A tenant's own weekly seasonality outweighs the global prior once it has this many events.
_SEASONALITY_PRIOR_EVENTS = 100

# Relative uncertainty in a bill forecast due to drift in the run rate.
_DRIFT = 0.15


def _age_in_days(day: Column, cutoff: datetime) -> Column:
    """Return the age of `day` in days, where 0 is the last day before the cutoff."""
    return date_diff(utc_date(instant(cutoff)), day) - 1


def _collect_history(age: Column, value: Column) -> Column:
    """Aggregate active days into an array, newest first. The date range bounds its size."""
    entry = make_struct(age=age, value=value.cast("double"))
    return sort_array(collect_list(entry)).alias("history")


def _with_run_rate(series: DataFrame) -> DataFrame:
    """Add the weighted daily mean (`rate`) and standard deviation (`spread`).

    Both cover every day since the start of `history`, counting inactive days as 0.
    """
    magnitudes = sort_array(transform("history.value", lambda value: F.abs(value)))
    upper_quartile = get(magnitudes, floor(size("history") * 0.75).cast("int"))
    limit = col("limit")
    total_weight = (1 - F.pow(_DAILY_DECAY, array_max("history.age") + 1)) / (
        1 - _DAILY_DECAY
    )

    def compute_moment(power: int) -> Column:
        def accumulate(acc: Column, day: Column) -> Column:
            clipped = greatest(-limit, least(day["value"], limit))
            return acc + F.pow(_DAILY_DECAY, day["age"]) * F.pow(clipped, power)

        return aggregate("history", lit(0.0), accumulate) / total_weight

    return (
        series.withColumn("limit", _SPIKE_FACTOR * upper_quartile)
        .withColumn("rate", compute_moment(1))
        .withColumn(
            "spread", sqrt(greatest(compute_moment(2) - F.pow("rate", 2), lit(0.0)))
        )
    )


def forecast_usage(
    aggregates: DataFrame,
    cutoff: datetime,
    horizon_days: int = 14,
    active_days: int = 28,
) -> DataFrame:
    """Forecast daily usage from `cutoff` for each series active in the preceding `active_days`.

    The forecast is the series' run rate multiplied by its tenant's weekly seasonality.
    """
    date = utc_date("window_start")
    daily_usage = filter_daily_windows(aggregates, Period.before(cutoff)).where(
        is_summable("total_quantity")
    )
    series = daily_usage.groupBy(*SERIES_KEY).agg(
        _collect_history(_age_in_days(date, cutoff), col("total_quantity"))
    )
    rates = _with_run_rate(series.where(array_min("history.age") < active_days))

    start_date = utc_date(instant(cutoff))
    predicted = greatest("rate", lit(0.0)) * get("pattern", F.weekday("usage_date"))
    return (
        rates.select(*SERIES_KEY, "rate")
        .join(
            prepare_skew_join_lookup(_compute_weekly_seasonality(daily_usage)),
            "tenant_id",
        )
        .withColumn(
            "usage_date",
            explode(sequence(start_date, date_add(start_date, horizon_days - 1))),
        )
        .select(*SERIES_KEY, "usage_date", predicted.alias("predicted_quantity"))
    )


def _compute_weekly_seasonality(daily_usage: DataFrame) -> DataFrame:
    """Compute seven day-of-week factors per tenant, averaging 1.

    Uses event counts, which capture the seasonality without the spikes in quantity.
    """
    weekday = F.weekday(utc_date("window_start"))
    event_count = greatest("event_count", lit(0))
    weekday_counts = [
        F.sum(when(weekday == day, event_count).otherwise(0)) for day in range(7)
    ]
    global_counts = [
        (count or 0) + 1 for count in daily_usage.agg(*weekday_counts).first()
    ]
    factors = [
        7
        * (tenant_count + _SEASONALITY_PRIOR_EVENTS * global_count / sum(global_counts))
        / (F.sum(event_count) + _SEASONALITY_PRIOR_EVENTS)
        for tenant_count, global_count in zip(
            weekday_counts, global_counts, strict=True
        )
    ]
    return daily_usage.groupBy("tenant_id").agg(array(*factors).alias("pattern"))


def forecast_bills(
    priced: DataFrame, cutoff: datetime, coverage: float = 0.8
) -> DataFrame:
    """Forecast the full bill for the month of `cutoff` for tenants charged since last month began.

    The forecast is first backtested on the previous month. Quantiles of the scaled backtest errors
    correct the estimate for bias and give a prediction interval with the requested `coverage`.
    """
    backtest_cutoff = month_before(cutoff)
    daily_spend = materialize(
        filter_charges(priced)
        .where(Period.before(cutoff).contains("window_start"))
        .groupBy("tenant_id", "window_start")
        .agg(sum_cents("total_cents").alias("cents"))
    )

    backtest = _project_month_spend(
        daily_spend,
        Period(first_of_month(cutoff, -1), backtest_cutoff),
        first_of_month(cutoff),
    )
    error = (col("later_cents") - col("expected")) / col("scale")
    # Round on a log scale to limit the distinct values that the percentile keeps in memory.
    binned_error = sinh(F.round(asinh(error), 2))
    levels = [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]
    error_quantiles = backtest.agg(percentile(binned_error, levels)).first()[0]
    lower, median, upper = error_quantiles or [
        NormalDist().inv_cdf(level) for level in levels
    ]

    def estimate_bill(scaled_error: float) -> Column:
        remaining = col("expected") + scaled_error * col("scale")
        remaining = when(col("expected") >= 0, greatest(remaining, lit(0.0))).otherwise(
            remaining
        )
        return to_long_cents(
            to_wide_integer("spent_cents") + to_wide_integer(remaining)
        )

    return _project_month_spend(
        daily_spend, Period.month_to_date(cutoff), first_of_month(cutoff, 1)
    ).select(
        "tenant_id",
        "spent_cents",
        estimate_bill(median).alias("predicted_cents"),
        estimate_bill(lower).alias("low_cents"),
        estimate_bill(upper).alias("high_cents"),
    )


def _project_month_spend(
    daily_spend: DataFrame, observed_period: Period, month_end: datetime
) -> DataFrame:
    """Return actual spend in `observed_period` and `expected` spend for the rest of the month."""
    day, cents = col("window_start"), col("cents")
    history_period = Period.before(observed_period.end)
    forecast_period = Period(observed_period.end, month_end)
    entry = make_struct(
        age=_age_in_days(utc_date(day), observed_period.end), value=cents.cast("double")
    )
    tenants = (
        daily_spend.groupBy("tenant_id")
        .agg(
            sort_array(collect_list(when(history_period.contains(day), entry))).alias(
                "history"
            ),
            F.max(when(history_period.contains(day), day)).alias("last_seen"),
            sum_cents(when(observed_period.contains(day), cents)).alias("spent_cents"),
            sum_cents(when(forecast_period.contains(day), cents)).alias("later_cents"),
        )
        .where(col("last_seen") >= instant(first_of_month(observed_period.start, -1)))
    )
    days_left = (month_end - observed_period.end) / DAY
    expected = col("rate") * days_left
    scale = sqrt(days_left * F.pow("spread", 2) + F.pow(_DRIFT * expected, 2)) + 1
    return _with_run_rate(tenants).withColumns({"expected": expected, "scale": scale})
