"""Predict which active tenants will have no usage in the next four weeks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    date_diff,
    exists,
    explode,
    least,
    lit,
    log,
    log1p,
    size,
    sqrt,
    transform,
)

from tallymill.functions.times import DAY, Period, instant, utc_date
from tallymill.models.logistic import fit_logistic_regression
from tallymill.operators.windows import filter_daily_windows
from tallymill.scratch import materialize

TRAINING_WEEKS = 5

_WINDOW_DAYS = 28


def churn_scores(
    aggregates: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return the `churn_probability` of each tenant with usage in the 28 days before `cutoff`.

    The model trains on snapshots with known outcomes: 28 days before the cutoff, and weekly before
    that. `training_weeks` sets the number of snapshots, which caps the labelled rows per tenant.
    """
    snapshot_offsets = [_WINDOW_DAYS + 7 * week for week in range(training_weeks)]
    lookback = Period(cutoff - (max(snapshot_offsets) + _WINDOW_DAYS) * DAY, cutoff)
    age_days = date_diff(utc_date(instant(cutoff)), utc_date("window_start")) - 1
    tenants = materialize(
        filter_daily_windows(aggregates, lookback)
        .groupBy("tenant_id")
        .agg(collect_set(age_days).alias("ages"))
    )
    training_data = _get_active_tenants(
        tenants.withColumn("back", explode(lit(snapshot_offsets)))
    )
    offset = col("back")
    is_retained = exists(
        "ages", lambda age: age.between(offset - _WINDOW_DAYS, offset - 1)
    )
    probability = fit_logistic_regression(
        training_data, ~is_retained, _build_features(), penalty=0.001
    )
    return _get_active_tenants(tenants.withColumn("back", lit(0))).select(
        "tenant_id",
        size("recent").alias("active_days"),
        probability.alias("churn_probability"),
    )


def _get_active_tenants(tenants: DataFrame) -> DataFrame:
    """Return the tenants that were active as of the snapshot `back` days before the cutoff.

    Adds `recent`, the ages of the active days in the window, relative to that snapshot.
    """
    snapshot_ages = transform("ages", lambda age: age - col("back"))
    recent_ages = F.filter(snapshot_ages, lambda age: age.between(0, _WINDOW_DAYS - 1))
    return tenants.withColumn("recent", recent_ages).where(size("recent") > 0)


def _build_features() -> dict[str, Column]:
    active_days = size("recent")
    days_since_active = array_min("recent")
    daily_activity_rate = (active_days - 0.5) / (_WINDOW_DAYS - days_since_active)
    # Negative log-likelihood of the current inactive streak at the tenant's earlier activity rate.
    surprisal = -days_since_active * log1p(-daily_activity_rate)
    return {
        "activity": log(active_days),
        "sparseness": 1 / active_days,
        "silence": sqrt(days_since_active),
        "surprise": least(surprisal, lit(8.0)),
    }
