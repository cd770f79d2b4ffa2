"""Named queries whose results are estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import sketches
from tallymill.functions.times import Period, utc
from tallymill.jobs import summaries
from tallymill.models import churn, forecasts, segments, void_risk
from tallymill.plans.data_folder import DataFolder
from tallymill.schemas import EVENT_KEY
from tallymill.scratch import new_scratch_path

_ROLLING_DAYS = Period(utc(2023, 10, 28), utc(2024, 1, 22))
_USAGE_CUTOFF = utc(2024, 1, 8)
_BILL_CUTOFF = utc(2023, 12, 15)
_CHURN_CUTOFF = utc(2023, 12, 25)
_VOID_CUTOFF = utc(2023, 11)


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resources per tenant and month by merging stored daily sketches."""
    audit_log_path = DataFolder(spark, data_dir).path("usage_events")
    daily_sketches = summaries.store_resource_sketches(
        spark, audit_log_path, new_scratch_path(spark, "sketches")
    )
    return sketches.estimate_monthly_active_resources(daily_sketches)


def approx_rolling_active_tenants(
    spark: SparkSession, data_dir: str, period: Period = _ROLLING_DAYS
) -> DataFrame:
    """Estimate rolling 7-day and 28-day active tenant counts per day and event type."""
    aggregates = DataFolder(spark, data_dir).read(
        "usage_aggregates", sketches.get_rolling_lookback_period(period)
    )
    return sketches.estimate_rolling_active_tenants(aggregates, period)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per event type, for tuning the lateness settings."""
    return sketches.estimate_delay_quantiles(
        DataFolder(spark, data_dir).read("usage_events")
    )


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: resources with at least 0.1% of all events, such as runaway clients."""
    return sketches.find_frequent_resources(
        DataFolder(spark, data_dir).read("usage_events")
    )


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged events against a stored Bloom filter of all event ids in the audit log."""
    data = DataFolder(spark, data_dir)
    bloom_filter = summaries.store_id_filter(
        spark, data.path("usage_events"), new_scratch_path(spark, "ids")
    )
    return sketches.probe_id_bloom_filter(
        data.logged_events().select("seq", *EVENT_KEY), bloom_filter
    )


def forecast_daily_usage(
    spark: SparkSession, data_dir: str, cutoff: datetime = _USAGE_CUTOFF
) -> DataFrame:
    """Forecast two weeks of daily usage for every active tenant and event type."""
    return forecasts.forecast_usage(
        DataFolder(spark, data_dir).read("usage_aggregates"), cutoff
    )


def forecast_month_end_spend(
    spark: SparkSession, data_dir: str, cutoff: datetime = _BILL_CUTOFF
) -> DataFrame:
    """Forecast each tenant's month-end bill from mid-month, with an 80% prediction interval."""
    return forecasts.forecast_bills(DataFolder(spark, data_dir).priced(), cutoff)


def predict_tenant_churn(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _CHURN_CUTOFF,
    training_weeks: int = churn.TRAINING_WEEKS,
) -> DataFrame:
    """Predict the probability that each active tenant has no usage in the next four weeks."""
    aggregates = DataFolder(spark, data_dir).read(
        "usage_aggregates", Period.before(cutoff)
    )
    return churn.churn_scores(aggregates, cutoff, training_weeks)


def segment_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tenants into four time-of-day segments, for capacity planning and off-peak prices."""
    return segments.segment_tenants(DataFolder(spark, data_dir).read("usage_events"))


def predict_void_invoices(
    spark: SparkSession, data_dir: str, cutoff: datetime = _VOID_CUTOFF
) -> DataFrame:
    """Predict the probability that each new invoice is voided, training on earlier invoices."""
    data = DataFolder(spark, data_dir)
    return void_risk.score_void_risk(
        data.invoices_to_parse(), data.read("tenants"), cutoff
    )
