"""Named queries for revenue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import itemization, leakage, revenue
from tallymill.functions.times import Period, utc
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.dates import DAILY_HISTORY, LAST_MONTH, LAST_QUARTER

_MOVEMENT_MONTHS = Period(utc(2023, 9), utc(2024, 1))


def daily_spend(
    spark: SparkSession, data_dir: str, period: Period = DAILY_HISTORY
) -> DataFrame:
    """Return each tenant's daily spend, with month-to-date and trailing-week totals."""
    return revenue.compute_daily_spend(
        DataFolder(spark, data_dir).priced(period.whole_days()), period
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate priced revenue by month, event type and pricing model, with all subtotals."""
    return revenue.build_revenue_cube(DataFolder(spark, data_dir).priced())


def revenue_movements(
    spark: SparkSession, data_dir: str, period: Period = _MOVEMENT_MONTHS
) -> DataFrame:
    """Split monthly revenue changes into new, reactivation, expansion, contraction and churn."""
    return revenue.revenue_movements(
        DataFolder(spark, data_dir).read("invoices"), period
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying tenants within each month and compute their cumulative revenue share."""
    return revenue.compute_revenue_concentration(
        DataFolder(spark, data_dir).read("invoices")
    )


def allocate_cost_to_resources(
    spark: SparkSession, data_dir: str, period: Period = LAST_MONTH
) -> DataFrame:
    """Allocate a month's charges to each tenant's resources by usage, exact to the cent."""
    data = DataFolder(spark, data_dir)
    priced_df = data.priced(period.whole_days())
    events_df = data.read("usage_events", period)
    return itemization.allocate_to_resources(priced_df, events_df, period)


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metered usage that is not invoiced because its tenant, plan or price is missing."""
    data = DataFolder(spark, data_dir)
    return leakage.find_unbilled_usage(
        data.read("usage_aggregates"), *data.tenants_and_plans()
    )


def late_usage_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost on usage that arrived after its daily window expired."""
    data = DataFolder(spark, data_dir)
    return leakage.compute_late_usage_loss(
        data.clocked_events(), *data.tenants_and_plans()
    )


def uninvoiced_days(
    spark: SparkSession, data_dir: str, until: datetime = LAST_MONTH.end
) -> DataFrame:
    """Find priced days in past months that no invoice covers, typically the month's last day."""
    data = DataFolder(spark, data_dir)
    return leakage.uninvoiced_days(
        data.priced(Period.before(until)), data.read("invoices"), until
    )


def invoice_true_up(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER
) -> DataFrame:
    """Compute the extra charge or credit from rebilling past months with current aggregates."""
    data = DataFolder(spark, data_dir)
    priced_df = data.priced(period.whole_days())
    invoices_df = data.read("invoices", period)
    return leakage.compute_true_up(priced_df, invoices_df, data.read("tenants"), period)
