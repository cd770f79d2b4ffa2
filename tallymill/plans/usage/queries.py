"""Named queries for tenant usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import evidence, usage
from tallymill.functions.times import Period, first_of_month, utc
from tallymill.models import trends
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.dates import AS_OF, DAILY_HISTORY, LAST_MONTH

_HOURLY_HISTORY = Period(utc(2024, 1, 8), utc(2024, 1, 22))
_COHORT_MONTHS = Period(utc(2023, 10), utc(2024, 2))


def month_to_date_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare usage on this month's completed days with the same days of last month."""
    since_last_month = Period(first_of_month(as_of, -1), as_of)
    aggregates_df = DataFolder(spark, data_dir).read(
        "usage_aggregates", since_last_month
    )
    return usage.build_month_to_date_statement(aggregates_df, as_of)


def usage_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged usage by metadata tag for a tenant's internal chargeback."""
    return usage.usage_by_tag(DataFolder(spark, data_dir).logged_events())


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five resources by usage per tenant, event type and month."""
    return usage.get_top_resources(DataFolder(spark, data_dir).read("usage_events"))


def peak_usage(
    spark: SparkSession, data_dir: str, period: Period = _HOURLY_HISTORY
) -> DataFrame:
    """Compute peak and 95th-percentile hourly usage for burst pricing and capacity limits."""
    return usage.compute_hourly_peaks(
        DataFolder(spark, data_dir).read("usage_aggregates", period), period
    )


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily usage far above a tenant's recent baseline, to warn of unexpected bills."""
    return usage.detect_usage_anomalies(
        DataFolder(spark, data_dir).read("usage_aggregates")
    )


def usage_trends(
    spark: SparkSession, data_dir: str, period: Period = DAILY_HISTORY
) -> DataFrame:
    """Fit a least-squares linear trend to daily usage per tenant and event type."""
    return trends.usage_trends(
        DataFolder(spark, data_dir).read("usage_aggregates", period), period
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = _COHORT_MONTHS
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with usage in each later month."""
    data = DataFolder(spark, data_dir)
    aggregates_df = data.read("usage_aggregates", period)
    return usage.compute_cohort_retention(data.read("tenants"), aggregates_df, period)


def tenant_event_history(
    spark: SparkSession,
    data_dir: str,
    tenant_id: str | None = None,
    period: Period = LAST_MONTH,
) -> DataFrame:
    """Return a tenant's ordered audit trail for disputes (default: top tenant by event count)."""
    data = DataFolder(spark, data_dir)
    if tenant_id is None:
        tenant_id = evidence.get_top_tenant_by_event_count(data.read("usage_events"))
    return evidence.get_tenant_event_history(
        data.read("usage_events", period), tenant_id, period
    )


def sample_events_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible weighted random sample of events per tenant and month."""
    return evidence.audit_sample(
        DataFolder(spark, data_dir).read("usage_events"), seed=seed
    )


def linked_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tenants that share resources, such as accounts split to stay in free tiers."""
    return evidence.find_connected_tenants(
        DataFolder(spark, data_dir).read("usage_events")
    )
