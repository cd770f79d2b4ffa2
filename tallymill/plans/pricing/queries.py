"""Named queries for pricing plans and charges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tallymill.analytics import itemization, metering_health, pricing_studies
from tallymill.functions.prices import PER_REQUEST, SEAT_BASED
from tallymill.functions.times import Period, utc
from tallymill.jobs.imports import import_accounts
from tallymill.operators import pricing
from tallymill.operators.catalog import parse_plans, flatten_catalog
from tallymill.operators.decoding import set_aside, filter_valid
from tallymill.operators.imports import validate_imports
from tallymill.operators.windows import filter_daily_windows
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.dates import AS_OF, LAST_MONTH
from tallymill.schemas import PLAN_KEY, SERIES_KEY
from tallymill.scratch import new_scratch_path
from tallymill.sources import layouts
from tallymill.sources.tables import BillingTables

_PRICE_CHANGE_TIME = utc(2024, 2)
_PRICED_DAY_KEY = [*SERIES_KEY, "window_start", "effective_at"]


def load_plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse plan configs into a typed price list, flagging invalid plans."""
    return flatten_catalog(
        parse_plans(DataFolder(spark, data_dir).read("pricing_plans"))
    )


def read_billing_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each billing table's size, latest effective row and future-dated rows."""
    return metering_health.check_table_freshness(
        *BillingTables.at(data_dir).read(spark), as_of
    )


def attach_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily aggregates to each tenant's current seat count, dropping unknown tenants."""
    data = DataFolder(spark, data_dir)
    with_seats_df = pricing.attach_seats(
        filter_daily_windows(data.read("usage_aggregates")), data.read("tenants")
    )
    return with_seats_df.select(*SERIES_KEY, "window_start", "total_quantity", "seats")


def attach_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily aggregate to every plan version it is billed under, valid or not."""
    data = DataFolder(spark, data_dir)
    with_plans_df = pricing.attach_plans(
        filter_daily_windows(data.read("usage_aggregates")), data.read("pricing_plans")
    )
    return with_plans_df.select(
        *_PRICED_DAY_KEY, "total_quantity", "plan_type", "error"
    )


def price_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each daily aggregate under every version of its plan."""
    charges_df = pricing.filter_charges(DataFolder(spark, data_dir).priced())
    return charges_df.select(
        *_PRICED_DAY_KEY, "window_end", "plan_type", "quantity", "total_cents"
    )


def _get_charges_for_plan_type(
    spark: SparkSession, data_dir: str, plan_type: str
) -> DataFrame:
    charges_df = pricing.filter_charges(DataFolder(spark, data_dir).priced())
    return charges_df.where(col("plan_type") == plan_type)


def price_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-request charges with their unit price."""
    charges_df = _get_charges_for_plan_type(spark, data_dir, PER_REQUEST)
    return charges_df.select(*_PRICED_DAY_KEY, "quantity", "price_cents", "total_cents")


def price_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seat-based charges with their seat count and price per seat."""
    charges_df = _get_charges_for_plan_type(spark, data_dir, SEAT_BASED)
    return charges_df.select(*_PRICED_DAY_KEY, "seats", "price_cents", "total_cents")


def price_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down tiered charges by tier, reporting uncharged usage as tier 0."""
    return pricing.split_charges_by_tier(DataFolder(spark, data_dir).priced())


def pricing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates excluded from invoices because a plan version cannot price them."""
    return pricing.filter_pricing_failures(DataFolder(spark, data_dir).priced())


def attach_effective_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each day once, using the plan version in effect at the start of the day."""
    priced_df = DataFolder(spark, data_dir).priced(effective_only=True)
    return priced_df.select(
        *_PRICED_DAY_KEY, "seats", "plan_type", "quantity", "total_cents"
    )


def rate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit log event with its marginal contribution to the daily charge, in cents."""
    data = DataFolder(spark, data_dir)
    return itemization.rate_events(data.read("usage_events"), *data.tenants_and_plans())


def _load_validated_imports(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    table_names = ["tenant_imports", "plan_imports", "tenants", "pricing_plans"]
    return validate_imports(*map(data.read, table_names))


def check_billing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenant and plan import rows that violate a constraint of their target table."""
    tenants_df, plans_df = _load_validated_imports(DataFolder(spark, data_dir))

    def get_rejected(df: DataFrame, table_name: str) -> DataFrame:
        return set_aside(df).select(
            lit(table_name).alias("table_name"), "seq", "reason"
        )

    return get_rejected(tenants_df, "tenant_imports").union(
        get_rejected(plans_df, "plan_imports")
    )


def import_tenants_and_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import tenants and plans, then return every tenant with a summary of its plan versions."""
    data = DataFolder(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "import")
    tenants_table = data.copy(layouts.IMPORTED_TENANTS, scratch_dir)
    plans_table = data.copy(layouts.IMPORTED_PLANS, scratch_dir)
    import_accounts(
        spark,
        data.path("tenant_imports"),
        data.path("plan_imports"),
        tenants_table.location,
        plans_table.location,
        f"{scratch_dir}/rejected",
    )
    version_stats_df = (
        plans_table.read()
        .groupBy("tenant_id")
        .agg(
            count("*").alias("plan_versions"),
            count("import_seq").alias("new_plan_versions"),
            F.max("effective_at").alias("latest_effective_at"),
        )
    )
    tenants_df = tenants_table.read().withColumnRenamed("id", "tenant_id")
    return (
        tenants_df.withColumn("is_new", isnotnull("import_seq"))
        .drop("import_seq")
        .join(version_stats_df, "tenant_id", "left")
        .fillna(0, ["plan_versions", "new_plan_versions"])
    )


def price_change_impact(
    spark: SparkSession,
    data_dir: str,
    usage_period: Period = LAST_MONTH,
    change_at: datetime = _PRICE_CHANGE_TIME,
) -> DataFrame:
    """Compare the charges for `usage_period` under the proposed and the stored plan versions."""
    data = DataFolder(spark, data_dir)
    _, plan_imports_df = _load_validated_imports(data)
    valid_plans_df = filter_valid(plan_imports_df).select(*PLAN_KEY, "config")
    aggregates_df = data.read("usage_aggregates", usage_period)
    return pricing_studies.estimate_price_change_impact(
        aggregates_df,
        *data.tenants_and_plans(),
        valid_plans_df,
        usage_period,
        change_at,
    )


def monthly_pricing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily pricing, which invoices use, with pricing each monthly total once."""
    data = DataFolder(spark, data_dir)
    aggregates_df = data.read("usage_aggregates")
    return pricing_studies.compare_daily_and_monthly_pricing(
        aggregates_df, *data.tenants_and_plans()
    )


def plan_version_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much tenants are overbilled because every version of a plan is charged."""
    return pricing_studies.compute_version_overbilling(
        DataFolder(spark, data_dir).priced()
    )


def free_allowance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest free daily allowance that costs at most 10% of per-request revenue."""
    return pricing_studies.compute_free_allowances(
        DataFolder(spark, data_dir).priced(effective_only=True)
    )
