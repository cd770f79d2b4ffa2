"""Named queries on invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, json_array_length, when

from tallymill.analytics import invoice_audit
from tallymill.functions.amounts import sum_cents
from tallymill.functions.times import Period, instant, utc
from tallymill.jobs import closing
from tallymill.jobs import invoices as jobs
from tallymill.jobs.migration import copy_tables
from tallymill.operators import invoicing, stored_invoices
from tallymill.operators.pricing import price_daily_usage
from tallymill.operators.windows import is_window_within
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.dates import AS_OF, LAST_MONTH, LAST_QUARTER
from tallymill.schemas import SUBMISSION_ARRIVAL_ORDER
from tallymill.scratch import new_scratch_path
from tallymill.sources import layouts
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import BillingTables

_CLOSING_TIME = utc(2024, 1, 22)
_OPEN_MONTHS = Period(utc(2023, 12), utc(2024, 2))
_MONTH_END = utc(2024, 2, 1, 12)


def invoice_lines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build invoice lines for the month's completed days, each with its day and plan version."""
    return invoicing.build_invoice_lines(
        DataFolder(spark, data_dir).priced(Period.month_to_date(as_of))
    )


def order_invoice_lines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return month-to-date lines with their line number and running total within each invoice."""
    return invoicing.number_lines(invoice_lines(spark, data_dir, as_of))


def invoice_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each tenant's month-to-date invoice total."""
    return invoicing.invoice_totals(invoice_lines(spark, data_dir, as_of))


def build_invoices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build every tenant's month-to-date invoice with nested lines, without writing anything."""
    tenant_ids = (
        DataFolder(spark, data_dir).read("tenants").select(col("id").alias("tenant_id"))
    )
    lines = invoice_lines(spark, data_dir, as_of)
    return invoicing.build_invoices(
        lines, tenant_ids, Period.month_to_date(as_of), as_of
    )


def run_invoicing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write every tenant's month-to-date invoice as JSON, and read the documents back."""
    output_dir = new_scratch_path(spark, "invoices")
    jobs.write_invoices(spark, BillingTables.at(data_dir), output_dir, as_of=as_of)
    return jobs.documents_table(spark, output_dir).read()


def answer_invoice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each invoice request, for its tenant and as of its request time."""
    data = DataFolder(spark, data_dir)
    requests = data.read("invoice_requests")
    period = invoicing.get_requested_period(requests)
    usage = data.read("usage_aggregates", period).where(is_window_within(period))
    tenants, plans = data.tenants_and_plans()
    requesting_tenants = tenants.join(
        requests, tenants["id"] == requests["tenant_id"], "left_semi"
    )
    return invoicing.build_invoice_responses(
        requests, price_daily_usage(usage, requesting_tenants, plans)
    )


def store_invoices(
    spark: SparkSession,
    data_dir: str,
    period: Period = LAST_MONTH,
    now: datetime = _CLOSING_TIME,
) -> DataFrame:
    """Close a month, and list the drafts stored for tenants that had no finalized invoice."""
    work_dir = new_scratch_path(spark, "close")
    table = DataFolder(spark, data_dir).copy(layouts.INVOICES, work_dir)
    run_id = jobs.close_period(
        spark,
        BillingTables.at(data_dir),
        table.location,
        f"{work_dir}/failures",
        period,
        now=now,
    )
    return (
        table.read(period)
        .where(col("run_id") == run_id)
        .select(
            "tenant_id",
            "id",
            "period_start",
            "period_end",
            "status",
            "created_at",
            json_array_length("line_items").cast("bigint").alias("line_count"),
            "total_cents",
        )
    )


def finalize_invoices(
    spark: SparkSession, data_dir: str, period_start: datetime = LAST_MONTH.start
) -> DataFrame:
    """Finalize or void a period's drafts, and list every invoice with its old and new status."""
    data = DataFolder(spark, data_dir)
    table = data.copy(layouts.INVOICES, new_scratch_path(spark, "finalize"))
    jobs.finalize_period(spark, table.location, period_start)
    old_statuses = data.read("invoices").select("id", col("status").alias("old_status"))
    updated = table.read().join(old_statuses, "id")
    return updated.select("id", "tenant_id", "total_cents", "old_status", "status")


def close_books(
    spark: SparkSession,
    data_dir: str,
    months: Period = _OPEN_MONTHS,
    now: datetime = _MONTH_END,
) -> DataFrame:
    """Close whole months on copies of the tables, and count each tenant's invoices afterwards."""
    data = DataFolder(spark, data_dir)
    work_dir = new_scratch_path(spark, "books")
    copy_tables(spark, data_dir, work_dir)
    books = closing.Books.at(work_dir)
    input_paths = [
        data.path(name) for name in ("tenant_imports", "plan_imports", "event_log")
    ]
    closing.close_books(
        spark, months, *input_paths, books, f"{work_dir}/set_aside", now=now
    )

    is_finalized = col("status") == stored_invoices.FINALIZED
    new_line_count = when(isnotnull("run_id"), json_array_length("line_items"))
    return (
        FolderTable(spark, books.invoices, layouts.INVOICES)
        .read(months)
        .where(
            col("period_start").isin(
                [instant(start) for start in months.month_starts()]
            )
        )
        .groupBy("tenant_id", "period_start")
        .agg(
            count_if(is_finalized).alias("finalized_invoices"),
            count_if(col("status") == stored_invoices.VOID).alias("void_invoices"),
            sum_cents(when(is_finalized, col("total_cents"))).alias("finalized_cents"),
            F.sum(new_line_count).alias("new_lines"),
        )
    )


def find_invoices(
    spark: SparkSession,
    data_dir: str,
    starting_in: Period = LAST_QUARTER,
    status: str = stored_invoices.FINALIZED,
) -> DataFrame:
    """Find stored invoices by period and status, for tenants that have requested an invoice."""
    data = DataFolder(spark, data_dir)
    tenant_ids = data.read("invoice_requests").where(col("tenant_id") != "")
    invoices = data.read("invoices", starting_in)
    return stored_invoices.find_invoices(invoices, tenant_ids, starting_in, status)


def export_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each finalized invoice as a tenant-facing JSON document, and read it back."""
    work_dir = new_scratch_path(spark, "documents")
    invoices_path = DataFolder(spark, data_dir).path("invoices")
    jobs.export_documents(spark, invoices_path, work_dir, f"{work_dir}/misshapen")
    return jobs.documents_table(spark, work_dir).read()


def export_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines of finalized invoices to a ledger by month, and read it back."""
    work_dir = new_scratch_path(spark, "ledger")
    invoices_path = DataFolder(spark, data_dir).path("invoices")
    jobs.export_ledger(
        spark, invoices_path, f"{work_dir}/ledger", f"{work_dir}/misshapen"
    )
    return FolderTable(spark, f"{work_dir}/ledger", layouts.LEDGER).read()


def audit_stored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoices with malformed lines or invalid totals, periods, statuses or tenants."""
    data = DataFolder(spark, data_dir)
    return invoice_audit.validate_invoices(
        data.invoices_to_parse(), data.read("tenants")
    )


def overlapping_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of finalized invoices that bill the same tenant for overlapping periods."""
    return invoice_audit.find_overlapping_invoices(
        DataFolder(spark, data_dir).read("invoices")
    )
