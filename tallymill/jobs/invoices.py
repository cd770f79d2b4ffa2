"""Jobs that write invoices, close billing periods and export the results for accounting."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallymill.functions.times import Period, first_of_month, instant, month_start
from tallymill.operators import ordered
from tallymill.operators.invoicing import (
    build_invoices,
    build_invoice_lines,
    build_monthly_invoices,
)
from tallymill.operators.pricing import filter_pricing_failures, price_daily_usage
from tallymill.operators.stored_invoices import (
    FINALIZED,
    as_documents,
    to_invoice_rows,
    finalized,
    ledger_lines,
    resolve_drafts,
    with_parsed_lines,
)
from tallymill.operators.windows import filter_daily_windows, is_window_within
from tallymill.schemas import PLAN_KEY
from tallymill.scratch import materialize
from tallymill.session import meanwhile
from tallymill.sources import layouts
from tallymill.sources.files import repartition_small_scan
from tallymill.sources.folder_table import FolderTable
from tallymill.sources.tables import BillingTables, Location, open_table


def documents_table(spark: SparkSession, output: str) -> FolderTable:
    """Return the table of invoice documents under `output`, stored as JSON Lines."""
    return FolderTable(spark, f"{output}/documents", layouts.INVOICE_DOCUMENTS)


def failures_table(spark: SparkSession, output: str) -> FolderTable:
    """Return the table under `output` of usage that failed pricing and was not invoiced."""
    return FolderTable(spark, f"{output}/pricing_failures", layouts.PRICING_FAILURES)


def _price_usage_snapshot(
    aggregates: DataFrame, tenants: DataFrame, plans: DataFrame, effective_only: bool
) -> DataFrame:
    """Price and materialize usage so invoice lines and failures together cover one snapshot."""
    priced = price_daily_usage(aggregates, tenants, plans, effective_only)
    required_columns = [*PLAN_KEY, "window_start", "quantity", "total_cents", "reason"]
    return materialize(priced.select(*required_columns))


def _ids(tenants: DataFrame) -> DataFrame:
    return tenants.select(col("id").alias("tenant_id"))


def write_invoices(
    spark: SparkSession,
    tables: BillingTables,
    output: str,
    *,
    as_of: datetime | None = None,
    tenant_ids: Sequence[str] | None = None,
    effective_only: bool = False,
) -> None:
    """Write each tenant's month-to-date invoice, covering the days completed by `as_of`.

    Overwrites earlier invoices for the same month and tenants. If `tenant_ids` is given, exactly
    those tenants are invoiced, even if unknown. `effective_only` bills each day under the plan
    version in effect instead of under every version.
    """
    as_of = as_of or datetime.now(UTC)
    inputs = tables.read(spark, Period.month_to_date(as_of))
    write_invoices_from_tables(
        *inputs, output, as_of, tenant_ids=tenant_ids, effective_only=effective_only
    )


def write_invoices_from_tables(
    aggregates: DataFrame,
    tenants: DataFrame,
    plans: DataFrame,
    output: str,
    as_of: datetime,
    *,
    tenant_ids: Sequence[str] | None = None,
    effective_only: bool = False,
) -> None:
    """Write month-to-date invoices from already loaded DataFrames. See `write_invoices`."""
    spark = aggregates.sparkSession
    period = Period.month_to_date(as_of)
    tenant_filter = lit(True)
    billed_tenants = _ids(tenants)
    if tenant_ids is not None:
        tenant_filter = col("tenant_id").isin(list(tenant_ids))
        requested_ids = lit(sorted(set(tenant_ids))).cast("array<string>")
        billed_tenants = spark.range(1).select(
            explode(requested_ids).alias("tenant_id")
        )

    usage = aggregates.where(is_window_within(period) & tenant_filter)
    priced = _price_usage_snapshot(usage, tenants, plans, effective_only)
    invoices = build_invoices(
        build_invoice_lines(priced), billed_tenants, period, period.end
    )
    month = Period(period.start, first_of_month(period.start, 1))
    _replace_output(output, invoices, priced, month, tenant_filter)


def write_monthly_invoices(
    spark: SparkSession,
    tables: BillingTables,
    output: str,
    *,
    months: Period | None = None,
    now: datetime | None = None,
    effective_only: bool = False,
) -> None:
    """Write an invoice for every tenant and month with priced usage, including incomplete days.

    If `months` is given, invoices for months that do not overlap it are left unchanged.
    """
    months = months and months.whole_months()
    aggregates, tenants, plans = tables.read(spark, months)
    priced = _price_usage_snapshot(
        filter_daily_windows(aggregates, months), tenants, plans, effective_only
    )
    invoices = build_monthly_invoices(
        build_invoice_lines(priced), now or datetime.now(UTC)
    )
    _replace_output(output, invoices, priced, months, chosen=lit(True))


def _replace_output(
    output: str,
    invoices: DataFrame,
    priced: DataFrame,
    months: Period | None,
    chosen: Column,
) -> None:
    """Overwrite documents and pricing failures matching `chosen`, limited to `months` if given."""

    def is_outdated(time_column: str) -> Column:
        return months.contains(time_column) & chosen if months else chosen

    spark = invoices.sparkSession
    failures = failures_table(spark, output)
    with meanwhile(
        spark,
        failures.replace,
        filter_pricing_failures(priced),
        is_outdated("window_start"),
        months,
    ):
        documents_table(spark, output).replace(
            invoices, is_outdated("period_start"), months
        )


def close_period(
    spark: SparkSession,
    tables: BillingTables,
    invoices: Location,
    pricing_failures: str,
    period: Period,
    *,
    run_id: str | None = None,
    now: datetime | None = None,
    effective_only: bool = False,
) -> str:
    """Bill a full period and store a draft for each tenant without a finalized invoice.

    Drafts are tagged with `run_id`, which is returned and defaults to `str(period)`. A rerun with
    the same id only adds missing drafts; a new id creates a new set of drafts for the period.
    """
    run_id = run_id or str(period)
    table = open_table(spark, invoices, layouts.INVOICES)
    table.create()
    already_invoiced = table.read(period).where(
        (col("period_start") == instant(period.start))
        & ((col("status") == FINALIZED) | (col("run_id") == run_id))
    )
    aggregates, tenants, plans = tables.read(spark, period)
    priced = _price_usage_snapshot(
        aggregates.where(is_window_within(period)), tenants, plans, effective_only
    )
    failures = FolderTable(spark, pricing_failures, layouts.PRICING_FAILURES)
    in_period = period.contains("window_start")

    pending_tenants = _ids(tenants).join(
        already_invoiced.select("tenant_id").distinct(), "tenant_id", "left_anti"
    )
    drafts = to_invoice_rows(
        build_invoices(
            build_invoice_lines(priced),
            pending_tenants,
            period,
            now or datetime.now(UTC),
        )
    )
    with meanwhile(
        spark, failures.replace, filter_pricing_failures(priced), in_period, period
    ):
        drafts_with_ids, _ = ordered.assign_unused_ids(
            drafts, table.read(), ["tenant_id"]
        )
    table.append(drafts_with_ids.withColumn("run_id", lit(run_id)))
    return run_id


def finalize_period(
    spark: SparkSession,
    invoices: Location,
    period_start: datetime,
    *,
    run_id: str | None = None,
) -> None:
    """Finalize each tenant's latest draft that starts at `period_start`, and void the others.

    Ties on creation time are broken in favor of the draft tagged with `run_id`.
    """
    table = open_table(spark, invoices, layouts.INVOICES)
    table.create()
    month_invoices = table.read(Period(period_start, first_of_month(period_start, 1)))
    period_invoices = month_invoices.where(col("period_start") == instant(period_start))
    table.upsert(materialize(resolve_drafts(period_invoices, run_id)))


def export_ledger(
    spark: SparkSession,
    invoices: str,
    ledger: str,
    quarantine: str,
    months: Period | None = None,
) -> None:
    """Export the line items of finalized invoices, partitioned by month.

    Overwrites each month that overlaps `months`, or by default every month with an invoice. If
    any line item is malformed, the entire invoice is written to `quarantine`.
    """
    _export_invoices(
        invoices,
        FolderTable(spark, ledger, layouts.LEDGER),
        ledger_lines,
        quarantine,
        months,
    )


def export_documents(
    spark: SparkSession,
    invoices: str,
    output: str,
    quarantine: str,
    months: Period | None = None,
) -> None:
    """Export finalized invoices as nested JSON documents, partitioned by month.

    Overwrites months and quarantines malformed invoices in the same way as `export_ledger`.
    """
    _export_invoices(
        invoices, documents_table(spark, output), as_documents, quarantine, months
    )


def _export_invoices(
    invoices: str,
    target: FolderTable,
    transform: Callable[[DataFrame], DataFrame],
    quarantine: str,
    months: Period | None,
) -> None:
    source = FolderTable(target.spark, invoices, layouts.INVOICES)
    if months is None:
        stored_invoices = source.read()
        month_rows = (
            stored_invoices.select(unix_micros(month_start("period_start")))
            .distinct()
            .collect()
        )
        month_starts = [timestamp_micros(lit(start)) for (start,) in month_rows]
    else:
        months = months.whole_months()
        stored_invoices = source.read(months).where(months.contains("period_start"))
        month_starts = [instant(start) for start in months.month_starts()]

    parsed = materialize(
        with_parsed_lines(repartition_small_scan(finalized(stored_invoices), invoices))
    )
    target.replace(
        transform(parsed), month_start(target.layout.time).isin(month_starts), months
    )
    FolderTable(target.spark, quarantine, layouts.MALFORMED_INVOICES).replace(
        parsed.where(isnull("lines")),
        month_start("period_start").isin(month_starts),
        months,
    )
