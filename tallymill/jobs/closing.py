"""End-to-end job for the month-end close."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallymill.functions.times import Period
from tallymill.jobs.aggregates import backfill
from tallymill.jobs.imports import import_accounts
from tallymill.jobs.ingest import append_to_audit_log
from tallymill.jobs.invoices import close_period, finalize_period
from tallymill.session import compact_timestamps, run_concurrently
from tallymill.sources import layouts
from tallymill.sources.event_log import LogLocation
from tallymill.sources.tables import (
    BillingTables,
    Location,
    is_database,
    get_table_location,
)


@dataclass(frozen=True)
class Books:
    """Locations of the five tables written by a close. Each may be a folder or a database."""

    tenants: Location
    plans: Location
    audit_log: Location
    aggregates: Location
    invoices: Location

    @classmethod
    def at(cls, location: Location) -> "Books":
        """Resolve the tables by their default names in a single data folder or database."""
        return cls(
            *[get_table_location(location, name) for name in layouts.STORED_LAYOUTS]
        )


def close_books(
    spark: SparkSession,
    months: Period,
    tenant_imports: str,
    plan_imports: str,
    log: LogLocation,
    books: Books,
    set_aside: str,
    *,
    now: datetime | None = None,
    effective_only: bool = False,
) -> None:
    """Import accounts, update the audit log, backfill aggregates and finalize invoices.

    Late events and imported plan versions are billed, and events are deduplicated by tenant and
    event id. Finalized invoices are immutable. Rejected rows are quarantined under `set_aside`.
    Every stage is idempotent, so an interrupted close can be completed by rerunning it.
    """
    months, now = months.whole_months(), now or datetime.now(UTC)

    def update_accounts() -> None:
        quarantine_path = f"{set_aside}/imports"
        import_accounts(
            spark,
            tenant_imports,
            plan_imports,
            books.tenants,
            books.plans,
            quarantine_path,
        )

    def update_usage() -> None:
        append_to_audit_log(spark, log, books.audit_log, f"{set_aside}/records")
        quarantine_path = f"{set_aside}/events"
        backfill(
            spark,
            books.audit_log,
            books.aggregates,
            months,
            quarantine=quarantine_path,
            now=now,
        )

    def close_month(month: Period) -> None:
        tables = BillingTables(books.aggregates, books.tenants, books.plans)
        failures_path = f"{set_aside}/pricing_failures"
        run_id = close_period(
            spark,
            tables,
            books.invoices,
            failures_path,
            month,
            now=now,
            effective_only=effective_only,
        )
        finalize_period(spark, books.invoices, month.start, run_id=run_id)

    # Account and usage updates touch different tables, but may compete for database connections.
    run_sequentially = is_database(books.tenants) or is_database(books.plans)
    with compact_timestamps(spark):
        run_concurrently(
            spark, [update_accounts, update_usage], at_once=1 if run_sequentially else 2
        )
        for start in months.month_starts():
            close_month(Period.month(start.year, start.month))
