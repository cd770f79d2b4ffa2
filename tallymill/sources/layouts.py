"""The schema, key and partitioning of every table that the jobs write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from tallymill import schemas
from tallymill.functions.json_values import TIMESTAMP_OPTIONS
from tallymill.sources.time_slices import SLICE_COL


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    Data is partitioned by the `split_by` columns, then by a slice of the `time` column; these must
    never change for a given key. `first_slice` is the initial granularity. A rewrite splits a month
    into days, or a day into hours, when it exceeds its limit in `max_slice_bytes`.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    split_by: Sequence[str] = ()
    time: str | None = None
    first_slice: str = "month"
    max_slice_bytes: Mapping[str, int] = field(default_factory=dict)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition_columns(self) -> list[str]:
        return [*self.split_by, SLICE_COL] if self.time else list(self.split_by)


# For frequently upserted tables. Split months early but days late, as hours add many partitions.
FREQUENT_UPDATE_SLICE_BYTES = {"month": 2**20, "day": 256 * 2**20}

AGGREGATES = TableLayout(
    "usage_aggregates",
    schemas.USAGE_AGGREGATES,
    schemas.WINDOW_KEY,
    split_by=["window_duration"],
    time="window_start",
    max_slice_bytes=FREQUENT_UPDATE_SLICE_BYTES,
)

AUDIT_LOG = TableLayout(
    "usage_events",
    schemas.USAGE_EVENTS,
    schemas.EVENT_KEY,
    time="occurred_at",
    first_slice="day",
)

TENANTS = TableLayout("tenants", schemas.TENANTS, ["id"])

PLANS = TableLayout("pricing_plans", schemas.PRICING_PLANS, schemas.PLAN_KEY)

# The import job's view of the same two tables, with the sequence number of each source record.
IMPORTED_TENANTS = replace(TENANTS, schema=f"{TENANTS.schema}, import_seq bigint")
IMPORTED_PLANS = replace(PLANS, schema=f"{PLANS.schema}, import_seq bigint")

INVOICES = TableLayout(
    "invoices",
    f"{schemas.INVOICES}, run_id string",
    ["tenant_id", "id"],
    time="period_start",
)

# The billing system's five core tables.
STORED_LAYOUTS = {
    layout.name: layout for layout in (TENANTS, PLANS, AUDIT_LOG, AGGREGATES, INVOICES)
}

INVOICE_DOCUMENTS = TableLayout(
    "invoice_documents",
    schemas.INVOICE_DOCUMENTS,
    ["tenant_id", "period_start"],
    time="period_start",
    format="json",
    options={**TIMESTAMP_OPTIONS, "ignoreNullFields": "false", "mode": "FAILFAST"},
)

PRICING_FAILURES = TableLayout(
    "pricing_failures",
    "tenant_id string, event_type string, window_start timestamp, effective_at timestamp, "
    "quantity double, reason string",
    [*schemas.PLAN_KEY, "window_start"],
    time="window_start",
)

LEDGER = TableLayout(
    "ledger",
    "invoice_id bigint, line_no int, tenant_id string, month_start timestamp, "
    "description string, quantity double, unit_price_cents bigint, total_cents bigint",
    ["invoice_id", "line_no"],
    time="month_start",
)

MALFORMED_INVOICES = TableLayout(
    "misshapen_invoices", schemas.INVOICES, ["id"], time="period_start"
)

VALID_EVENTS = TableLayout(
    "valid_events",
    "seq bigint, ingested_at timestamp, tenant_id string, event_id string, event_type string, "
    "quantity double, resource_id string, occurred_at timestamp, metadata map<string,string>",
    ["seq"],
    time="ingested_at",
    first_slice="day",
)

INVALID_SUBMISSIONS = TableLayout(
    "invalid_submissions",
    f"{schemas.SUBMISSIONS}, tenant_id string, reasons array<string>",
    ["seq"],
)


def _build_quarantine_layout(name: str, schema: str, key: str = "seq") -> TableLayout:
    """Build a layout for unmodified input rows plus their rejection reason."""
    return TableLayout(name, f"{schema}, reason string", [key])


REJECTED_SUBMISSIONS = _build_quarantine_layout(
    "rejected_submissions", schemas.SUBMISSIONS
)
REJECTED_RECORDS = _build_quarantine_layout("rejected_records", schemas.EVENT_LOG)
REJECTED_EVENTS = _build_quarantine_layout(
    "rejected_events", schemas.USAGE_EVENTS, key="id"
)
REJECTED_UPDATES = _build_quarantine_layout("rejected_updates", schemas.WINDOW_UPDATES)
REJECTED_TOTALS = replace(AGGREGATES, schema=f"{AGGREGATES.schema}, reason string")
REJECTED_TENANTS = _build_quarantine_layout("rejected_tenants", schemas.TENANT_IMPORTS)
REJECTED_PLANS = _build_quarantine_layout("rejected_plans", schemas.PLAN_IMPORTS)
