"""Explicit schemas and keys. No reader in this package infers a schema."""

SUBMISSIONS = "seq bigint, ingested_at timestamp, body string"

EVENT_LOG = (
    "seq bigint, log_partition bigint, log_offset bigint, logged_at timestamp, "
    "committed boolean, record_key string, record_value string"
)

LOG_POSITIONS = "log_partition bigint, next_offset bigint"

USAGE_EVENTS = (
    "id bigint, tenant_id string, event_id string, event_type string, quantity double, "
    "resource_id string, occurred_at timestamp, ingested_at timestamp"
)

WINDOW_TOTALS = (
    "tenant_id string, event_type string, window_duration string, window_start timestamp, "
    "window_end timestamp, total_quantity double, event_count bigint"
)

USAGE_AGGREGATES = f"{WINDOW_TOTALS}, updated_at timestamp"

WINDOW_UPDATES = f"seq bigint, {WINDOW_TOTALS}, emitted_at timestamp"

TENANTS = "id string, name string, seats int, created_at timestamp"

PRICING_PLANS = (
    "tenant_id string, event_type string, config string, effective_at timestamp"
)

TENANT_IMPORTS = f"seq bigint, {TENANTS}, received_at timestamp"

PLAN_IMPORTS = f"seq bigint, {PRICING_PLANS}, received_at timestamp"

INVOICES = (
    "id bigint, tenant_id string, period_start timestamp, period_end timestamp, "
    "total_cents bigint, line_items string, status string, created_at timestamp"
)

INVOICE_REQUESTS = "request_id bigint, tenant_id string, requested_at timestamp"

INVOICE_DOCUMENTS = (
    "tenant_id string, period_start timestamp, period_end timestamp, "
    "line_items array<struct<description:string,quantity:double,"
    "unit_price_cents:bigint,total_cents:bigint>>, "
    "total_cents bigint, generated_at timestamp"
)

TABLES = {
    "submissions": SUBMISSIONS,
    "event_log": EVENT_LOG,
    "log_positions": LOG_POSITIONS,
    "usage_events": USAGE_EVENTS,
    "usage_aggregates": USAGE_AGGREGATES,
    "window_updates": WINDOW_UPDATES,
    "tenants": TENANTS,
    "pricing_plans": PRICING_PLANS,
    "tenant_imports": TENANT_IMPORTS,
    "plan_imports": PLAN_IMPORTS,
    "invoices": INVOICES,
    "invoice_requests": INVOICE_REQUESTS,
}

# Composite keys use separate columns: if concatenated, ("a:b", "c") and ("a", "b:c") would collide.
EVENT_KEY = ["tenant_id", "event_id"]
SERIES_KEY = ["tenant_id", "event_type"]
PLAN_KEY = [*SERIES_KEY, "effective_at"]
WINDOW_KEY = [*SERIES_KEY, "window_duration", "window_start"]

# Sort keys for each table's arrival order. `seq` and `id` are only tiebreakers.
SUBMISSION_ARRIVAL_ORDER = ("ingested_at", "seq")
LOG_ARRIVAL_ORDER = ("logged_at", "seq")
AUDIT_ARRIVAL_ORDER = ("ingested_at", "id")
