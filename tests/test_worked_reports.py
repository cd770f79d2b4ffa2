"""Test reports on small inputs against hand-computed results."""

import json

import pytest

from tallymill.functions.times import DAY, HOUR, MINUTE, Period, utc
from tallymill.plans.registry import discover_queries
from tests.support import collect_sorted_rows, write_tables

LONG_AGO = utc(2023, 1)
ACCOUNTS = {
    "tenants": [("t", "name", 1, LONG_AGO)],
    "pricing_plans": [
        ("t", "api", '{"type": "per_request", "unit_price_cents": 2}', LONG_AGO)
    ],
}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *args, **tables):
        return collect_sorted_rows(
            discover_queries()[name](spark, write_tables(tmp_path, **tables), *args)
        )

    return run_report


def day(start, quantity):
    return ("t", "api", "1 day", start, start + DAY, quantity, 1, start)


def invoice(tenant, start, cents, end=None, status="finalized"):
    return (
        hash((tenant, start, status)),
        tenant,
        start,
        end or start,
        cents,
        "[]",
        status,
        start,
    )


def test_defaulted_fields_are_reported_only_for_accepted_submissions(report):
    now = utc(2024, 1)
    event = {"event_id": "a", "tenant_id": "t", "type": "api"}
    timestamp_field = {"timestamp": LONG_AGO.isoformat()}
    bodies = [
        event,
        event,
        {**event, "event_id": ""},
        {**event, "event_id": "b", "quantity": 2, **timestamp_field},
        {**event, "event_id": "b"},
        {**event, "event_id": "c", **timestamp_field},
    ]
    submissions = [(seq, now, json.dumps(body)) for seq, body in enumerate(bodies)]
    assert report("default_event_fields", submissions=submissions) == [
        (0, "t", "a", 0.0, now, True, True),
        (5, "t", "c", 0.0, LONG_AGO, True, False),
    ]


def test_table_freshness_ignores_future_plan_versions(report):
    plans = [*ACCOUNTS["pricing_plans"], ("t", "api", "{}", utc(2024, 8))]
    assert report(
        "read_billing_tables", utc(2024, 1), **{**ACCOUNTS, "pricing_plans": plans}
    ) == [
        ("pricing_plans", 2, 1, LONG_AGO, 1),
        ("tenants", 1, 1, LONG_AGO, 0),
        ("usage_aggregates", 0, 0, None, 0),
    ]


def test_revenue_movements(report):
    revenue_by_tenant = {
        "new": {12: 1},
        "returning": {9: 500, 11: -7, 12: 2},
        "growing": {11: 10, 12: 14},
        "shrinking": {11: 100, 12: 92},
        "lost": {11: 16},
    }
    invoices = [
        invoice(tenant, utc(2023, month), cents)
        for tenant, cents_by_month in revenue_by_tenant.items()
        for month, cents in cents_by_month.items()
    ]
    invoices.append(invoice("lost", utc(2023, 12), 99, status="draft"))
    assert report("revenue_movements", Period.month(2023, 12), invoices=invoices) == [
        (utc(2023, 12), 126, 1, 2, 4, 8, 16, 109)
    ]


def test_finds_largest_free_allowance_within_ten_percent_of_revenue(report):
    daily_rows = [
        day(utc(2023, 12, n + 1), q) for n, q in enumerate([3.9, 97.0, 100.0, 0.5])
    ]
    # An allowance of 8 makes 3 + 8 + 8 of the 200 units free; 3 + 9 + 9 would exceed the cap of 20.
    assert report("free_allowance_search", usage_aggregates=daily_rows, **ACCOUNTS) == [
        ("api", 400, 8, 38, 1)
    ]


def test_late_events_are_attributed_to_responsible_clock_jump(report):
    noon = utc(2024, 1, 1, 12)
    event_times = [
        ("a", noon),
        ("a", noon + 10 * MINUTE),
        ("b", noon),
        ("a", noon + 2 * HOUR),
    ]
    event_times += [("b", noon), ("c", noon - DAY)]
    events = [
        (n, tenant, str(n), "api", 1.0, None, occurred_at, noon)
        for n, (tenant, occurred_at) in enumerate(event_times)
    ]
    assert report("clock_jump_events", usage_events=events) == [
        (1, "a", noon + 10 * MINUTE, noon, 1, 0, 0, 1),
        (3, "a", noon + 2 * HOUR, noon, 2, 2, 1, 2),
    ]


def test_peak_usage_counts_idle_hours_as_zero(report):
    start = utc(2024, 1, 8)
    quantities_by_event_type = {"busy": [*range(1, 18), 50, 50], "credit": [-4, -2]}
    hourly_rows = [
        (
            "t",
            event_type,
            "1 hour",
            start + n * HOUR,
            start + (n + 1) * HOUR,
            float(quantity),
            1,
            start,
        )
        for event_type, quantities in quantities_by_event_type.items()
        for n, quantity in enumerate(quantities)
    ]
    # The 95th percentile is the 320th of 336 values, the third above the 317 idle hours.
    assert report("peak_usage", usage_aggregates=hourly_rows) == [
        ("t", "busy", 19, 3.0, 50.0, start + 17 * HOUR),
        ("t", "credit", 2, 0.0, 0.0, start + 2 * HOUR),
    ]


def test_day_is_invoiced_only_if_fully_covered_by_one_non_void_invoice(report):
    daily_rows = [day(utc(2023, 12, n), 10.0) for n in (1, 10, 11, 31)] + [
        day(utc(2024, 1), 10.0)
    ]
    invoices = [
        invoice("t", utc(2023, 12), 0, end=utc(2023, 12, 10, 12), status="draft"),
        invoice("t", utc(2023, 12, 10, 12), 0, end=utc(2023, 12, 31)),
        invoice("t", utc(2023, 12), 0, end=utc(2024, 1), status="void"),
    ]
    assert report(
        "uninvoiced_days", usage_aggregates=daily_rows, invoices=invoices, **ACCOUNTS
    ) == [
        ("t", utc(2023, 12, 10), 1, 20, False),
        ("t", utc(2023, 12, 31), 1, 20, True),
    ]


def test_invoice_requests_are_answered_as_of_request_time(report):
    dec_1 = utc(2023, 12)
    dec_2 = utc(2023, 12, 2)
    jan_1 = utc(2024, 1)
    daily_rows = [day(dec_1 - DAY, 100.0), day(dec_1, 1.0), day(dec_2, 2.0)]
    daily_rows.append(day(jan_1 - DAY, 4.0))
    calls = [("t", dec_2 - MINUTE), ("t", dec_2), ("t", jan_1 - MINUTE), ("t", jan_1)]
    requests = [
        (n, *call) for n, call in enumerate([*calls, ("other", dec_2), ("", dec_2)])
    ]
    tables = {
        "invoice_requests": [*requests, requests[1]],
        "usage_aggregates": daily_rows,
        **ACCOUNTS,
    }
    assert report("answer_invoice_requests", **tables) == [
        (0, "t", 200, dec_1, dec_2 - MINUTE, 0, 0),
        (1, "t", 200, dec_1, dec_2, 1, 2),
        (2, "t", 200, dec_1, jan_1 - MINUTE, 2, 6),
        (3, "t", 200, jan_1, jan_1, 0, 0),
        (4, "other", 200, dec_1, dec_2, 0, 0),
        (5, "", 400, None, None, None, None),
    ]


def test_usage_forecast_includes_old_history_with_exponential_decay(report):
    cutoff = utc(2024, 1, 8)
    daily_rows = [
        day(cutoff - days_ago * DAY, 20.0 if days_ago > 63 else 10.0)
        for days_ago in range(1, 701)
    ]
    # With a 21-day half-life, history older than 63 days carries an eighth of the total weight.
    predicted = [
        row[-1]
        for row in report("forecast_daily_usage", cutoff, usage_aggregates=daily_rows)
    ]
    assert predicted == pytest.approx([11.25] * 14)
