"""Test prices and breakdowns against hand-computed values or exact Python integer arithmetic."""

import json
import random
from decimal import Decimal

from tallymill.analytics.itemization import allocate_to_resources
from tallymill.functions.times import DAY, Period, utc
from tallymill.operators import pricing
from tallymill.operators.invoicing import build_invoice_lines
from tallymill.schemas import PRICING_PLANS, TENANTS, USAGE_EVENTS, WINDOW_TOTALS
from tests.support import make_dataframe, collect_sorted_rows

MONDAY = utc(2024, 1, 1)


def per_request(price_cents):
    return {"type": "per_request", "unit_price_cents": price_cents}


def seat_based(price_cents):
    return {"type": "seat_based", "seat_price_cents": price_cents}


def tiered(*tiers):
    return {
        "type": "tiered",
        "tiers": [
            {"up_to": width, "unit_price_cents": cents} for width, cents in tiers
        ],
    }


def price(spark, cases):
    """Price each (config, quantity) case as one day of usage for a three-seat tenant.

    Each case uses its zero-padded index as the event type, so results sort in case order.
    """
    keyed_cases = [
        (f"{n:02}", config, float(quantity))
        for n, (config, quantity, *_) in enumerate(cases)
    ]
    plan_rows = [
        ("t", event_type, json.dumps(config), MONDAY)
        for event_type, config, _ in keyed_cases
    ]
    daily_rows = [
        ("t", event_type, "1 day", MONDAY, MONDAY + DAY, quantity, 1)
        for event_type, _, quantity in keyed_cases
    ]
    tenants_df = make_dataframe(spark, TENANTS, [("t", "name", 3, MONDAY)])
    usage_df = make_dataframe(spark, WINDOW_TOTALS, daily_rows)
    return pricing.price_daily_usage(
        usage_df, tenants_df, make_dataframe(spark, PRICING_PLANS, plan_rows)
    )


def test_totals_and_unit_prices(spark):
    three_tiers = tiered((100, 10), (1000, 5), (None, 1))
    cases = [
        (per_request(3), 10.9, 30, 3),
        (per_request(3), 0.9, 0, 0),
        (per_request(3), -2.9, -6, -6),
        (per_request(None), 10, 0, 0),
        (per_request(1), -(2**63), -(2**63), -(2**63)),
        (three_tiers, 100, 1000, 10),
        (three_tiers, 100.9, 1000, 10),
        (three_tiers, 1100, 6000, 5),
        (three_tiers, 1500, 6400, 4),
        (three_tiers, -5, 0, 0),
        (tiered((100, 10)), 250, 1000, 4),
        (tiered((1.5, 10), (1.5, 5), (None, 1)), 4, 16, 4),
        (tiered((None, 2), (10, 9)), 20, 40, 2),
        (tiered((0, 9), (None, 2)), 20, 40, 2),
        (tiered((-5, 10), (None, 1)), 10, -35, -3),
        ({"type": "tiered"}, 10, 0, 0),
        (seat_based(500), 7, 1500, 214),
        (seat_based(500), 0, 1500, 1500),
    ]
    columns = ["description", "total_cents", "unit_price_cents"]
    lines = collect_sorted_rows(build_invoice_lines(price(spark, cases)), *columns)
    assert [line[1:] for line in lines] == [case[2:] for case in cases]


def test_pricing_failures_report_expected_reason(spark):
    cases = [
        ({"type": "flat"}, 1, "unknown_type"),
        ({"Type": "per_request"}, 1, "unknown_type"),
        (None, 1, "unknown_type"),
        ("per_request", 1, "bad_config"),
        (per_request(1.0), 1, "bad_config"),
        (per_request("3"), 1, "bad_config"),
        (per_request(2**63), 1, "bad_config"),
        ({**per_request(1), "tiers": "none"}, 1, "bad_config"),
        (tiered(("5", 1)), 1, "bad_config"),
        (per_request(0), 2**63, "overflow"),
        (per_request(2**62), 2, "overflow"),
        (seat_based(1), "nan", "overflow"),
        (seat_based(2**62), 1, "overflow"),
        (tiered((1, 2**62), (1, 2**62), (None, -1)), 3, "overflow"),
    ]
    failures = collect_sorted_rows(
        pricing.filter_pricing_failures(price(spark, cases)), "event_type", "reason"
    )
    assert [reason for _, reason in failures] == [case[2] for case in cases]


def test_usage_beyond_last_tier_is_listed_as_free(spark):
    breakdown_df = pricing.split_charges_by_tier(
        price(spark, [(tiered((1.5, 10), (0, 7), (2, 5)), 4)])
    )
    assert collect_sorted_rows(
        breakdown_df, "tier_no", "tier_quantity", "price_cents", "tier_cents"
    ) == [
        (0, 0.5, 0, 0),
        (1, 1.5, 10, 10),
        (2, 0.0, 7, 0),
        (3, 2.0, 5, 10),
    ]


def allocate_by_largest_remainder(charge, weights):
    scaled_weights = [int(Decimal(repr(weight)) * 10**9) for weight in weights]
    shares = [
        divmod(abs(charge) * weight, sum(scaled_weights)) for weight in scaled_weights
    ]
    remaining_cents = abs(charge) - sum(base_cents for base_cents, _ in shares)
    round_up_indices = sorted(range(len(shares)), key=lambda i: -shares[i][1])[
        :remaining_cents
    ]
    sign = -1 if charge < 0 else 1
    return [
        sign * (base_cents + (i in round_up_indices))
        for i, (base_cents, _) in enumerate(shares)
    ]


def test_allocation_is_exact_beyond_38_digits(strained_spark):
    rng = random.Random(0)
    charges = [0, 1, -100, 10**15 - 1, 10**15, 2**63 - 1, -(2**63), rng.getrandbits(62)]
    priced_rows, event_rows, expected = [], [], []
    for tenant, charge in zip("abcdefgh", charges, strict=True):
        for event_type, quantities in [
            ("huge", [9.25e18, 3e18, 1e-9, 7.0]),
            ("small", [0.1, 0.1, 1e-9, 3.0]),
        ]:
            weights = [rng.choice(quantities) for _ in range(9)]
            priced_rows.append((tenant, event_type, MONDAY, charge))
            for resource, weight in enumerate(weights):
                event_rows.append(
                    (0, tenant, "e", event_type, weight, str(resource), MONDAY, MONDAY)
                )
            expected += allocate_by_largest_remainder(charge, weights)
    schema = "tenant_id string, event_type string, window_start timestamp, total_cents bigint"
    allocated_df = allocate_to_resources(
        make_dataframe(strained_spark, schema, priced_rows),
        make_dataframe(strained_spark, USAGE_EVENTS, event_rows),
        Period.month(2024, 1),
    )
    assert [row[-1] for row in collect_sorted_rows(allocated_df)] == expected
