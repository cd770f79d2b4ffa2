"""Column expressions for per-request, tiered and seat-based pricing.

Quantities are truncated toward zero before multiplication. A price is null if any step of its
calculation overflows 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    least,
    lit,
    size,
    try_add,
    try_multiply,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column, make_struct

PER_REQUEST = "per_request"
TIERED = "tiered"
SEAT_BASED = "seat_based"
PLAN_TYPES = [PER_REQUEST, TIERED, SEAT_BASED]


def whole_units(quantity: ColumnOrName) -> Column:
    """Truncate a quantity toward zero; null if the result does not fit in a 64-bit integer."""
    quantity = as_column(quantity)
    return when(quantity < float(2**63), quantity.try_cast("bigint"))


def per_request_cents(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply whole units by the unit price. Negative usage produces a credit."""
    unit_price = as_column(unit_price)
    return when(unit_price == 0, 0).otherwise(
        try_multiply(whole_units(quantity), unit_price)
    )


def seat_cents(seats: ColumnOrName, seat_price: ColumnOrName) -> Column:
    """Multiply the seat count by the seat price, regardless of usage."""
    return try_multiply(as_column(seats).cast("bigint"), seat_price)


def _quantity_in_tier(remaining: Column, tier: Column) -> Column:
    """Return the quantity allocated to a tier.

    `up_to` is the tier's width, not a cumulative upper bound, and null means unlimited.
    """
    return least(remaining, tier["up_to"])


def tiered_cents(quantity: ColumnOrName, tiers: ColumnOrName) -> Column:
    """Price a quantity using graduated tiers in array order. Usage beyond the last tier is free."""

    def apply_tier(state: Column, tier: Column) -> Column:
        tier_quantity = _quantity_in_tier(state["remaining"], tier)
        next_state = make_struct(
            remaining=state["remaining"] - tier_quantity,
            cents=try_add(
                state["cents"], per_request_cents(tier_quantity, tier["price_cents"])
            ),
        )
        return when(state["remaining"] > 0, next_state).otherwise(state)

    initial_state = make_struct(remaining=quantity, cents=lit(0).cast("bigint"))
    return aggregate(tiers, initial_state, apply_tier, lambda state: state["cents"])


def split_quantity_by_tier(quantity: ColumnOrName, tiers: ColumnOrName) -> Column:
    """Return (tier_no, tier_quantity, price_cents) for each tier that `tiered_cents` uses.

    Any free usage beyond the last tier is appended as tier 0.
    """

    def append_allocation(
        state: Column, tier_no: Column, tier_quantity: Column, price: Column
    ) -> Column:
        allocation = make_struct(
            tier_no=tier_no,
            tier_quantity=tier_quantity,
            price_cents=price.cast("bigint"),
        )
        allocations = array_append(state["shares"], allocation)
        next_state = make_struct(
            remaining=state["remaining"] - tier_quantity, shares=allocations
        )
        return when(state["remaining"] > 0, next_state).otherwise(state)

    def apply_tier(state: Column, tier: Column) -> Column:
        tier_no = size(state["shares"]) + 1
        return append_allocation(
            state,
            tier_no,
            _quantity_in_tier(state["remaining"], tier),
            tier["price_cents"],
        )

    empty_allocations = array().cast(
        "array<struct<tier_no:int,tier_quantity:double,price_cents:bigint>>"
    )
    return aggregate(
        tiers,
        make_struct(remaining=quantity, shares=empty_allocations),
        apply_tier,
        lambda state: append_allocation(state, lit(0), state["remaining"], lit(0))[
            "shares"
        ],
    )


def plan_cents(quantity: ColumnOrName) -> Column:
    """Price a quantity using the row's `plan_type`, `price_cents`, `tiers` and `seats`.

    Return null if the plan is invalid or the price overflows.
    """
    plan_type = col("plan_type")
    return (
        when(whole_units(quantity).isNull(), None)
        .when(plan_type == PER_REQUEST, per_request_cents(quantity, "price_cents"))
        .when(plan_type == SEAT_BASED, seat_cents("seats", "price_cents"))
        .when(plan_type == TIERED, tiered_cents(quantity, "tiers"))
    )
