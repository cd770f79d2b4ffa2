-- The rows of the step `to_price`, which the including file names first, each with the price of
-- its `quantity`; null where pricing fails.
SELECT *, CASE
    WHEN NOT (quantity >= -pow(2, 63) AND quantity < pow(2, 63)) THEN NULL
    WHEN plan_type = 'per_request' THEN try_cast(trunc(quantity)::HUGEINT * price AS BIGINT)
    WHEN plan_type = 'seat_based' THEN try_cast(seats::HUGEINT * price AS BIGINT)
    WHEN plan_type = 'tiered' THEN list_reduce(
        list_prepend({width: quantity, cents: 0::BIGINT}, tiers),
        lambda rest, tier: CASE WHEN rest.width > 0 THEN {
            width: rest.width - least(rest.width, tier.width),
            cents: try_cast(rest.cents::HUGEINT + try_cast(
                trunc(least(rest.width, tier.width))::HUGEINT * tier.cents AS BIGINT) AS BIGINT)
        } ELSE rest END
    ).cents
END AS total_cents
FROM to_price
