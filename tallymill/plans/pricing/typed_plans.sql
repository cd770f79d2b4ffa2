-- Each plan version with its typed config, or the error that makes it unusable.
WITH parts AS (
    SELECT *, json_extract(config, '$.tiers[*]') AS tier_objects,
        [config -> 'unit_price_cents', config -> 'seat_price_cents']
            || list_transform(tier_objects, lambda t: t -> 'unit_price_cents') AS prices
    FROM pricing_plans
), judged AS (
    SELECT *, CASE
        WHEN json_type(config) NOT IN ('OBJECT', 'NULL')
            OR json_type(config, '$.type') NOT IN ('VARCHAR', 'NULL')
            OR json_type(config, '$.tiers') NOT IN ('ARRAY', 'NULL')
            OR list_bool_or(list_transform(tier_objects, lambda t:
                json_type(t) NOT IN ('OBJECT', 'NULL')
                OR json_type(t, '$.up_to') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
            OR list_bool_or(list_transform(prices, lambda p: json_type(p) <> 'NULL' AND (
                json_type(p) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(p AS BIGINT) IS NULL)))
            THEN 'bad_config'
        WHEN coalesce(config ->> 'type', '') NOT IN ('per_request', 'tiered', 'seat_based')
            THEN 'unknown_type'
    END AS error
    FROM parts
)
SELECT tenant_id, event_type, effective_at, error,
    CASE WHEN error IS NULL THEN config ->> 'type' END AS plan_type,
    CASE plan_type
        WHEN 'per_request' THEN coalesce(try_cast(config ->> 'unit_price_cents' AS BIGINT), 0)
        WHEN 'seat_based' THEN coalesce(try_cast(config ->> 'seat_price_cents' AS BIGINT), 0)
        WHEN 'tiered' THEN 0
    END AS price,
    CASE WHEN plan_type = 'tiered' THEN list_transform(tier_objects, lambda t: {
        width: try_cast(t ->> 'up_to' AS DOUBLE),
        cents: coalesce(try_cast(t ->> 'unit_price_cents' AS BIGINT), 0)
    }) ELSE [] END AS tiers
FROM judged
