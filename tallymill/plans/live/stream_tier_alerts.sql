-- Uses: audited_events, load_plan_catalog
WITH thresholds AS (
    SELECT tenant_id, event_type, effective_at, tier_no,
        sum(try_cast(up_to::VARCHAR AS DECIMAL(28, 9))) OVER so_far AS threshold
    FROM load_plan_catalog WHERE tier_no > 0
    WINDOW so_far AS (PARTITION BY tenant_id, event_type, effective_at ORDER BY tier_no)
    QUALIFY bool_and(coalesce(up_to > 0 AND up_to < 1e19, false)) OVER so_far
), running AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY tenant_id, event_type, midnight ORDER BY ingested_at, id
    ) AS so_far
    FROM (SELECT *, date_trunc('day', occurred_at) AS midnight FROM audited_events)
    WHERE ingested_at < midnight + INTERVAL 24 HOUR + INTERVAL 330 SECOND
), planned AS (
    SELECT r.*, p.effective_at
    FROM running r ASOF JOIN pricing_plans p
        ON p.tenant_id = r.tenant_id AND p.event_type = r.event_type AND p.effective_at <= midnight
)
SELECT tenant_id, event_type, midnight::DATE AS usage_date, tier_no,
    t.threshold::VARCHAR::DOUBLE AS threshold, id AS trigger_id,
    so_far::VARCHAR::DOUBLE AS running_quantity
FROM planned JOIN thresholds t USING (tenant_id, event_type, effective_at)
WHERE so_far > t.threshold
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, event_type, midnight, tier_no ORDER BY ingested_at, id
) = 1
