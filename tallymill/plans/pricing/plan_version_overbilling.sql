-- Uses: priced_days
SELECT tenant_id, month_start, count(*) AS all_lines,
    count(*) FILTER (is_in_force) AS effective_lines,
    sum(total_cents)::BIGINT AS all_cents,
    coalesce(sum(total_cents) FILTER (is_in_force), 0)::BIGINT AS effective_cents,
    all_cents - effective_cents AS excess_cents
FROM priced_days
WHERE total_cents IS NOT NULL
GROUP BY 1, 2
HAVING all_lines > effective_lines
