-- The audit log's meterable events, with their exact amount and the clock at their arrival.
SELECT *, quantity::VARCHAR::DECIMAL(38, 9) AS amount,
    max(occurred_at) OVER (
        ORDER BY ingested_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen_until
FROM usage_events
WHERE abs(quantity) < 1e19
