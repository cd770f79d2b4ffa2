-- Uses: logged_events
SELECT tenant_id, event_type, len(tags) > 0 AS tagged, tag.name AS tag_key, tag.text AS tag_value,
    count(*) AS event_count, sum(amount)::VARCHAR::DOUBLE AS total_quantity
FROM (SELECT *, unnest(if(len(tags) > 0, tags, [{name: '', text: ''}])) AS tag FROM logged_events)
WHERE amount IS NOT NULL
GROUP BY ALL
