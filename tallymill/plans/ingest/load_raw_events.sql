-- Uses: submitted_events
SELECT * EXCLUDE (ingested_at, tags), len(tags)::INTEGER AS tag_count FROM submitted_events
