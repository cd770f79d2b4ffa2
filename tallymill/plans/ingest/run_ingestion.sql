-- Uses: ingest_events
SELECT * EXCLUDE (resource_id, tags) FROM ingest_events
