-- Uses: logged_events
SELECT * EXCLUDE (tags, amount) FROM logged_events
