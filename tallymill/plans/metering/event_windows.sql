-- Each audited event in each of its windows, with how late it was for it.
-- Uses: audited_events, window_sizes
SELECT *, time_bucket(span, occurred_at) AS window_start, window_start + span AS window_end,
    coalesce(seen_until >= window_end + INTERVAL 30 SECOND, false) AS is_late,
    coalesce(seen_until >= window_end + INTERVAL 330 SECOND, false) AS is_too_late
FROM audited_events, window_sizes
