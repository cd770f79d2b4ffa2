-- The label and length of each window size.
FROM (VALUES
    ('1 minute', INTERVAL 1 MINUTE), ('1 hour', INTERVAL 1 HOUR), ('1 day', INTERVAL 24 HOUR)
) sizes (window_duration, span)
