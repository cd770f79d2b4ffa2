-- Uses: usage_all_windows
FROM usage_all_windows WHERE window_duration = '1 day'
