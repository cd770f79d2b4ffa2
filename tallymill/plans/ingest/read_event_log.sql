SELECT log_partition, log_offset, seq, record_key, record_value
FROM event_log LEFT JOIN log_positions USING (log_partition)
WHERE committed AND (next_offset IS NULL OR log_offset >= next_offset)
