-- Every request body and committed log value that decodes, as typed event fields.
WITH texts AS (
    SELECT 'submissions' AS source, seq, body AS text FROM submissions
    UNION ALL
    SELECT 'event_log', seq, record_value FROM event_log WHERE committed
), first_values AS MATERIALIZED (
    SELECT source, seq, CASE
        WHEN regexp_matches(text, '^[ \t\r\n]*null') THEN '{}'
        WHEN NOT regexp_matches(text, '^[ \t\r\n]*\{') THEN NULL
        WHEN json_valid(text) THEN text
        ELSE left(text, list_min(list_filter(
            range(2, length(text) + 1), lambda n: text[n] = '}' AND json_valid(left(text, n)))))
    END AS doc
    FROM texts
), objects AS MATERIALIZED (
    -- DuckDB also reads NaN, infinities and trailing commas, which strict JSON does not allow.
    SELECT * FROM first_values
    WHERE NOT regexp_matches(
        regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
), members AS MATERIALIZED (
    SELECT source, seq, f.id, f.type, f.value, f.value ->> '$' AS text,
        translate(f.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZſ', 'abcdefghijklmnopqrstuvwxyzs') AS key
    FROM objects, json_each(doc) f
), fields AS (
    FROM members WHERE type <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY source, seq, key ORDER BY id DESC) = 1
), written_tags AS MATERIALIZED (
    SELECT source, seq, m.id AS member, t.id, t.key, t.type, coalesce(t.value ->> '$', '') AS text
    FROM (FROM members WHERE key = 'metadata' AND type = 'OBJECT') m, json_each(m.value) t
), tags AS (
    FROM written_tags t
    WHERE NOT EXISTS (
        FROM members m WHERE m.source = t.source AND m.seq = t.seq AND m.id > t.member
            AND m.key = 'metadata' AND m.type = 'NULL')
    QUALIFY row_number() OVER (PARTITION BY source, seq, key ORDER BY member DESC, id DESC) = 1
), mistyped AS (
    SELECT source, seq FROM written_tags WHERE type NOT IN ('VARCHAR', 'NULL')
    UNION
    SELECT source, seq FROM members
    WHERE type <> 'NULL' AND NOT coalesce(CASE
        WHEN key IN ('event_id', 'tenant_id', 'type', 'resource_id') THEN type = 'VARCHAR'
        WHEN key = 'metadata' THEN type = 'OBJECT'
        WHEN key = 'quantity'
            THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE))
        WHEN key = 'timestamp' THEN type = 'VARCHAR'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        ELSE true
    END, false)
), typed AS (
    SELECT source, seq,
        nullif(max(text) FILTER (key = 'tenant_id'), '') AS tenant_id,
        nullif(max(text) FILTER (key = 'event_id'), '') AS event_id,
        nullif(max(text) FILTER (key = 'type'), '') AS event_type,
        coalesce(try_cast(max(text) FILTER (key = 'quantity') AS DOUBLE), 0) AS quantity,
        max(text) FILTER (key = 'quantity') IS NULL AS quantity_defaulted,
        nullif(max(text) FILTER (key = 'resource_id'), '') AS resource_id,
        nullif(try_cast(max(text) FILTER (key = 'timestamp') AS TIMESTAMPTZ),
            TIMESTAMPTZ '0001-01-01 00:00:00+00') AS occurred_at
    FROM objects LEFT JOIN fields USING (source, seq)
    GROUP BY source, seq
)
SELECT typed.*, coalesce(tags, []) AS tags
FROM typed
LEFT JOIN (
    SELECT source, seq, list({name: key, text: text} ORDER BY key) AS tags FROM tags GROUP BY ALL
) USING (source, seq)
ANTI JOIN mistyped USING (source, seq)
