WITH used AS (
    SELECT *, max(seq) FILTER (op = 'DELETE') OVER (PARTITION BY path) AS last_delete
    FROM (SELECT DISTINCT * FROM kv_changes WHERE ts <= TIMESTAMP '2025-03-06 00:00:00')
)
SELECT path, last(value ORDER BY seq) AS value, last(holder ORDER BY seq) AS holder, max(seq) AS modify_index,
       min(seq) AS create_index, count(*) AS version
FROM used WHERE last_delete IS NULL OR seq > last_delete GROUP BY path
