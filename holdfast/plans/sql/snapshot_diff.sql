WITH earlier AS (
    SELECT * FROM kv_changes WHERE ts <= TIMESTAMP '2025-03-05 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1 AND op <> 'DELETE'
), later AS (
    SELECT * FROM kv_changes WHERE ts <= TIMESTAMP '2025-03-07 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1 AND op <> 'DELETE'
)
SELECT path, CASE WHEN o.seq IS NULL THEN 'ADDED' WHEN n.seq IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       o.value AS old_value, n.value AS new_value
FROM earlier o FULL JOIN later n USING (path)
WHERE o.seq IS NULL OR n.seq IS NULL OR o.value IS DISTINCT FROM n.value
