WITH updates AS (
    SELECT * FROM kv_changes WHERE op <> 'DELETE' AND seq > ALL (SELECT modify_index FROM kv_snapshot)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
)
SELECT path, value, holder, seq AS modify_index,
       if(path IN (SELECT path FROM kv_snapshot), 'UPDATED', 'INSERTED') AS action
FROM updates
UNION ALL
SELECT path, value, holder, modify_index, 'KEPT' FROM kv_snapshot WHERE path NOT IN (SELECT path FROM updates)
