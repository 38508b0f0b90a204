SELECT path, value, holder, seq AS modify_index
FROM (
    SELECT path, value, holder, modify_index AS seq, 'PUT' AS op FROM kv_snapshot
    UNION ALL
    SELECT path, value, holder, seq, op FROM kv_changes WHERE seq > ALL (SELECT modify_index FROM kv_snapshot)
)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1 AND op <> 'DELETE'
