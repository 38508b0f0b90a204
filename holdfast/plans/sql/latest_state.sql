SELECT path, value, holder, seq, ts FROM kv_changes
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1 AND op <> 'DELETE'
