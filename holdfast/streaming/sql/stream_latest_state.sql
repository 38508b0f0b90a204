SELECT path, seq, op = 'DELETE' AS deleted, if(deleted, NULL, value) AS value, if(deleted, NULL, holder) AS holder
FROM kv_changes QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
