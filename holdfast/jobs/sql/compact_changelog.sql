WITH aged AS (
    SELECT DISTINCT *, seq < ALL (SELECT seq FROM kv_changes WHERE ts >= TIMESTAMP '2025-03-07 00:00:00') AS is_old
    FROM kv_changes
)
SELECT seq, ts, received_at, op, path, value, holder FROM aged
QUALIFY NOT is_old OR (seq = max(seq) OVER (PARTITION BY path, is_old) AND op <> 'DELETE')
