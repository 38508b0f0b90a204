WITH replayed AS (
    SELECT * FROM kv_changes WHERE seq <= (SELECT max(modify_index) FROM kv_snapshot)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1 AND op <> 'DELETE'
)
SELECT path,
       CASE WHEN l.seq IS NULL THEN 'ONLY_IN_SNAPSHOT' WHEN s.modify_index IS NULL THEN 'ONLY_IN_LOG'
            WHEN s.modify_index <> l.seq THEN 'INDEX_DIFFERS'
            WHEN s.value IS DISTINCT FROM l.value THEN 'VALUE_DIFFERS' END AS finding,
       s.value AS snapshot_value, s.modify_index, l.value AS log_value, l.seq AS log_seq
FROM kv_snapshot s FULL JOIN replayed l USING (path)
WHERE finding IS NOT NULL
