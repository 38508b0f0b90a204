WITH RECURSIVE needs AS (SELECT file_path, unnest(refs) AS needed FROM stored_files),
marked (name, hops) USING KEY (name) AS (
    SELECT file_path, CAST(0 AS BIGINT) FROM stored_files
    WHERE written_at >= TIMESTAMP '2025-03-07 23:00:00' OR file_path IN (SELECT value FROM kv_snapshot)
    UNION ALL
    SELECT DISTINCT needed, hops + 1 FROM marked JOIN needs ON file_path = name
    WHERE needed NOT IN (SELECT name FROM recurring.marked)
)
SELECT file_path, kind, size_bytes, hops IS NOT NULL AS live, hops FROM stored_files LEFT JOIN marked ON name = file_path
