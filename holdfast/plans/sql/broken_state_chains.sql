WITH RECURSIVE needs AS (SELECT file_path, unnest(refs) AS needed FROM stored_files),
broken (name, hops, lost_path) USING KEY (name) AS (
    SELECT DISTINCT needed, CAST(0 AS BIGINT), needed FROM needs WHERE needed NOT IN (SELECT file_path FROM stored_files)
    UNION ALL
    SELECT file_path, min(hops) + 1, min(lost_path) FROM broken JOIN needs ON needed = name
    WHERE file_path NOT IN (SELECT name FROM recurring.broken) GROUP BY file_path
)
SELECT file_path, kind, hops, lost_path FROM stored_files JOIN broken ON name = file_path
