WITH accepted AS (SELECT DISTINCT * FROM graph_calls WHERE op = 'REMOVE' OR (op = 'PUT' AND graph IS NOT NULL)),
jobs AS (
    SELECT job_id, count(*) FILTER (op = 'PUT') AS added, count(*) FILTER (op = 'REMOVE') AS removed,
           max(seq) AS last_seq
    FROM accepted GROUP BY job_id
)
SELECT j.job_id, added, removed, seq IS NOT NULL AS is_stored, seq AS put_seq, octet_length(graph) AS graph_bytes,
       sha256(graph) AS graph_sha256
FROM jobs j LEFT JOIN accepted ON seq = last_seq AND op = 'PUT'
