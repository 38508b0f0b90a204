WITH calls AS (
    SELECT 'checkpoint' AS kind, seq, job_id, ts, CAST(checkpoint_id AS VARCHAR) AS suffix, NULL AS wanted
    FROM completed_checkpoints
    UNION
    SELECT 'graph', seq, job_id, ts, '', NULL FROM graph_calls WHERE op = 'PUT' AND graph IS NOT NULL
    UNION
    SELECT 'counter', seq, job_id, ts, '', CAST(set_to AS VARCHAR) FROM counter_calls
    WHERE op = 'SET' AND set_to IS NOT NULL
), expected AS (
    SELECT calls.*, CASE WHEN c.cluster_id IS NOT NULL THEN
               coalesce(root_path, 'app/')
               || CASE kind WHEN 'checkpoint' THEN coalesce(checkpoint_dir, 'checkpoints/')
                            WHEN 'graph' THEN coalesce(graph_dir, 'jobgraphs/')
                            ELSE coalesce(counter_dir, 'checkpoint-counter/') END
               || job_id || suffix END AS path
    FROM calls LEFT JOIN job_catalog j USING (job_id) LEFT JOIN ha_clusters c ON c.cluster_id = j.cluster_id
)
SELECT kind, seq, job_id, ts, path, if(path IS NULL, 'NO_LAYOUT', 'NOT_STORED') AS finding
FROM expected e
WHERE NOT EXISTS (
    FROM kv_changes k
    WHERE k.path = e.path AND k.op <> 'DELETE' AND (wanted IS NULL OR k.value = wanted)
      AND k.ts BETWEEN e.ts - INTERVAL 60 SECOND AND e.ts + INTERVAL 60 SECOND
)
