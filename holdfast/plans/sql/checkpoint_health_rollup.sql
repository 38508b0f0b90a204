WITH groups AS (
    SELECT CASE grouping(cluster_id, checkpoint_day) WHEN 0 THEN 'CLUSTER_DAY' WHEN 1 THEN 'CLUSTER' ELSE 'FLEET' END
           AS level,
           cluster_id, checkpoint_day, count(*) AS checkpoints, count(DISTINCT job_id) AS jobs,
           CAST(coalesce(sum(state_bytes), 0) AS BIGINT) AS total_bytes,
           list_sort(list(duration) FILTER (duration >= 0)) AS durations
    FROM (
        SELECT DISTINCT *, CAST(ts AS DATE) AS checkpoint_day, epoch_us(ts) - epoch_us(triggered_at) AS duration
        FROM completed_checkpoints
    )
    GROUP BY ROLLUP (cluster_id, checkpoint_day)
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS p50_us,
       durations[(95 * len(durations) + 99) // 100] AS p95_us
FROM groups
