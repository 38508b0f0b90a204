WITH logs AS (
    SELECT DISTINCT job_id, seq, false AS is_call, checkpoint_id, state_bytes FROM completed_checkpoints
    UNION ALL BY NAME
    SELECT DISTINCT job_id, seq, true AS is_call, op, set_to, job_status FROM counter_calls
), allowed AS (
    SELECT logs.*, coalesce(max_retained, 1) AS retention,
           CASE WHEN op = 'SET' THEN set_to
                WHEN op = 'SHUTDOWN' AND job_status IN ('FINISHED', 'FAILED', 'CANCELED') THEN 0 END AS base
    FROM logs LEFT JOIN job_catalog USING (job_id) LEFT JOIN ha_clusters USING (cluster_id)
    WHERE retention >= 1
), segments AS (
    SELECT *, row_number() OVER w AS turn, count(base) OVER w AS segment,
           1 + count(*) FILTER (op = 'SHUTDOWN') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS life
    FROM allowed WINDOW w AS (PARTITION BY job_id ORDER BY seq, is_call)
), replayed AS (
    SELECT *, coalesce(first_value(base) OVER w, 0) + count(*) FILTER (op = 'NEXT') OVER w AS next_id
    FROM segments WINDOW w AS (PARTITION BY job_id, segment ORDER BY turn)
), lives AS (
    SELECT job_id, life, max(seq) FILTER (op = 'SHUTDOWN') AS end_seq, arg_max(next_id, turn) AS next_id
    FROM replayed GROUP BY job_id, life
), current AS (
    SELECT * FROM segments WHERE NOT is_call
    QUALIFY row_number() OVER (PARTITION BY job_id, life, checkpoint_id ORDER BY seq DESC) = 1
), held AS (
    SELECT job_id, life, list(checkpoint_id ORDER BY checkpoint_id) AS held_ids, sum(state_bytes) AS held_bytes
    FROM (SELECT * FROM current QUALIFY row_number() OVER (PARTITION BY job_id, life ORDER BY seq DESC) <= retention)
    GROUP BY job_id, life
)
SELECT job_id, life, end_seq, coalesce(held_ids, []) AS held_ids, coalesce(held_bytes, 0)::BIGINT AS held_bytes, next_id
FROM lives LEFT JOIN held USING (job_id, life)
