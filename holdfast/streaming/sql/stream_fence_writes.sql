SELECT w.seq, w.job_id, w.checkpoint_id,
       CASE WHEN l.holder IS NULL THEN 'NO_OWNER' WHEN l.token = w.token THEN 'ACCEPTED' ELSE 'STALE_TOKEN' END AS verdict,
       l.seq AS lock_seq
FROM (SELECT DISTINCT seq, job_id, checkpoint_id, token FROM completed_checkpoints) w
ASOF LEFT JOIN (SELECT DISTINCT * FROM leader_log) l ON l.resource = w.job_id AND w.seq >= l.seq
