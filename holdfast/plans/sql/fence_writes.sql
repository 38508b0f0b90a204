SELECT w.seq, w.job_id,
       CASE WHEN l.holder IS NULL THEN 'NO_OWNER' WHEN l.token = w.token THEN 'ACCEPTED' ELSE 'STALE_TOKEN' END AS verdict,
       l.holder AS owner
FROM (SELECT DISTINCT * FROM counter_calls WHERE op <> 'GET') w
ASOF LEFT JOIN (SELECT DISTINCT * FROM leader_log) l ON l.resource = w.job_id AND w.seq >= l.seq
