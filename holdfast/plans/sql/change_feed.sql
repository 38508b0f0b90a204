SELECT seq, path, CASE op WHEN 'DELETE' THEN 'REMOVED' ELSE 'ADDED' END AS event,
       coalesce(lag(op) OVER w <> 'DELETE', false) AS existed,
       CASE WHEN lag(op) OVER w <> 'DELETE' THEN lag(value) OVER w END AS old_value,
       CASE WHEN op <> 'DELETE' THEN value END AS new_value
FROM (SELECT DISTINCT * FROM kv_changes) WINDOW w AS (PARTITION BY path ORDER BY seq)
