SELECT seq, path, coalesce(modify_index, 0) AS current_index,
       if(seq = min(seq) FILTER (expected_index = current_index) OVER (PARTITION BY path), 'APPLIED', 'CONFLICT')
       AS verdict
FROM (SELECT DISTINCT * FROM cas_requests) LEFT JOIN kv_snapshot USING (path)
