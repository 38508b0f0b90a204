SELECT resource, holder, token, coalesce(address, 'unknown') AS address, seq FROM leader_log
QUALIFY row_number() OVER (PARTITION BY resource ORDER BY seq DESC) = 1 AND holder IS NOT NULL
