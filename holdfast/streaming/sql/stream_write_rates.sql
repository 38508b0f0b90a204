SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       if(contains(path, '/'), split_part(path, '/', 1), '') AS namespace,
       count(*) FILTER (op <> 'DELETE') AS writes, count(*) FILTER (op = 'DELETE') AS deletes,
       CAST(coalesce(sum(strlen(value)) FILTER (op <> 'DELETE'), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM kv_changes WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 600000000)
GROUP BY ALL
