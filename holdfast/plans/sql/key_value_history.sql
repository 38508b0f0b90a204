WITH steps AS (
    SELECT *, lead({'seq': seq, 'ts': ts, 'op': op}) OVER w AS next,
           coalesce(lag(op) OVER w, 'DELETE') = 'DELETE' OR value IS DISTINCT FROM lag(value) OVER w AS opens
    FROM (SELECT DISTINCT * FROM kv_changes) WINDOW w AS (PARTITION BY path ORDER BY seq)
), periods AS (
    SELECT path, value, min(seq) AS from_seq, first(ts ORDER BY seq) AS valid_from,
           last(next ORDER BY seq) AS next, count(*) AS writes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY path ORDER BY seq) AS period FROM steps)
    WHERE op <> 'DELETE' GROUP BY path, period, value
)
SELECT path, value, from_seq, valid_from, next.seq AS to_seq, next.ts AS valid_to, writes,
       CASE WHEN next.op = 'DELETE' THEN 'DELETE' WHEN next.op IS NOT NULL THEN 'OVERWRITE' END AS ended_by
FROM periods
