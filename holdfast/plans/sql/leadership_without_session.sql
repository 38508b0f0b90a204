WITH beats AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY holder ORDER BY ts) + INTERVAL 10 SECOND, true) AS opens
    FROM (
        SELECT DISTINCT holder, ts FROM heartbeats
        WHERE ok AND op <> 'DESTROY'
    )
), sessions AS (
    SELECT holder, min(ts) AS started_at, max(ts) AS last_seen, max(ts) + INTERVAL 10 SECOND AS expires_at,
           count(*) AS beats
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY holder ORDER BY ts) AS session FROM beats)
    GROUP BY holder, session
), periods AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY resource ORDER BY ts, seq),
                       CASE WHEN holder IS NULL THEN ts ELSE (SELECT max(ts) FROM leader_log) END) AS ends
    FROM (SELECT DISTINCT * FROM leader_log)
), covered AS (
    SELECT resource, p.holder, epoch_us(ends) - epoch_us(ts) AS held,
           held - coalesce(sum(epoch_us(least(ends, expires_at)) - epoch_us(greatest(ts, started_at)))
                           FILTER (started_at IS NOT NULL), 0) AS dead,
           coalesce(max(expires_at) FILTER (started_at <= ts), ts) AS dead_from
    FROM periods p LEFT JOIN sessions s ON s.holder = p.holder AND started_at < ends AND expires_at > ts
    WHERE p.holder IS NOT NULL GROUP BY resource, p.holder, seq, ts, ends
)
SELECT resource, holder, CAST(sum(held) AS BIGINT) AS held_us, CAST(sum(dead) AS BIGINT) AS dead_us,
       min(dead_from) FILTER (dead > 0) AS first_dead_at
FROM covered GROUP BY resource, holder HAVING dead_us > 0
