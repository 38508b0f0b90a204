WITH stops AS (SELECT DISTINCT holder, ts FROM heartbeats WHERE ok AND op = 'DESTROY'),
beats AS (
    SELECT *, lag(ts) OVER (PARTITION BY holder ORDER BY ts) AS previous
    FROM (SELECT DISTINCT holder, ts FROM heartbeats WHERE ok AND op <> 'DESTROY')
), marked AS (
    SELECT *, previous IS NULL OR ts > previous + INTERVAL 10 SECOND
              OR EXISTS (SELECT 1 FROM stops s WHERE s.holder = b.holder AND s.ts >= previous AND s.ts < b.ts) AS opens
    FROM beats b
), sessions AS (
    SELECT holder, min(ts) AS started_at, max(ts) AS last_seen, count(*) AS beats,
           max(ts) + INTERVAL 10 SECOND AS expires_at
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY holder ORDER BY ts) AS session FROM marked)
    GROUP BY holder, session
)
SELECT s.holder, started_at, last_seen, beats, coalesce(min(stops.ts), expires_at) AS ended_at,
       CASE WHEN min(stops.ts) IS NOT NULL THEN 'DESTROYED'
            WHEN expires_at < (SELECT max(ts) FROM heartbeats) THEN 'LAPSED' ELSE 'OPEN' END AS end_reason
FROM sessions s LEFT JOIN stops ON stops.holder = s.holder AND stops.ts BETWEEN last_seen AND expires_at
GROUP BY s.holder, started_at, last_seen, beats, expires_at
