WITH beats AS (
    SELECT cluster_id, holder, ts, ts + INTERVAL 10 SECOND AS ends FROM heartbeats
    WHERE ok AND op <> 'DESTROY' AND cluster_id IS NOT NULL
), moments AS (
    SELECT cluster_id, ts AS moment FROM beats UNION SELECT cluster_id, ends FROM beats
), counts AS (
    SELECT m.cluster_id, moment, count(DISTINCT holder) AS live_holders
    FROM moments m LEFT JOIN beats b ON b.cluster_id = m.cluster_id AND b.ts <= moment AND moment < b.ends
    GROUP BY ALL
), changes AS (
    SELECT * FROM counts
    QUALIFY live_holders IS DISTINCT FROM lag(live_holders) OVER (PARTITION BY cluster_id ORDER BY moment)
)
SELECT cluster_id, moment AS valid_from, lead(moment) OVER (PARTITION BY cluster_id ORDER BY moment) AS valid_to,
       live_holders
FROM changes QUALIFY live_holders > 0
