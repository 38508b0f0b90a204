WITH periods AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY resource ORDER BY ts, seq),
                       CASE WHEN holder IS NULL THEN ts ELSE (SELECT max(ts) FROM leader_log) END) AS ends
    FROM (SELECT DISTINCT * FROM leader_log)
), pieces AS (
    SELECT *, epoch_us(least(ends, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(ts, midnight)) AS us,
           CASE WHEN holder IS NULL THEN 'vacant' WHEN address <> 'unknown' THEN 'confirmed' ELSE 'unconfirmed' END
           AS state
    FROM (SELECT *, unnest(generate_series(date_trunc('day', ts), ends, INTERVAL 1 DAY)) AS midnight FROM periods)
)
SELECT resource, CAST(midnight AS DATE) AS lock_day,
       CAST(sum(if(state = 'confirmed', us, 0)) AS BIGINT) AS confirmed_us,
       CAST(sum(if(state = 'unconfirmed', us, 0)) AS BIGINT) AS unconfirmed_us,
       CAST(sum(if(state = 'vacant', us, 0)) AS BIGINT) AS vacant_us,
       confirmed_us / sum(us) AS availability
FROM pieces WHERE us > 0 GROUP BY resource, midnight
