WITH feeds AS (
    SELECT 'kv_changes' AS feed, path AS key, seq, ts, received_at, count(*) AS copies FROM kv_changes GROUP BY ALL
    UNION ALL
    SELECT 'leader_log', resource, seq, ts, received_at, count(*) FROM leader_log GROUP BY ALL
), lags AS (
    SELECT *, epoch_us(received_at) - epoch_us(ts) AS lag_us,
           min(received_at) OVER (PARTITION BY feed, key ORDER BY seq DESC) < received_at AS overtaken
    FROM feeds
)
SELECT feed, CAST(received_at AS DATE) AS received_day, CAST(sum(copies) AS BIGINT) AS delivered,
       count(*) AS distinct_rows, count(*) FILTER (lag_us > 600000000) AS late_rows,
       count(*) FILTER (overtaken) AS overtaken_rows, max(lag_us) AS max_lag_us
FROM lags GROUP BY ALL
