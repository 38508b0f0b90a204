WITH steps AS (
    SELECT date_trunc('hour', ts) AS hour_start, op <> 'DELETE' AS present,
           coalesce(lag(op) OVER (PARTITION BY path ORDER BY seq) <> 'DELETE', false) AS was_present
    FROM (SELECT DISTINCT * FROM kv_changes)
), hours AS (
    SELECT hour_start, count(*) FILTER (present AND NOT was_present) AS created,
           count(*) FILTER (was_present AND NOT present) AS removed
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM steps)
    LEFT JOIN steps USING (hour_start) GROUP BY hour_start
)
SELECT *, CAST(sum(created - removed) OVER (ORDER BY hour_start) AS BIGINT) AS live_keys FROM hours
