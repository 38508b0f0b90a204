WITH cuts AS (SELECT *, unnest(range(length(path) + 1)) AS cut FROM kv_snapshot),
placed AS (
    SELECT *, left(path, cut) AS folder, cut = max(cut) OVER (PARTITION BY path) AS is_direct
    FROM cuts WHERE cut = 0 OR substr(path, cut, 1) = '/'
)
SELECT folder, CAST(length(folder) - length(replace(folder, '/', '')) AS INT) AS depth, count(*) AS key_count,
       count(*) FILTER (is_direct) AS direct_keys, count(holder) AS held_keys,
       CAST(sum(coalesce(strlen(value), 0)) AS BIGINT) AS value_bytes, max(modify_index) AS last_index
FROM placed GROUP BY folder
