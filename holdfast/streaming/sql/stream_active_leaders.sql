WITH pauses AS (
    SELECT *, received_at > lag(received_at) OVER w + INTERVAL 300 SECONDS AS paused
    FROM (SELECT DISTINCT * FROM leader_log) WINDOW w AS (PARTITION BY resource ORDER BY received_at, seq)
), spells AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY resource ORDER BY received_at, seq) AS spell FROM pauses
), in_turn AS (
    SELECT * FROM spells l
    WHERE NOT EXISTS (
        SELECT 1 FROM spells o
        WHERE o.resource = l.resource AND o.spell = l.spell AND o.seq > l.seq AND o.received_at < l.received_at
    )
)
SELECT resource, seq, ts, address, token
FROM (
    SELECT resource, spell, seq, ts, coalesce(address, 'unknown') AS address, token
    FROM in_turn WHERE holder IS NOT NULL
)
WINDOW w AS (PARTITION BY resource, spell ORDER BY seq)
QUALIFY address IS DISTINCT FROM lag(address) OVER w OR token IS DISTINCT FROM lag(token) OVER w
