WITH states AS (
    SELECT *, lead(ts) OVER w AS next_ts,
           holder IS NOT NULL
           AND (holder IS DISTINCT FROM lag(holder) OVER w OR token IS DISTINCT FROM lag(token) OVER w) AS starts
    FROM (SELECT DISTINCT * FROM leader_log) WINDOW w AS (PARTITION BY resource ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY resource ORDER BY seq) AS term_no FROM states
), terms AS (
    SELECT resource, first(seq ORDER BY seq) AS start_seq, term_no, holder, token,
           first(ts ORDER BY seq) AS valid_from, last(next_ts ORDER BY seq) AS valid_to,
           first(ts ORDER BY seq) FILTER (address <> 'unknown') AS confirmed_at,
           coalesce(last(address ORDER BY seq) FILTER (address <> 'unknown'), 'unknown') AS address
    FROM numbered WHERE holder IS NOT NULL GROUP BY resource, term_no, holder, token
)
SELECT * FROM terms
