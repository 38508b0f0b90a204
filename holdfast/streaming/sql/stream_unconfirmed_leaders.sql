WITH timely AS (
    SELECT DISTINCT * FROM leader_log WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 600000000
), states AS (
    SELECT *, lead(ts) OVER w AS next_ts,
           holder IS NOT NULL
           AND (holder IS DISTINCT FROM lag(holder) OVER w OR token IS DISTINCT FROM lag(token) OVER w) AS starts
    FROM timely WINDOW w AS (PARTITION BY resource ORDER BY ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY resource ORDER BY ts, seq) AS term_no FROM states
), terms AS (
    SELECT resource, first(seq ORDER BY ts, seq) AS start_seq, term_no, holder, token,
           first(ts ORDER BY ts, seq) AS valid_from, last(next_ts ORDER BY ts, seq) AS valid_to,
           first(ts ORDER BY ts, seq) FILTER (address <> 'unknown') AS confirmed_at,
           coalesce(last(address ORDER BY ts, seq) FILTER (address <> 'unknown'), 'unknown') AS address
    FROM numbered WHERE holder IS NOT NULL GROUP BY resource, term_no, holder, token
)
SELECT resource, start_seq, holder, valid_from + INTERVAL 10 SECOND AS deadline FROM terms
WHERE (confirmed_at IS NULL OR confirmed_at > deadline) AND (valid_to IS NULL OR valid_to > deadline)
