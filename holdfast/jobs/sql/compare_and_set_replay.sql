WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY seq) AS turn FROM (SELECT DISTINCT * FROM cas_requests)
), tried AS (
    SELECT seq, path, turn, expected_index, coalesce(modify_index, 0) AS found_index,
           CAST(0 AS BIGINT) AS conflicts_before
    FROM requests LEFT JOIN kv_snapshot USING (path) WHERE turn = 1
    UNION ALL
    SELECT r.seq, r.path, r.turn, r.expected_index, if(t.expected_index = found_index, t.seq, found_index),
           if(t.expected_index = found_index, 0, conflicts_before + 1)
    FROM tried t JOIN requests r ON r.path = t.path AND r.turn = t.turn + 1
)
SELECT seq, path, if(expected_index = found_index, 'APPLIED', 'CONFLICT') AS verdict, found_index, conflicts_before
FROM tried
