SELECT job_id, CAST(len(history) AS INT) AS retained, 3 AS max_retained, history[-1] AS latest, history
FROM (
    SELECT job_id, list_sort(list_reverse_sort(list(DISTINCT checkpoint_id))[1:3]) AS history
    FROM completed_checkpoints GROUP BY job_id
)
