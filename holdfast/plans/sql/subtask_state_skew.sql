WITH latest AS (
    SELECT * FROM completed_checkpoints
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC, seq DESC) = 1
), operators AS (
    SELECT *, [coalesce(size, 0) FOR size IN coalesce(element.subtask_bytes, [])] AS sizes
    FROM (
        SELECT job_id, checkpoint_id, unnest(operator_states) AS element, unnest(range(len(operator_states))) AS place
        FROM latest
    )
    WHERE element IS NOT NULL
)
SELECT job_id, CAST(place AS INT) AS operator_index, checkpoint_id, element.operator_id,
       CAST(len(sizes) AS INT) AS subtasks, CAST(coalesce(list_sum(sizes), 0) AS BIGINT) AS total_bytes,
       CAST(list_position(sizes, list_max(sizes)) - 1 AS INT) AS heaviest_subtask,
       CASE WHEN total_bytes <> 0 THEN list_max(sizes) / (total_bytes / subtasks) END AS skew
FROM operators
