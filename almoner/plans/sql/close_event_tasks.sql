WITH calls AS (SELECT DISTINCT seq, event_id FROM form_requests WHERE kind = 'CLOSE_TASKS')
SELECT
    seq,
    event_id,
    if(
        seq = min(seq) OVER (PARTITION BY event_id),
        (
            SELECT count(*) FROM event_tasks
            WHERE event_id = calls.event_id AND status <> 'COMPLETED'
        ),
        0
    ) AS tasks_closed
FROM calls
