-- Walks `steps` (project_id, seq, change, capped) one row at a time per project.
numbered_steps AS MATERIALIZED (
    SELECT steps.*, budget, row_number() OVER (PARTITION BY project_id ORDER BY seq) AS n
    FROM steps JOIN projects USING (project_id)
),
spend_walk AS (
    SELECT
        project_id,
        0::BIGINT AS n,
        NULL::BIGINT AS seq,
        false AS refused,
        (SELECT coalesce(sum(amount), 0) FROM expenses WHERE project_id = p.project_id) AS spend
    FROM projects p
    UNION ALL
    SELECT
        s.project_id,
        s.n,
        s.seq,
        coalesce(s.capped AND 2 * (w.spend + s.change) > 3 * s.budget, false),
        CASE
            WHEN s.capped AND 2 * (w.spend + s.change) > 3 * s.budget THEN w.spend
            ELSE w.spend + coalesce(s.change, 0)
        END
    FROM spend_walk w JOIN numbered_steps s ON s.project_id = w.project_id AND s.n = w.n + 1
)
