-- Walks `valid` (id, seq, kind, was_stored) one row at a time per id.
numbered_changes AS MATERIALIZED (
    SELECT id, seq, kind, was_stored, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM valid
),
key_walk AS (
    SELECT DISTINCT id, 0::BIGINT AS n, was_stored AS present, NULL::BIGINT AS last_seq
    FROM numbered_changes
    UNION ALL
    SELECT
        c.id,
        c.n,
        if(w.present = (c.kind <> 'INSERT'), c.kind <> 'DELETE', w.present),
        if(w.present = (c.kind <> 'INSERT'), c.seq, w.last_seq)
    FROM key_walk w JOIN numbered_changes c ON c.id = w.id AND c.n = w.n + 1
),
last_applied AS (
    SELECT * FROM valid WHERE seq IN (SELECT max(last_seq) FROM key_walk GROUP BY id)
)
