-- From each root, the chain of last-finishing children.
WITH RECURSIVE current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
last_children AS (
    SELECT * FROM current_spans WHERE end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, parent_id ORDER BY end_time DESC, span_id) = 1
),
walk AS (
    SELECT project, span_id AS root_span_id, 0::BIGINT AS step, span_id FROM current_spans WHERE parent_id IS NULL
    UNION ALL
    SELECT w.project, root_span_id, step + 1, c.span_id
    FROM walk w JOIN last_children c ON c.project = w.project AND c.parent_id = w.span_id
)
SELECT walk.*, name, epoch_us(end_time) - epoch_us(start_time) AS duration_us
FROM walk JOIN current_spans USING (project, span_id)
