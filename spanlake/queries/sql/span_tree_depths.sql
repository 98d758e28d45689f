-- The top of the chain of parents above each span.
WITH RECURSIVE current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
placed AS (
    SELECT project, span_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS state, [span_id] AS chain
    FROM current_spans s WHERE NOT EXISTS (FROM current_spans p WHERE p.project = s.project AND p.span_id = s.parent_id)
    UNION ALL
    SELECT c.project, c.span_id, state, list_append(chain, c.span_id)
    FROM placed p JOIN current_spans c ON c.project = p.project AND c.parent_id = p.span_id
)
SELECT project, span_id, coalesce(state, 'cyclic') AS state, chain[1] AS top_span_id, len(chain) - 1 AS depth
FROM current_spans LEFT JOIN placed USING (project, span_id)
