-- The spans, tokens and errors at and below each span.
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
),
descendants AS (
    SELECT project, unnest(chain) AS ancestor, len(chain) - generate_subscripts(chain, 1) AS steps, status_code,
        coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS tokens
    FROM placed JOIN current_spans USING (project, span_id)
)
SELECT project, ancestor AS span_id, count(*) AS subtree_spans, sum(tokens)::BIGINT AS subtree_tokens,
    count(*) FILTER (status_code = 'ERROR') AS subtree_errors, max(steps) AS height
FROM descendants GROUP BY ALL
