-- The traces with both loaded and unloaded spans.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
flagged AS (
    SELECT *, EXISTS (FROM target_spans t WHERE t.project = s.project AND t.span_id = s.span_id) AS loaded
    FROM current_spans s
)
SELECT s.project, s.trace_id, count(*) AS span_count, count(*) FILTER (s.loaded) AS loaded_spans,
    count(*) FILTER (s.loaded AND NOT p.loaded) AS broken_links,
    bool_or(NOT s.loaded AND s.parent_id IS NULL) AS root_missing
FROM flagged s LEFT JOIN flagged p ON p.project = s.project AND p.span_id = s.parent_id
WHERE s.trace_id IS NOT NULL GROUP BY ALL HAVING bool_or(s.loaded) AND bool_or(NOT s.loaded)
