-- The traces with structural or timing defects.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
)
SELECT s.project, s.trace_id, count(*) AS span_count, count(*) FILTER (s.parent_id IS NULL) AS roots,
    count(*) FILTER (s.parent_id IS NOT NULL AND p.ord IS NULL) AS orphans,
    count(*) FILTER (s.start_time IS NULL OR s.end_time IS NULL) AS untimed,
    count(*) FILTER (s.end_time < s.start_time) AS reversed,
    count(*) FILTER (s.start_time < p.start_time OR s.end_time > p.end_time) AS outside_parent
FROM current_spans s LEFT JOIN current_spans p ON p.project = s.project AND p.span_id = s.parent_id
WHERE s.trace_id IS NOT NULL GROUP BY ALL
HAVING roots <> 1 OR greatest(orphans, untimed, reversed, outside_parent) > 0
