-- The target after the source spans are upserted into it.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
held AS (
    SELECT * FROM target_spans
    QUALIFY row_number() OVER (PARTITION BY project, span_id
        ORDER BY indexed_at DESC NULLS LAST, end_time DESC NULLS LAST, status_code DESC NULLS LAST) = 1
)
SELECT project, span_id, if(s.ord IS NULL, t.end_time, s.end_time) AS end_time,
    if(s.ord IS NULL, t.status_code, s.status_code) AS status_code,
    CASE WHEN t.span_id IS NULL THEN 'inserted' WHEN s.ord IS NULL THEN 'kept'
         WHEN s.end_time IS NOT DISTINCT FROM t.end_time AND s.status_code IS NOT DISTINCT FROM t.status_code
         THEN 'unchanged' ELSE 'updated' END AS action
FROM current_spans s FULL JOIN held t USING (project, span_id)
