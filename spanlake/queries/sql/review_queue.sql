-- The 20 worst-scored spans per project that no person has annotated.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
scores AS (
    SELECT project, span_id, arg_max(score, ord) AS score
    FROM feedback ANTI JOIN (FROM feedback WHERE annotator_kind = 'HUMAN') USING (project, span_id)
    WHERE lower(annotation_name) = 'correctness' AND isfinite(score) GROUP BY ALL
)
SELECT project, row_number() OVER (PARTITION BY project ORDER BY score, span_id) AS queue_pos,
    span_id, trace_id, model, score
FROM scores JOIN current_spans USING (project, span_id) QUALIFY queue_pos <= 20
