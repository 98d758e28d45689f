-- Every span row with its latest machine evaluations.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
usable AS (
    SELECT * FROM named WHERE NOT human AND (label IS NOT NULL OR score IS NOT NULL)
),
evaluations AS (
    SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score,
        arg_max(nullif(explanation, ''), ord) AS explanation
    FROM usable GROUP BY ALL
)
SELECT s.ord, s.project, s.span_id, s.trace_id, s.name,
    c.label AS correctness_label, c.score AS correctness_score, c.explanation AS correctness_explanation,
    q.label AS qa_check_label, q.score AS qa_check_score, q.explanation AS qa_check_explanation,
    t.label AS tone_label, t.score AS tone_score, t.explanation AS tone_explanation,
    (SELECT count(*) FROM evaluations e WHERE e.project = s.project AND e.span_id = s.span_id) AS evaluation_names
FROM spans s
LEFT JOIN evaluations c ON c.project = s.project AND c.span_id = s.span_id AND c.name = 'correctness'
LEFT JOIN evaluations q ON q.project = s.project AND q.span_id = s.span_id AND q.name = 'qa_check'
LEFT JOIN evaluations t ON t.project = s.project AND t.span_id = s.span_id AND t.name = 'tone'
