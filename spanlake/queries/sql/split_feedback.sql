-- The destination of every feedback row.
SELECT ord, project, span_id,
    CASE WHEN NOT EXISTS (FROM spans s WHERE s.project = f.project AND s.span_id = f.span_id) THEN 'orphan'
         WHEN annotator_kind = 'HUMAN' THEN 'annotations' ELSE 'evaluations' END AS destination
FROM feedback f
