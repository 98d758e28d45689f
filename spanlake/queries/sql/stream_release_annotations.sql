-- Whether each annotation is released or held once both streams have arrived.
SELECT ord, project, span_id, annotation_name,
    if(EXISTS (FROM target_spans t WHERE t.project = f.project AND t.span_id = f.span_id AND indexed_at IS NOT NULL),
       'released', 'held') AS state
FROM feedback f WHERE annotator_kind = 'HUMAN' AND span_id IS NOT NULL
