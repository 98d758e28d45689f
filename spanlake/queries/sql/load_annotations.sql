-- Whether the annotations of each span are loaded, pending or expired on 2024-02-15.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
annotations AS (
    SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score
    FROM named WHERE human GROUP BY ALL
),
loadable AS (
    SELECT project, span_id, count(*) AS annotation_names FROM annotations
    WHERE score IS NOT NULL OR regexp_matches(label, '[^\s\p{Z}\x0B\x85]') GROUP BY ALL
)
SELECT project, span_id, annotation_names, start_time,
    CASE WHEN start_time < TIMESTAMPTZ '2024-01-15 00:00:00+00' THEN 'expired'
         WHEN EXISTS (FROM target_spans t WHERE t.project = l.project AND t.span_id = l.span_id
                      AND indexed_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00') THEN 'loaded'
         ELSE 'pending' END AS outcome
FROM loadable l LEFT JOIN current_spans USING (project, span_id)
