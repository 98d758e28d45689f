-- Whether the label and score of each feedback row survive the pivots.
WITH sided AS (
    SELECT *, if(annotator_kind = 'HUMAN', 'annotation', 'eval') AS side,
        translate(lower(annotation_name), ' -', '__') AS name, CASE WHEN NOT isnan(score) THEN score END AS number
    FROM feedback
),
judged AS (
    SELECT *, (label IS NOT NULL)::INT + (number IS NOT NULL)::INT AS given,
        (label IS NOT NULL AND (count(label) OVER later > 0
            OR side = 'annotation' AND NOT regexp_matches(label, '[^\s\p{Z}\x0B\x85]')))::INT
        + (number IS NOT NULL AND count(number) OVER later > 0)::INT AS lost
    FROM sided
    WINDOW later AS (PARTITION BY project, span_id, side, name ORDER BY ord
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ord, project, side,
    CASE WHEN span_id IS NULL THEN 'no_span_id'
         WHEN NOT EXISTS (FROM spans s WHERE s.project = j.project AND s.span_id = j.span_id) THEN 'orphan'
         WHEN coalesce(name, '') = '' THEN 'no_name' WHEN given = 0 THEN 'no_value'
         WHEN lost = given THEN 'lost' WHEN lost > 0 THEN 'partly_lost' ELSE 'kept' END AS fate
FROM judged j
