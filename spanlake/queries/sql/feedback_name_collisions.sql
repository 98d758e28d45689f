-- The names whose different spellings merge.
WITH sided AS (
    SELECT *, if(annotator_kind = 'HUMAN', 'annotation', 'eval') AS side,
        translate(lower(annotation_name), ' -', '__') AS name
    FROM feedback WHERE annotation_name <> ''
),
counted AS (
    SELECT *, count(DISTINCT annotation_name) OVER (PARTITION BY project, side, name, span_id) AS span_spellings
    FROM sided
)
SELECT project, side, name, list_sort(list(DISTINCT annotation_name)) AS spellings, count(*) AS row_count,
    count(DISTINCT span_id) FILTER (span_spellings > 1) AS colliding_spans
FROM counted GROUP BY ALL HAVING count(DISTINCT annotation_name) > 1
