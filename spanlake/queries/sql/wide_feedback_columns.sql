-- The wide columns of each project and how well they are filled.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
sided AS (
    SELECT *, if(human, 'annotation', 'eval') AS side, label IS NOT NULL OR score IS NOT NULL AS valued FROM named
),
fills AS (
    SELECT project, span_id, side, side || '.' || name || '.label' AS column_name FROM sided WHERE label IS NOT NULL
    UNION
    SELECT project, span_id, side, side || '.' || name || '.score' FROM sided WHERE score IS NOT NULL
    UNION
    SELECT project, span_id, side, 'eval.' || name || '.explanation'
    FROM sided WHERE NOT human AND valued AND explanation <> ''
    UNION
    SELECT project, span_id, side, 'annotation.notes'
    FROM sided SEMI JOIN (FROM sided WHERE human AND valued) USING (project, span_id)
    WHERE human AND explanation IS NOT NULL
),
sides AS (
    SELECT project, side, count(DISTINCT span_id) AS side_spans FROM fills GROUP BY ALL
)
SELECT project, column_name, side, count(*) AS filled_spans, count(*) / max(side_spans) AS fill_rate
FROM fills JOIN sides USING (project, side) GROUP BY ALL
