-- The filled cells of the wide evaluation table.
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
SELECT project, span_id, 'eval.' || name || '.label' AS column_name, label AS text_value, NULL::DOUBLE AS number_value
FROM evaluations WHERE label IS NOT NULL
UNION ALL
SELECT project, span_id, 'eval.' || name || '.score', NULL, score FROM evaluations WHERE score IS NOT NULL
UNION ALL
SELECT project, span_id, 'eval.' || name || '.explanation', explanation, NULL
FROM evaluations WHERE explanation IS NOT NULL
