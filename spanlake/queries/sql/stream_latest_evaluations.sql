-- The latest evaluations once all feedback has arrived.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
usable AS (
    SELECT * FROM named WHERE NOT human AND (label IS NOT NULL OR score IS NOT NULL)
)
SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score,
    arg_max(nullif(explanation, ''), ord) AS explanation, count(*) AS updates, max(ord) AS last_ord
FROM usable GROUP BY ALL
