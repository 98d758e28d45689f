-- The evaluations after merging those created since 2024-02-01 into the earlier ones.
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
),
earlier AS (
    SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score,
        arg_max(nullif(explanation, ''), ord) AS explanation
    FROM usable WHERE created_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' GROUP BY ALL
)
SELECT e.*,
    CASE WHEN o.name IS NULL THEN 'inserted'
         WHEN e.label IS DISTINCT FROM o.label OR e.score IS DISTINCT FROM o.score
              OR e.explanation IS DISTINCT FROM o.explanation THEN 'updated'
         ELSE 'unchanged' END AS action
FROM evaluations e LEFT JOIN earlier o USING (project, span_id, name)
