-- The annotation cells that are left once blank ones are removed.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
annotations AS (
    SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score
    FROM named WHERE human GROUP BY ALL
),
cells AS (
    SELECT project, span_id, 'annotation.' || name || '.label' AS column_name, label AS text_value,
        NULL::DOUBLE AS number_value
    FROM annotations WHERE regexp_matches(label, '[^\s\p{Z}\x0B\x85]')
    UNION ALL
    SELECT project, span_id, 'annotation.' || name || '.score', NULL, score FROM annotations WHERE score IS NOT NULL
),
notes AS (
    SELECT project, span_id, string_agg(explanation, ' | ' ORDER BY ord) AS notes
    FROM named SEMI JOIN cells USING (project, span_id)
    WHERE human AND explanation IS NOT NULL GROUP BY ALL
)
SELECT * FROM cells
UNION ALL
SELECT project, span_id, 'annotation.notes', notes, NULL FROM notes WHERE regexp_matches(notes, '[^\s\p{Z}\x0B\x85]')
