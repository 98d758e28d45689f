-- Daily mean scores against those of the seven days before.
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
scores AS (
    SELECT project, span_id, n.name, make_timestamp(epoch_us(start_time))::DATE AS day, arg_max(score, n.ord) AS score
    FROM named n JOIN current_spans USING (project, span_id)
    WHERE NOT human AND isfinite(score) AND start_time IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT project, name, day, count(*) AS scored_spans, avg(score) AS mean_score FROM scores GROUP BY ALL
)
SELECT d.*, count(p.score) AS prior_spans, avg(p.score) AS prior_mean
FROM daily d LEFT JOIN scores p ON p.project = d.project AND p.name = d.name AND p.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY ALL
