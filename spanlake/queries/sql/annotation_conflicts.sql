-- The spans on which annotators disagree.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
ballots AS (
    SELECT project, span_id, name, annotator, arg_max(label, ord) AS label
    FROM named WHERE human AND annotator IS NOT NULL AND regexp_matches(label, '[^\s\p{Z}\x0B\x85]') GROUP BY ALL
),
tally AS (
    SELECT project, span_id, name, label, count(*) AS n FROM ballots GROUP BY ALL
),
disputes AS (
    SELECT project, span_id, name, sum(n)::BIGINT AS votes, first(label ORDER BY n DESC, label) AS majority_label,
        max(n) AS majority_votes
    FROM tally GROUP BY ALL HAVING count(*) > 1
),
annotations AS (
    SELECT project, span_id, name, arg_max(label, ord) AS label, arg_max(score, ord) AS score
    FROM named WHERE human GROUP BY ALL
)
SELECT disputes.*, label AS last_label, coalesce(n, 0) < majority_votes AS overruled
FROM disputes JOIN annotations USING (project, span_id, name) LEFT JOIN tally USING (project, span_id, name, label)
