-- Cohen's kappa between human and machine labels.
WITH named AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score),
        translate(lower(annotation_name), ' -', '__') AS name,
        annotator_kind IS NOT DISTINCT FROM 'HUMAN' AS human
    FROM feedback WHERE span_id IS NOT NULL AND annotation_name <> ''
),
folded AS (
    SELECT *, lower(regexp_replace(label, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g')) AS plain FROM named
),
paired AS (
    SELECT project, span_id, name, arg_max(plain, ord) FILTER (human) AS person,
        arg_max(plain, ord) FILTER (NOT human) AS machine
    FROM folded WHERE plain <> '' GROUP BY ALL HAVING person IS NOT NULL AND machine IS NOT NULL
),
machine_counts AS (
    SELECT project, name, machine AS person, count(*) AS n FROM paired GROUP BY ALL
),
totals AS (
    SELECT project, name, count(*) AS pairs, count(*) FILTER (person = machine) AS agreed, coalesce(sum(n), 0) AS chance
    FROM paired LEFT JOIN machine_counts USING (project, name, person) GROUP BY ALL
)
SELECT project, name, pairs, agreed, (pairs * agreed - chance) / nullif(pairs * pairs - chance, 0) AS kappa FROM totals
