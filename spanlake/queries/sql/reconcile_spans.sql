-- How the target's spans compare with the source's, per project.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
states AS (
    SELECT project, greatest(count(t.span_id) - 1, 0) AS surplus,
        CASE WHEN count(t.span_id) = 0 THEN 'missing' WHEN count(s.ord) = 0 THEN 'extra'
             WHEN bool_or(s.end_time IS NOT DISTINCT FROM t.end_time
                          AND s.status_code IS NOT DISTINCT FROM t.status_code) THEN 'matched'
             ELSE 'stale' END AS state
    FROM current_spans s FULL JOIN target_spans t USING (project, span_id) GROUP BY project, span_id
    UNION ALL
    SELECT project, 0, 'unkeyed' FROM spans WHERE span_id IS NULL
)
SELECT project, count(*) FILTER (state = 'matched') AS matched, count(*) FILTER (state = 'stale') AS stale,
    count(*) FILTER (state = 'missing') AS missing, count(*) FILTER (state = 'extra') AS extra,
    count(*) FILTER (state = 'unkeyed') AS unkeyed_rows, sum(surplus)::BIGINT AS surplus_rows,
    NOT bool_or(state IN ('missing', 'stale')) AS complete
FROM states GROUP BY project
