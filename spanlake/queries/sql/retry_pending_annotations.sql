-- The state of every annotation after three tries.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
indexed AS (
    SELECT project, span_id, min(indexed_at) AS indexed_at FROM target_spans GROUP BY ALL
),
tries AS (
    SELECT f.ord, project, span_id, created_at, start_time, indexed_at,
        unnest(['2024-01-20 00:00:00+00', '2024-02-05 00:00:00+00', '2024-02-15 00:00:00+00']::TIMESTAMPTZ[]) AS as_of
    FROM feedback f LEFT JOIN current_spans USING (project, span_id) LEFT JOIN indexed USING (project, span_id)
    WHERE annotator_kind = 'HUMAN' AND span_id IS NOT NULL
),
verdicts AS (
    SELECT *, CASE WHEN epoch_us(as_of) - epoch_us(start_time) > 31 * 86400000000 THEN 'expired'
                   WHEN indexed_at <= as_of THEN 'released' END AS verdict
    FROM tries WHERE created_at IS NULL OR created_at <= as_of
),
settled AS (
    SELECT *, min(as_of) FILTER (verdict IS NOT NULL) OVER (PARTITION BY ord) AS settled_at FROM verdicts
)
SELECT ord, project, span_id, coalesce(max(verdict), 'pending') AS outcome, count(*) AS attempts, settled_at
FROM settled WHERE settled_at IS NULL OR as_of <= settled_at
GROUP BY ord, project, span_id, settled_at
