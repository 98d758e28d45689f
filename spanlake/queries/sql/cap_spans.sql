-- What caps of 100,000 and 100 spans cut off per project.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY ord) AS place FROM spans
),
capped AS (
    SELECT *, max(place) OVER (PARTITION BY project, trace_id) AS trace_end, unnest([100000, 100]::BIGINT[]) AS cap
    FROM ranked
)
SELECT cap, project, count(*) FILTER (place <= cap) AS kept, count(*) FILTER (place > cap) AS dropped,
    max(ord) FILTER (place <= cap) AS last_ord, bool_or(place > cap) AS truncated,
    count(DISTINCT trace_id) FILTER (place <= cap AND trace_end > cap) AS split_traces
FROM capped GROUP BY cap, project
