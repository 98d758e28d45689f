-- Bursts of requests, split by more than 30 minutes of silence.
WITH requests AS (
    SELECT DISTINCT project, session_id, span_id, start_time FROM spans
    WHERE parent_id IS NULL AND session_id IS NOT NULL AND span_id IS NOT NULL AND start_time IS NOT NULL
),
spaced AS (
    SELECT *, epoch_us(start_time)
        - lag(epoch_us(start_time)) OVER (PARTITION BY project, session_id ORDER BY start_time) AS silence
    FROM requests
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY project, session_id ORDER BY start_time) AS burst
    FROM spaced
)
SELECT project, session_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS requests
FROM numbered GROUP BY project, session_id, burst
