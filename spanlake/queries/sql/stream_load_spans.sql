-- The latest version of each span once all rows have arrived.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
)
SELECT project, span_id, ord, trace_id, parent_id, name, start_time, end_time, status_code AS status FROM current_spans
