-- One row per trace.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
judged AS (
    SELECT project, span_id, bool_or(annotator_kind IS DISTINCT FROM 'HUMAN') AS evaluated,
        bool_or(annotator_kind = 'HUMAN') AS annotated
    FROM feedback GROUP BY ALL
)
SELECT project, trace_id, count(*) AS span_count, count(*) FILTER (status_code = 'ERROR') AS error_spans,
    min(start_time) AS start_time, max(end_time) AS end_time,
    sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::BIGINT AS total_tokens,
    first(name ORDER BY ord) FILTER (parent_id IS NULL) AS root_name,
    count(*) FILTER (evaluated) AS evaluated_spans, count(*) FILTER (annotated) AS annotated_spans
FROM current_spans LEFT JOIN judged USING (project, span_id) WHERE trace_id IS NOT NULL GROUP BY project, trace_id
