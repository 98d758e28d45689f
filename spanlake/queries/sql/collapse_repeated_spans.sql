-- The spans that were delivered more than once.
SELECT project, span_id, count(*) AS copies,
    count(DISTINCT (trace_id, parent_id, name, span_kind, start_time, end_time, status_code, status_message,
                    session_id, model, prompt_tokens, completion_tokens, attributes)) AS versions,
    min(ord) AS first_ord, max(ord) AS kept_ord,
    last(end_time ORDER BY ord) AS end_time, last(status_code ORDER BY ord) AS status_code
FROM spans WHERE span_id IS NOT NULL GROUP BY project, span_id HAVING count(*) > 1
