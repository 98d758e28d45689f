-- The report of a trace export.
WITH listed AS (
    SELECT project, project NOT IN ('', '.', '..') AND NOT contains(project, '/') AS exportable FROM projects
),
span_counts AS (
    SELECT project, true AS exportable, count(*) AS span_rows, count(DISTINCT trace_id) AS traces FROM spans GROUP BY ALL
),
feedback_counts AS (
    SELECT project, true AS exportable, count(*) AS judged, count(*) FILTER (annotator_kind = 'HUMAN') AS human
    FROM feedback SEMI JOIN spans USING (project, span_id) GROUP BY ALL
)
SELECT project, if(exportable, 'exported', 'error') AS status, coalesce(span_rows, 0) AS span_count,
    coalesce(traces, 0) AS trace_count, coalesce(judged - human, 0) AS evaluation_count,
    coalesce(human, 0) AS annotation_count
FROM listed LEFT JOIN span_counts USING (project, exportable) LEFT JOIN feedback_counts USING (project, exportable)
