-- What an import drops from each project that it newly imports. DuckDB's JSON parser is lenient, so this holds only
-- for files without trailing commas or NaN.
WITH files AS (
    SELECT project, kind, if(list_bool_and([true] || [json_type(item) = 'OBJECT' FOR item IN items]), items, NULL) AS records
    FROM (SELECT split_part(path, '/', 2) AS project, split_part(path, '/', 3)[:-6] AS kind,
                 try(if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), NULL)) AS items
          FROM archive_files WHERE regexp_full_match(path, 'projects/[^/]+/(traces|evaluations|annotations)\.json'))
    WHERE project NOT IN (SELECT project FROM import_ledger WHERE status = 'imported')
), records AS (
    SELECT project, kind, unnest(records) AS record FROM files
), members AS (
    SELECT project, unnest(json_keys(record)) AS key, unnest(json_extract(record, '$.*')) AS value
    FROM records WHERE kind = 'traces'
), imported AS (
    SELECT project, count(*) FILTER (
        key LIKE '%.documents' AND json_type(value) != 'NULL' AND coalesce(
            if(json_type(value) = 'VARCHAR', try(json_type(value ->> '$')), json_type(value)), '') NOT IN ('OBJECT', 'ARRAY')
    ) AS lost_documents
    FROM members GROUP BY project
    HAVING list_has_all(list(DISTINCT key), ['context.span_id', 'context.trace_id', 'name'])
), judged AS (
    SELECT own.project,
           CASE WHEN kind != if((record ->> '/annotator_kind') = 'HUMAN', 'annotations', 'evaluations') THEN 'wrong_file'
                WHEN span_id IS NULL THEN 'no_span'
                WHEN coalesce(record ->> '/annotation_name', '') = '' THEN 'no_name'
                WHEN (record ->> '/result.label') IS NULL AND NOT scored THEN 'no_value'
                ELSE 'usable' END AS fate,
           (record ->> '/result.score') IS NOT NULL AND NOT scored AS bad_score
    FROM (SELECT *, coalesce(json_type(record, '/result.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             OR regexp_full_match(record ->> '/result.score', '-?[0-9]+(\.[0-9]+)?'), false) AS scored
          FROM records WHERE kind != 'traces') AS own
    LEFT JOIN (SELECT DISTINCT project, record ->> '/context.span_id' AS span_id FROM records WHERE kind = 'traces') AS known
        ON known.project = own.project AND span_id = (own.record ->> '/context.span_id')
)
SELECT project, count(fate) AS feedback_records,
       (SELECT count(*) FROM files WHERE files.project = imported.project AND records IS NULL) AS unreadable_files,
       count(*) FILTER (fate = 'wrong_file') AS wrong_file, count(*) FILTER (fate = 'no_span') AS no_span,
       count(*) FILTER (fate = 'no_name') AS no_name, count(*) FILTER (fate = 'no_value') AS no_value,
       count(*) FILTER (fate = 'usable') AS usable, count(*) FILTER (bad_score) AS bad_scores, lost_documents
FROM imported LEFT JOIN judged USING (project)
GROUP BY project, lost_documents
