-- Each archived project and what an import would do with it.
WITH files AS (
    SELECT *, regexp_extract(path, '^projects/([^/]+)/', 1) AS project FROM archive_files
),
folders AS (
    SELECT project, count(*) AS files, sum(strlen(content))::BIGINT AS total_bytes,
        max(content) FILTER (path = 'projects/' || project || '/project_metadata.json') AS metadata,
        bool_or(path = 'projects/' || project || '/traces.json') AS traced
    FROM files WHERE project <> '' GROUP BY project
)
SELECT project, files, total_bytes, metadata, status AS ledger_status,
    CASE WHEN NOT traced THEN 'ignore' WHEN status = 'imported' THEN 'skip'
         WHEN status IS NULL THEN 'import' ELSE 'retry' END AS action
FROM folders LEFT JOIN import_ledger USING (project)
