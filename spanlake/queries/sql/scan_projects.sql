-- The project folders that hold a traces file, with the size of each file that an import would read.
SELECT split_part(path, '/', 2) AS project,
       max(strlen(content)) FILTER (regexp_full_match(path, 'projects/[^/]+/traces\.json')) AS traces_bytes,
       max(strlen(content)) FILTER (regexp_full_match(path, 'projects/[^/]+/evaluations\.json')) AS evaluations_bytes,
       max(strlen(content)) FILTER (regexp_full_match(path, 'projects/[^/]+/annotations\.json')) AS annotations_bytes,
       count(*) FILTER (NOT regexp_full_match(
           path, 'projects/[^/]+/(traces|evaluations|annotations|project_metadata)\.json')) AS stray_files
FROM archive_files
WHERE regexp_matches(path, '^projects/[^/]+/')
GROUP BY 1
HAVING traces_bytes IS NOT NULL
