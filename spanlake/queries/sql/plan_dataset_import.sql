-- What a migration would do with each source dataset.
WITH sized AS (
    SELECT dataset_id, ord, coalesce(nullif(name, ''), dataset_id) AS dataset_name,
        (SELECT count(*) FROM examples e WHERE e.dataset_id = d.dataset_id) AS examples_count,
        (SELECT count(*) FROM experiments x WHERE x.dataset_id = d.dataset_id) AS experiments_count
    FROM datasets d
),
blocked AS (
    SELECT sized.*, CASE WHEN examples_count > 0 THEN coalesce(target_id, nullif(
        first(dataset_id) OVER (PARTITION BY dataset_name, examples_count > 0 ORDER BY ord, dataset_id), dataset_id
    )) END AS blocked_by
    FROM sized LEFT JOIN target_datasets ON name = dataset_name
)
SELECT dataset_id, dataset_name, examples_count,
    CASE WHEN examples_count = 0 THEN 'error' WHEN blocked_by IS NULL THEN 'created' ELSE 'already_exists' END AS status,
    blocked_by, if(status = 'created', 0, experiments_count) AS skipped_experiments
FROM blocked
