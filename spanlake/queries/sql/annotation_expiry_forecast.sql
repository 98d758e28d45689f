-- The annotated spans that pass the age limit on each day from 2024-02-15 on.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
daily AS (
    SELECT project, make_timestamp(epoch_us(start_time))::DATE + 31 AS expiry_date,
        count(DISTINCT span_id) AS expiring_spans, count(*) AS expiring_annotations
    FROM current_spans JOIN feedback USING (project, span_id)
    WHERE annotator_kind = 'HUMAN' AND start_time >= TIMESTAMPTZ '2024-01-15 00:00:00+00' GROUP BY ALL
)
SELECT *, (sum(expiring_spans) OVER (PARTITION BY project ORDER BY expiry_date))::BIGINT AS cumulative_spans FROM daily
