-- Distinct finished deliveries per project and hour.
WITH deliveries AS (
    SELECT DISTINCT project, span_id, start_time, end_time, status_code, prompt_tokens, completion_tokens
    FROM spans WHERE span_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT project, to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(start_time))))) AS hour_start,
    count(*) AS deliveries, count(*) FILTER (status_code = 'ERROR') AS errors,
    sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))::BIGINT AS total_tokens,
    max(epoch_us(end_time) - epoch_us(start_time)) AS longest_us
FROM deliveries GROUP BY ALL
