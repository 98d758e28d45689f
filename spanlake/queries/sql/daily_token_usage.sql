-- Model calls, errors and tokens per project, day and model.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
daily AS (
    SELECT project, make_timestamp(epoch_us(start_time))::DATE AS day, coalesce(model, 'unknown') AS model,
        count(*) AS calls, count(*) FILTER (status_code = 'ERROR') AS errors,
        sum(coalesce(prompt_tokens, 0))::BIGINT AS prompt_tokens,
        sum(coalesce(completion_tokens, 0))::BIGINT AS completion_tokens,
        count(*) FILTER (prompt_tokens IS NULL AND completion_tokens IS NULL) AS unmetered_calls
    FROM current_spans WHERE span_kind = 'LLM' AND start_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, (prompt_tokens + completion_tokens)
    / nullif(sum(prompt_tokens + completion_tokens) OVER (PARTITION BY project, day), 0) AS token_share
FROM daily
