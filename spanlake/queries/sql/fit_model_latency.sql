-- The least-squares fit of latency on prompt and completion tokens, per model.
WITH current_spans AS (
    SELECT * FROM spans WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, span_id ORDER BY ord DESC) = 1
),
calls AS (
    SELECT model, prompt_tokens::DOUBLE AS p, completion_tokens::DOUBLE AS c,
        (epoch_us(end_time) - epoch_us(start_time)) / 1000 AS ms
    FROM current_spans
    WHERE span_kind = 'LLM' AND status_code IS DISTINCT FROM 'ERROR' AND end_time > start_time
        AND model IS NOT NULL AND prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL
),
fits AS (
    SELECT model, var_pop(p) * var_pop(c) - covar_pop(p, c) ** 2 AS determinant,
        (covar_pop(p, ms) * var_pop(c) - covar_pop(c, ms) * covar_pop(p, c)) / determinant AS per_prompt,
        (covar_pop(c, ms) * var_pop(p) - covar_pop(p, ms) * covar_pop(p, c)) / determinant AS per_completion,
        avg(ms) - per_prompt * avg(p) - per_completion * avg(c) AS base
    FROM calls GROUP BY model HAVING count(*) >= 10 AND determinant > 1e-12 * var_pop(p) * var_pop(c)
)
SELECT model, count(*) AS calls, base AS base_ms, per_prompt AS ms_per_prompt_token,
    per_completion AS ms_per_completion_token,
    sqrt(avg((ms - base - per_prompt * p - per_completion * c) ** 2)) AS rmse_ms
FROM calls LEFT JOIN fits USING (model) GROUP BY ALL
