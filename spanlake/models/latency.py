"""Fit a linear regression of each language model's latency on its prompt and completion token counts.

Spark aggregates the calls into ten exact sufficient statistics per model in one pass. Solving in integer
arithmetic makes the singularity check exact and avoids catastrophic cancellation in the residual.
"""

import math
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.times import duration_us
from spanlake.operators.spans import get_latest_spans, is_error

MIN_CALLS = 10

_RESULT_COLUMNS = (
    "base_ms",
    "ms_per_prompt_token",
    "ms_per_completion_token",
    "rmse_ms",
)


def fit_latency(spans_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression per model on its successful calls with token counts, across all projects.

    The results are null if there are fewer than `MIN_CALLS` calls or the token counts are collinear.
    """
    # p and c are the prompt and completion token counts, and t is the latency in microseconds.
    call_struct = F.struct(
        "model",
        F.col("prompt_tokens").alias("p"),
        F.col("completion_tokens").alias("c"),
        duration_us().alias("t"),
    )
    with_call_df = spans_df.withColumn(
        "call", F.when((F.col("span_kind") == "LLM") & ~is_error(), call_struct)
    )
    calls_df = (
        get_latest_spans(with_call_df, "call").select("call.*").dropna().where("t > 0")
    )

    decimal_exprs = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "pct"}
    terms = {
        **decimal_exprs,
        **{
            a + b: f"{decimal_exprs[a]} * {decimal_exprs[b]}"
            for a, b in combinations_with_replacement("pct", 2)
        },
    }
    sums_sql = ", ".join(f"try_sum({term}) AS {name}" for name, term in terms.items())
    model_stats_df = calls_df.groupBy("model").agg(
        F.expr(f"struct(count(*) AS n, {sums_sql}) AS sums")
    )
    fitted_df = model_stats_df.withColumn(
        "fit", F.arrow_udf(_solve_least_squares_batch, "array<double>")("sums")
    )
    return fitted_df.selectExpr(
        "model",
        "sums.n AS calls",
        *(f"fit[{index}] AS {name}" for index, name in enumerate(_RESULT_COLUMNS)),
    )


def _solve_least_squares_batch(sums: pa.Array) -> pa.Array:
    fits = [
        (
            None
            if None in row.values()
            else _solve_least_squares(
                **{name: int(value) for name, value in row.items()}
            )
        )
        for row in sums.to_pylist()
    ]
    return pa.array(fits, pa.list_(pa.float64()))


def _solve_least_squares(
    n: int, p: int, c: int, t: int, pp: int, pc: int, pt: int, cc: int, ct: int, tt: int
) -> list[float] | None:
    """Solve the normal equations with Cramer's rule, scaling the centred sums by n so they remain integers."""
    pp = n * pp - p * p
    pc = n * pc - p * c
    pt = n * pt - p * t
    cc = n * cc - c * c
    ct = n * ct - c * t
    tt = n * tt - t * t
    determinant = pp * cc - pc * pc
    if n < MIN_CALLS or determinant == 0:
        return None
    prompt_numerator = pt * cc - ct * pc
    completion_numerator = ct * pp - pt * pc
    intercept = (t * determinant - prompt_numerator * p - completion_numerator * c) / (
        n * determinant
    )
    mse = (tt * determinant - prompt_numerator * pt - completion_numerator * ct) / (
        n * n * determinant
    )
    results_us = (
        intercept,
        prompt_numerator / determinant,
        completion_numerator / determinant,
        math.sqrt(mse),
    )
    return [value / 1000 for value in results_us]
