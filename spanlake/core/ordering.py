"""Running aggregates over ordered groups, without sorting an entire group in one task.

A window partitioned by project would send a third of the table to one task. The order column is
an integer that is unique within its group, so its high bits split the group into blocks of bounded
size. Each block gets its own prefix scan, and the block totals are scanned recursively in the same way.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# With 64-bit order values, no window partition exceeds 2**24 rows.
BLOCK_BITS = (16, 24)
_MIN_RANGE_ROWS = 2000
_SAMPLES_PER_RANGE = 50


def with_cumulative_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add an `offset` column with the sum of `weight_col` over the preceding rows in the group."""

    def add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _with_running_aggregate(
        df, group_cols, order_col, weight_col, "offset", F.sum, add, block_bits
    ).fillna(0, ["offset"])


def with_previous_value(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a column with the previous `order_col` value in the group, or null for the first row."""
    return _with_running_aggregate(
        df, group_cols, order_col, order_col, output_col, F.max, F.greatest, BLOCK_BITS
    )


def get_values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], order_col: str, ranks: Sequence[int]
) -> DataFrame:
    """Return the `order_col` value at each 1-based `rank`, for every group that has enough rows.

    Only the blocks that contain a requested rank are shuffled and sorted.
    """
    block_keys = ["_block", *group_cols]
    blocked_df = df.select(
        *group_cols, order_col, F.shiftright(order_col, BLOCK_BITS[0]).alias("_block")
    )
    block_offsets_df = with_cumulative_offset(
        blocked_df.groupBy(*block_keys).count(),
        group_cols,
        "_block",
        "count",
        BLOCK_BITS[1:],
    )
    target_blocks_df = (
        block_offsets_df.withColumn(
            "rank", F.explode(F.lit(list(ranks)).cast("array<bigint>"))
        )
        .withColumn("_place", F.col("rank") - F.col("offset"))
        .where(F.col("_place").between(1, F.col("count")))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys, "rank").orderBy(order_col)
    )
    ranked_df = blocked_df.join(target_blocks_df, block_keys).withColumn(
        "_found", rank_in_block == F.col("_place")
    )
    return ranked_df.where("_found").select(*group_cols, "rank", order_col)


def repartition_by_sampled_range(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition about `row_count` wide rows. `repartitionByRange` would read all columns twice, once to sample."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(1, min(max_partitions, math.ceil(row_count / _MIN_RANGE_ROWS)))
    key = F.struct(*keys)
    sample_df = df.select(*keys).sample(
        min(1.0, _SAMPLES_PER_RANGE * num_partitions / max(row_count, 1)), seed=0
    )
    bounds_expr = f"transform(sequence(0L, {num_partitions - 1}), range -> get(keys, int(range * size(keys) div {num_partitions})))"
    bounds_df = sample_df.agg(
        F.sort_array(F.collect_list(key)).alias("keys")
    ).selectExpr(f"{bounds_expr} AS firsts")
    # Inline the lower bounds of the ranges as a literal. As a column, they would all be copied into every row.
    (bounds_json,) = bounds_df.select(F.to_json("firsts")).first()
    lower_bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), bounds_df.schema["firsts"].dataType)
    )

    def bisect(low: Column, step: Column) -> Column:
        return F.when(F.get(lower_bounds, low + step) <= key, low + step).otherwise(low)

    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    bucketed_df = df.withColumn("_range", F.aggregate(steps, F.lit(0), bisect))
    return bucketed_df.repartitionById(num_partitions, "_range").drop("_range")


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    def aggregate_preceding_rows(partition_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(value_col).over(window)

    if not block_bits:
        return df.withColumn(output_col, aggregate_preceding_rows(group_cols))

    block_col = f"_block_{len(block_bits)}"
    carry_col = f"_carry_{len(block_bits)}"
    block_keys = [block_col, *group_cols]
    blocked_df = df.withColumn(block_col, F.shiftright(order_col, block_bits[0]))
    totals_df = blocked_df.groupBy(*block_keys).agg(
        aggregate(value_col).alias("_total")
    )
    carries_df = _with_running_aggregate(
        totals_df,
        group_cols,
        block_col,
        "_total",
        carry_col,
        aggregate,
        combine,
        block_bits[1:],
    )
    joined_df = blocked_df.join(carries_df.drop("_total"), block_keys)
    return joined_df.withColumn(
        output_col, combine(F.col(carry_col), aggregate_preceding_rows(block_keys))
    ).drop(block_col, carry_col)
