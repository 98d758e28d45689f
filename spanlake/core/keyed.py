"""Joins and aggregations that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MATCHED = "matched"
# Use several salts per task to smooth out uneven hash distribution.
_SALTS_PER_TASK = 16


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Column | str = "ord",
) -> DataFrame:
    """Return one row per key, with `columns` taken from the row with the highest `order_by` value.

    Uses an aggregate so that duplicates of a hot key are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), order_by).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of a join come directly
    from a shuffle. A table that was just grouped by the join keys does not, so a single task would
    process the hot key. Adding a hash of the keys to the join keys forces a shuffle on both sides.
    Spark still broadcasts the lookup table instead if it is small enough.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined_df.drop("_hash")


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other_df`. Null keys never match."""
    lookup_df = other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup_table(df, lookup_df, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def filter_matching_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return join_lookup_table(df, other_df.select(*keys).distinct(), keys, "left_semi")


def salted_filter_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str, salt_col: str
) -> DataFrame:
    """Run a salted `left_semi` or `left_anti` join that handles skew without AQE, which streaming disables.

    Rows are salted by a hash of `salt_col`. Each key in `other_df` is replicated only for the salts it occurs with.
    With `left`, one join returns both matched and unmatched rows, with `MATCHED` set to true or null.
    """
    num_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(num_salts)))
    matched_keys_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(other_df, list(keys), "left_semi")
    )
    return join_lookup_table(
        salted_df,
        matched_keys_df.withColumn(MATCHED, F.lit(True)),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `size` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.where(F.col(rank_col) <= size).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def total(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
