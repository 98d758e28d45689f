"""Schema conventions and helpers shared by all corpus operators.

Documents are rows with an integer `doc_id` and a `text`. A null text is treated as empty. Other columns
are ignored or passed through unchanged, regardless of their names.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.session import temporary_settings

_STEP_CONF = {
    # Each step materializes its output as a table, so its shuffle files are not needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default of 10,000 documents per batch uses far more off-heap memory than the tasks need.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
# Caps the Bloom filter at 16 MiB.
_MAX_PREFILTER_WORDS = 2**20


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing a null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate on `key`, keeping the row whose `content_col` sorts last. Rows with a null key are all kept.

    The duplicate check reads only the key column, so full rows are not shuffled when keys are already unique.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if non_null_df.select(key).groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(
        row_struct, F.struct(content_col, row_struct.cast("string"))
    ).alias("row")
    return (
        non_null_df.groupBy(key)
        .agg(max_row)
        .select("row.*")
        .union(df.where(F.col(key).isNull()))
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, drop rows with a null id, and deduplicate by id."""
    return deduplicate_by_id(select_texts(docs).where("doc_id IS NOT NULL"))


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample the texts of about `size` documents by row hash, returning at most `2 * size` rows."""
    texts = select_texts(docs)
    return texts.where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, texts.count()))) < size
    ).limit(2 * size)


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    This avoids shuffling every row for a join on only a few keys. The prefilter is a bounded-size Bloom filter, stored
    as a table of 64-bit words. It saturates at tens of millions of keys, and its false positive rate keeps rising from there.
    """
    num_words = min(_MAX_PREFILTER_WORDS, keys_df.count() // 4 + 1)

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value.cast(keys_df.schema[key].dataType))
        bit_positions = (
            F.shiftrightunsigned(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (52, 58)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return F.pmod(hashed, F.lit(num_words)), first_bit.bitwiseOR(second_bit)

    word, mask = hash_to_word_and_mask(F.col(key))
    bloom_df = F.broadcast(
        checkpoint(
            keys_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
    )
    word, mask = hash_to_word_and_mask(df[key])
    might_contain = (word == bloom_df["word"]) & (
        mask.bitwiseAND(bloom_df["bits"]) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def with_updated_text(df: DataFrame, docs: DataFrame, new_text: Column) -> DataFrame:
    """Select the columns of `docs` from `df`, replacing `text` with `new_text` where the latter is not null.

    If there is an `n_chars` column, it is updated to match.
    """
    updates = {"text": new_text, "n_chars": F.length(new_text)}

    def resolve_column(name: str) -> Column:
        original = docs["`" + name.replace("`", "``") + "`"]
        return (
            F.coalesce(updates[name].cast(docs.schema[name].dataType), original).alias(
                name
            )
            if name in updates
            else original
        )

    return df.select(*map(resolve_column, docs.columns))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchDirectory]:
    """Yield a shared scratch directory for an operator's intermediate tables, and delete it on exit."""
    with temporary_settings(spark, _STEP_CONF), ScratchDirectory(
        spark, purpose
    ) as scratch:
        yield scratch


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint `df` using the same Spark settings as `workspace`."""
    with temporary_settings(df.sparkSession, _STEP_CONF):
        return checkpoint(df)
