"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns, whatever their names, and update `n_chars` when the text changes. Empty input
produces empty output, null text is treated as empty, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from spanlake.core.scratch import resolve_output_dir
from spanlake.llm import packing, quality, secret_scan
from spanlake.llm.line_dedup import LineIndex
from spanlake.llm.lsh_forest import LshForest
from spanlake.llm.queries import END_ID, PAD_ID, TOKENIZER_FILE, read_table
from spanlake.llm.tokenizing import tokenizer_path


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones. Each row is evaluated independently."""
    return quality.filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents. Rows are deduplicated by id; null ids are kept."""
    return LineIndex.empty(spark).insert(docs).clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows are deduplicated by id; null ids are kept."""
    return LshForest().drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs,
        secret_scan.SecretScanner.train(secret_scan.generate_labelled_samples(docs)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document with a non-null id into training sequences, deduplicating by id."""
    return packing.build_training_sequences(
        docs, tokenizer_path(TOKENIZER_FILE), END_ID, PAD_ID
    )


STAGES = [
    ("quality_rules", filter_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed training sequences.

    Each stage's result is written as Parquet to `<output>/<stage>` and read back as the next stage's input.
    If `output` is omitted, a new directory under `spark.checkpoint.dir` is used.
    """
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_dir.stage(stage(spark, docs, sf_dir), name)
    return docs
