"""Cluster error messages into recurring causes by extracting their templates.

Ids, numbers, addresses and quoted values are masked first. Ordinary words can also be variables, as in
`matched term: <word>`. These are detected without pairwise comparison: each template gets one leave-one-out
hash per word, and a hash shared by enough templates identifies a variable word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import checkpoint
from spanlake.functions import json_values as js
from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.functions.text import has_text, strip
from spanlake.operators.spans import get_latest_spans

WILDCARD = "<*>"
# Minimum number of templates that must differ only in one word for that word to count as a variable.
MIN_VARIANTS = 3
# Minimum number of other fixed words, so that `Connection refused` and `Connection closed` are not merged.
MIN_FIXED_WORDS = 4

_VARIABLE_PATTERN = "|".join(
    (
        r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+"|`[^`\n]*+`)""",
        r"(?<!\w)\w++://\S++",
        r"(?<![\w@.:/-])(?=[\w@.:/-]*?[\d@])-?\w++(?:[@.:/-]++\w++)*+",
        r"(?<!\w)[0-9a-fA-F]{8,}+(?!\w)",
    )
)


def extract_error_messages(spans_df: DataFrame, task_runs_df: DataFrame) -> DataFrame:
    """Return the `origin`, `owner` and `message` of each failed span and task run that has an error message."""
    with_message_df = spans_df.withColumn(
        "message", F.when(F.upper("status_code") == "ERROR", F.col("status_message"))
    )
    span_errors_df = get_latest_spans(with_message_df, "message").selectExpr(
        "'span' AS origin", "project AS owner", "message"
    )
    run_error = let(
        js.parse_object(F.col("run"))["error"],
        lambda node: F.when(js.type_of(node) != "boolean", js.as_text(node)),
    )
    run_errors_df = with_columns_evaluated_once(
        task_runs_df, message=run_error
    ).selectExpr("'run'", "dataset_id", "message")
    return span_errors_df.union(run_errors_df).where(has_text(F.col("message")))


def mask_variables(message: Column) -> Column:
    """Replace ids, numbers, addresses and quoted values with the wildcard, and collapse whitespace."""
    return strip(
        F.regexp_replace(
            F.regexp_replace(message, f"(?U){_VARIABLE_PATTERN}", WILDCARD),
            r"(?U)\s+",
            " ",
        )
    )


def generalize_templates(templates_df: DataFrame) -> DataFrame:
    """Map each distinct `masked` text that has a variable word to a `template` with that word replaced by the wildcard."""
    words = F.split("masked", " ")
    digest = F.unhex(F.sha2("masked", 256))
    word_hashes = F.transform(words, lambda word, pos: F.xxhash64(word, pos))
    template_hash = F.aggregate(
        word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    candidates_df = templates_df.where(
        F.size(F.array_remove(words, WILDCARD)) > MIN_FIXED_WORDS
    )
    # Carry a digest on the exploded rows instead of the text, which may be long.
    leave_one_out_df = (
        with_columns_evaluated_once(candidates_df, digest=digest, whole=template_hash)
        .select("digest", "whole", F.posexplode(words).alias("at", "word"))
        .selectExpr("digest", "at", "whole ^ xxhash64(word, at) AS rest")
    )
    frequent_hashes_df = (
        leave_one_out_df.groupBy("rest", "at")
        .count()
        .where(F.col("count") >= MIN_VARIANTS)
    )
    most_variable_pos = F.expr("max(struct(count, at)).at AS gap")
    positions_df = (
        join_lookup_table(leave_one_out_df, frequent_hashes_df, ["rest", "at"], "inner")
        .groupBy("digest")
        .agg(most_variable_pos)
    )

    template_words = F.transform(
        words, lambda word, pos: F.when(pos == F.col("gap"), WILDCARD).otherwise(word)
    )
    matched_df = templates_df.withColumn("digest", digest).join(positions_df, "digest")
    return matched_df.select(
        "masked", F.array_join(template_words, " ").alias("template")
    )


def cluster_errors(messages_df: DataFrame) -> DataFrame:
    """Return one row per cause with its template, occurrence counts, project and dataset counts, and an example."""
    message_counts_df = messages_df.groupBy("message", "origin", "owner").count()
    masked_df = checkpoint(
        message_counts_df.withColumn("masked", mask_variables(F.col("message")))
    )
    templated_df = join_lookup_table(
        masked_df,
        generalize_templates(masked_df.select("masked").distinct()),
        ["masked"],
    )
    causes_df = templated_df.groupBy(
        F.expr("coalesce(template, masked) AS template")
    ).agg(
        F.expr("sum(count) AS occurrences"),
        F.expr("sum(if(origin = 'span', count, 0)) AS failed_spans"),
        F.expr("sum(if(origin = 'run', count, 0)) AS failed_runs"),
        F.expr("count(DISTINCT message) AS distinct_messages"),
        F.expr("count(DISTINCT if(origin = 'span', owner, NULL)) AS projects"),
        F.expr("count(DISTINCT if(origin = 'run', owner, NULL)) AS datasets"),
        F.expr("min(message) AS example_message"),
    )
    return causes_df.selectExpr("substr(sha2(template, 256), 1, 16) AS cause_id", "*")
