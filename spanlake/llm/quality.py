"""Filter out low-quality documents with a short-circuiting rule cascade, using only Spark SQL expressions.

A document is rejected by the first rule it fails, and later rules are skipped. Ordering rules by
rejection rate per unit cost minimizes the work, so both are first measured on a sample. The order
affects the runtime and which rule is reported, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.llm.corpus import sample_texts, text_or_empty, select_texts

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
# Timings below this are indistinguishable from job startup noise.
_MIN_SECONDS = 0.001


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]++"), 0)


def count_characters(text: Column, character_class: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, character_class + "++", ""))
    ).cast("long")


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a repeated n-gram of `WINDOW_WORDS` words, including its first occurrence.

    Most texts have no repeated n-gram. A hash check rules those out, so n-grams are only sorted for the rest.
    """

    def count_repeats(words: Column) -> Column:
        def map_ngrams(func: Callable[[Column, list[Column]], Column]) -> Column:
            starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
            return F.transform(
                starts,
                lambda i: func(
                    i, [words[i + offset] for offset in range(WINDOW_WORDS)]
                ),
            )

        hashes = map_ngrams(lambda _, ngram: F.xxhash64(*ngram))
        ngrams = map_ngrams(
            lambda i, ngram: F.struct(
                F.concat_ws(" ", *ngram).alias("words"), i.alias("start")
            )
        )
        return (
            F.when(F.size(words) <= WINDOW_WORDS, 0)
            .when(count_duplicates(hashes) == 0, 0)
            .otherwise(
                let(
                    let(F.sort_array(ngrams), _repeated_window_starts),
                    _count_covered_words,
                )
            )
        )

    return let(all_words, count_repeats).cast("long")


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = F.get(ordered, i - 1)
        next_ngram = F.get(ordered, i + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")


class Rule(NamedTuple):
    """A named predicate that is true for texts to reject. Its input is never null."""

    name: str
    rejects: Callable[[Column], Column]


def _char_ratio_above(
    character_class: str, threshold: float
) -> Callable[[Column], Column]:
    return lambda text: count_characters(text, character_class) > threshold * F.length(
        text
    )


def _has_repeated_words(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: _is_too_repetitive(count_repeated_words(words), F.size(words)),
    )


def _has_repeated_lines(text: Column) -> Column:
    return let(
        non_blank_lines(text), lambda lines: 2 * count_duplicates(lines) > F.size(lines)
    )


BASE_RULES = (
    Rule(
        "too_few_words",
        lambda text: ~text.rlike(
            rf"\A(?:[{_WHITESPACE}]*+[^{_WHITESPACE}]++){{{MIN_WORDS}}}"
        ),
    ),
    Rule("repeated_words", _has_repeated_words),
)
STYLE_RULES = (
    Rule("symbols", _char_ratio_above(_SYMBOL, 0.04)),
    Rule("capitals", _char_ratio_above(r"\p{Lu}", 0.3)),
    Rule("digits", _char_ratio_above("[0-9]", 0.5)),
    Rule("repeated_lines", _has_repeated_lines),
)
RULES = BASE_RULES + STYLE_RULES


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and runtime, measured on a sample."""

    rule: Rule
    selectivity: float
    seconds: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 500
) -> list[RuleEstimate]:
    """Profile each rule separately on about `sample_size` documents, subtracting the baseline job overhead."""
    sample = sample_texts(docs, sample_size).cache()

    def profile(predicate: Column) -> tuple[float, float]:
        rate_df = sample.agg(F.avg(F.when(predicate, 1).otherwise(0)))
        start_time = time.perf_counter()
        return rate_df.first()[0] or 0.0, time.perf_counter() - start_time

    try:
        overhead = min(profile(F.col("text") == "")[1] for _ in range(2))
        results = [(rule, *profile(rule.rejects(F.col("text")))) for rule in rules]
    finally:
        sample.unpersist()
    return [
        RuleEstimate(rule, rate, max(seconds - overhead, _MIN_SECONDS))
        for rule, rate, seconds in results
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost. On ties (e.g. no rejections), the cheaper comes first."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.selectivity / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.rejects(text), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns.

    Rows are evaluated independently, so null or duplicate ids have no effect and duplicate rows get the same result.
    A null text is treated as empty, so it fails the minimum word count. Long texts are not truncated.
    """
    return docs.where(
        first_failed_rule(
            text_or_empty(), order_rules(estimate_rules(docs, rules))
        ).isNull()
    )


def assess_documents(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Return quality metrics for each row of `docs`, and whether `filter_by_quality` would keep it.

    `base_failed` is the result of `BASE_RULES`, derived from the metrics. Documents that pass are then checked
    against `rules` and marked `kept` if none rejects them. All metrics are 0 for a null or empty text.
    Ids are passed through unchanged, and other columns are ignored.
    """
    text = F.col("text")
    metrics = with_columns_evaluated_once(
        select_texts(docs),
        words=split_words(text),
        n_repeat_words=count_repeated_words(F.col("words")),
    )
    n_words = F.size("words").cast("long")
    base_failed = (n_words < MIN_WORDS) | _is_too_repetitive(
        F.col("n_repeat_words"), n_words
    )
    failed_rule = first_failed_rule(text, order_rules(estimate_rules(docs, rules)))
    return metrics.select(
        "doc_id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_characters(text, _SYMBOL).alias("n_symbols"),
        count_duplicates(non_blank_lines(text)).alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(base_failed, False).otherwise(failed_rule.isNull()).alias("kept"),
    )
