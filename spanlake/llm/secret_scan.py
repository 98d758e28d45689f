"""Detect and redact credentials, using regexes for known formats and a randomness score for other keys.

Two second-order character Markov models are trained on labelled samples, one on random strings and
one on ordinary identifiers. A long run of key characters is reported when its log-likelihood ratio, in
bits per character, reaches a threshold in favour of the random model. Words in a path or name can mask
an embedded key, so the segments between such words are also scored.

Some strings are never scored, because they are not keys however random they look: separator lines and
underlines, runs with few distinct letters or digits, and UUIDs. A UUID assigned to a keyword such as
`token` is still detected by the assignment pattern.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spanlake.llm.arrays import iter_with_memory_release
from spanlake.llm.corpus import (
    sample_texts,
    text_or_empty,
    select_texts,
    with_updated_text,
)

# Tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_KEYWORD = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT = re.compile(
    _KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_MIN_RANDOM_LENGTH = 16
_CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{_MIN_RANDOM_LENGTH},}}")
_UUID = "(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
_SEPARATOR_RUN_OR_UUID = re.compile("[+/_-]{3,}|" + _UUID, re.IGNORECASE | re.ASCII)
# Only about 1 in 1,000 random 16-digit hex strings has fewer distinct characters.
_MIN_DISTINCT_CHARS = 7
_PART = re.compile("[A-Za-z0-9+]+")
# Shorter parts of a key are too often misclassified as words.
_MIN_WORD_LENGTH = 4

# The models' alphabet, grouped by character class. `^` is the start-of-string padding.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "/_-",
    "+",
    "^",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CODE_TO_CLASS = np.repeat(np.arange(len(_CHAR_CLASSES)), list(map(len, _CHAR_CLASSES)))
_BYTE_TO_CODE = np.array([_ALPHABET.find(chr(byte)) for byte in range(128)])
# Smoothing: the pseudo-count of the lower-order model, and the fixed interpolation weight of the class model.
_PRIOR_WEIGHT = 20
_CLASS_SHARE = 0.25

# Words that are common in source code and paths, regardless of the corpus language.
_CODE_WORDS = """
    access account add api application array async auth buffer build by cache callback check class client column
    config connection content context count create current data default delete document element error event exception
    factory field file filter format from get group handler header http id image index input instance item java json
    key length library link list load local manager map max message method model module name network node number
    object option output package page parse path private project property proxy public query queue read request
    response result row security server service session set size source status stream string system table test text
    thread time to type update url user util value version view window with worker write
""".split()

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A secret at code point offsets [`start`, `end`). An assignment spans from its keyword to the end of its value."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector. `log_ratio[a, b, c]` is log2 of P(c | ab) in random strings over P(c | ab) in identifiers."""

    log_ratio: np.ndarray
    min_bits_per_character: float = 0.75

    @classmethod
    def train(cls, samples: DataFrame) -> Self:
        """Fit both models on rows with a `sample` string and an `is_random` label.

        Characters outside the key alphabet are ignored, as are rows with a null in either column.
        Only character trigram counts are collected to the driver, regardless of the number of samples.
        """
        padded = F.concat(
            F.lit("^^"), F.regexp_replace("sample", "[^A-Za-z0-9+/_-]", "")
        )
        trigrams = F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1)).alias(
            "triple"
        )
        grouped = (
            samples.where("is_random IS NOT NULL")
            .select("is_random", trigrams)
            .groupBy("is_random", "triple")
        )
        observed = grouped.count().toArrow().to_pydict()
        counts = np.zeros((2, *[len(_ALPHABET)] * 3))
        counts[
            np.array(observed["is_random"], int),
            *_encode_chars("".join(observed["triple"])).reshape(-1, 3).T,
        ] = observed["count"]
        return cls(
            np.log2(
                _estimate_trigram_probabilities(counts[1])
                / _estimate_trigram_probabilities(counts[0])
            ).astype(np.float32)
        )

    def bits_per_character(self, candidate: str) -> float:
        """Return the mean log-likelihood ratio per character of a non-empty string of key characters."""
        codes = _encode_chars("^^" + candidate)
        return float(
            self.log_ratio[codes[:-2], codes[1:-1], codes[2:]].mean(dtype=np.float64)
        )

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return the secrets in `text`, sorted by start and kind. Random strings within a pattern match are omitted.

        With `values_only`, the span of an assignment covers only the assigned value.
        """
        assignments = _ASSIGNMENT.finditer(text)
        group = 1 if values_only else 0
        spans = [
            Span("assign", *match.span(group))
            for match in assignments
            if len(match[1]) >= _MIN_ASSIGNED_LENGTH
        ]
        for candidate in _CANDIDATE.finditer(text):
            spans += [
                Span("access", *match.span())
                for match in _ACCESS_KEY.finditer(text, *candidate.span())
            ]
            spans += [
                Span("hex", *match.span())
                for match in _HEX.finditer(text, *candidate.span())
            ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for candidate in _CANDIDATE.finditer(
            _SEPARATOR_RUN_OR_UUID.sub(lambda match: " " * len(match[0]), text)
        ):
            spans += [
                span
                for span in self._random_spans(candidate)
                if not covered[span.start : span.end].all()
            ]
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _random_spans(self, candidate: re.Match[str]) -> Iterator[Span]:
        """Yield the whole candidate if it scores as random, otherwise the random segments between its words."""
        if self._is_random(candidate[0]):
            yield Span("random", *candidate.span())
            return
        for is_word, group in groupby(
            _PART.finditer(candidate.string, *candidate.span()),
            lambda part: self._is_word(part[0]),
        ):
            parts = list(group)
            start, end = parts[0].start(), parts[-1].end()
            if not is_word and self._is_random(candidate.string[start:end]):
                yield Span("random", start, end)

    def _is_random(self, candidate: str) -> bool:
        is_eligible = (
            len(candidate) >= _MIN_RANDOM_LENGTH
            and len(set(filter(str.isalnum, candidate))) >= _MIN_DISTINCT_CHARS
        )
        return (
            is_eligible
            and self.bits_per_character(candidate) >= self.min_bits_per_character
        )

    def _is_word(self, part: str) -> bool:
        return len(part) >= _MIN_WORD_LENGTH and self.bits_per_character(part) < 0


def generate_labelled_samples(
    docs: DataFrame, sample_size: int = 1000, per_class: int = 24_000
) -> DataFrame:
    """Generate about `per_class` synthetic training strings per label, for corpora without labelled samples.

    Identifiers follow common naming conventions, using words from about `sample_size` documents and common source
    code words. Random strings are hash digests in the encodings typically used for keys.
    """
    spark = docs.sparkSession
    prose_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/-])[A-Za-z][a-z]{0,30}(?![\w+/-])"), 0
    )
    sample_indices = F.sequence(F.lit(1), F.lit(max(1, per_class // 2 // sample_size)))
    prose_identifiers = (
        sample_texts(docs, sample_size)
        .select(F.xxhash64("text").alias("seed"), prose_words.alias("words"))
        .where("size(words) > 0")
        .select(
            F.explode(
                F.transform(
                    sample_indices,
                    lambda i: _generate_identifier(
                        F.col("words"), F.xxhash64("seed", i)
                    ),
                )
            )
        )
    )
    code_identifiers = spark.range(per_class // 2).select(
        _generate_identifier(F.lit(_CODE_WORDS), F.xxhash64("id"))
    )
    identifiers = (
        prose_identifiers.union(code_identifiers)
        .toDF("sample")
        .withColumn("is_random", F.lit(False))
    )
    return identifiers.union(
        spark.range(per_class).select(
            _generate_random_string(F.xxhash64("id")), F.lit(True)
        )
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's `doc_id` and the `spans` (kind, start, end) of all secrets in its text.

    Rows are scanned independently and in full, so null and duplicate ids pass through, and empty input gives
    an empty result. Null or empty texts have no spans. Other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id",
        _make_prefiltered_udf(scanner.spans, [], _SPANS_TYPE)(F.col("text")).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with one placeholder, keeping all rows and columns.

    Only the value of an assignment is redacted. Rows without secrets, including null or empty texts, are unchanged.
    Ids are ignored.
    """

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for span in scanner.spans(text, values_only=True):
            if span.start >= cursor:
                segments.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return placeholder.join([*segments, text[cursor:]]) if segments else None

    return with_updated_text(
        docs, docs, _make_prefiltered_udf(redact, None, pa.string())(text_or_empty())
    )


def _make_prefiltered_udf(
    scan: Callable[[str], Any], default: Any, return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Build a UDF that calls `scan` on texts containing a keyword or candidate key, and returns `default` otherwise."""

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            scan_mask = pc.match_substring_regex(
                texts, f"{_KEYWORD}|{_CANDIDATE.pattern}"
            ).to_pylist()
            yield pa.array(
                [
                    scan(texts[i].as_py()) if needs_scan else default
                    for i, needs_scan in enumerate(scan_mask)
                ],
                return_type,
            )

    return F.arrow_udf(scan_batches, from_arrow_type(return_type))


def _encode_chars(characters: str) -> np.ndarray:
    return _BYTE_TO_CODE[np.frombuffer(characters.encode("ascii"), np.uint8)]


def _estimate_trigram_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b), backing off to P(c | b) and then to a character-class model that covers unseen words."""
    bigram_counts = trigram_counts.sum(axis=0)
    membership = np.eye(len(_CHAR_CLASSES))[_CODE_TO_CLASS]
    class_bigram_counts = membership.T @ bigram_counts @ membership + 1
    class_transitions = (
        class_bigram_counts
        / class_bigram_counts.sum(axis=1, keepdims=True)
        / membership.sum(axis=0)
    )
    estimate = class_estimate = class_transitions[
        np.ix_(_CODE_TO_CLASS, _CODE_TO_CLASS)
    ]
    for counts in (bigram_counts, trigram_counts):
        estimate = (counts + _PRIOR_WEIGHT * estimate) / (
            counts.sum(axis=-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return (1 - _CLASS_SHARE) * estimate + _CLASS_SHARE * class_estimate


def _random_choice(options: Column, seed: Column) -> Column:
    return options[F.pmod(seed, F.size(options)).cast("int")]


def _generate_identifier(words: Column, seed: Column) -> Column:
    parts = [
        F.lower(_random_choice(words, F.xxhash64(seed, F.lit(i)))) for i in range(3)
    ]
    capitalised = [F.initcap(part) for part in parts]
    number = F.pmod(F.xxhash64(seed), F.lit(10**16)).cast("string")
    styles = F.array(
        F.concat(*parts),
        F.upper(F.concat(*parts)),
        F.concat(*capitalised),
        F.concat(parts[0], *capitalised[1:]),
        F.concat_ws("_", *parts),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("-", *parts, F.substring(number, 1, 4), F.substring(number, 5, 2)),
        F.concat_ws(
            "/", parts[0], F.concat(parts[1], F.substring(number, 1, 1)), capitalised[2]
        ),
        number,
        F.format_string("__%s%s__", *parts[:2]),
        F.format_string("_%s__%s_%s", capitalised[0], *parts[1:]),
        F.format_string("--%s-%s", *parts[:2]),
        F.format_string("/%s/%s+%s/", *parts),
    )
    return _random_choice(styles, seed)


def _generate_random_string(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    url_safe = F.translate(base64, "+/", "-_")
    base62 = F.translate(base64, "+/", "")
    encodings = F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    )
    return F.substring(_random_choice(encodings, seed), 1, 32)
