"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

Both corpora are modelled as bags of word n-grams, hashed into buckets. A document's weight is its log-likelihood
ratio under the two models. Adding Gumbel noise and taking the top scores samples without replacement, with probability
proportional to the ratios (Xie et al., "Data Selection for Language Models via Importance Resampling").

Each text is scanned once. Every n-gram hash is then derived from two prefix CRCs (see `prefix_crc`), so n-grams are
never materialised as strings. Logarithms are stored as integer thousandths, so sums are order-independent.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import escape_glob
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    iter_with_memory_release,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from spanlake.llm.corpus import (
    select_unique_texts,
    split_by_candidate_keys,
    select_texts,
    workspace,
)
from spanlake.llm.prefix_crc import PrefixCrcs, CrcShifter
from spanlake.llm.terms import normalise

_SCALE = 1000
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Resampler:
    """Importance resampler over n-grams of 1 to `longest` words, bucketed by CRC-32 modulo `buckets`.

    Samples `percent`% (rounded down) of the documents with at least `min_words` words. The noise depends only on
    the `seed` and the document id. Text is tokenised by `spanlake.llm.terms`.
    """

    longest: int = 2
    buckets: int = 10_000
    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def weigh(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each document's `n_features`, `weight`, `score` and, if it is sampled, its 1-based `rank`.

        Ties are broken by id. Null or empty texts have no features and weight 0; long texts are not truncated.
        Rows with a null id are dropped, and duplicate ids keep the text that sorts last. Every row's `text` in
        `target` is counted; if there is none, the target distribution is uniform over the buckets. Empty `docs`
        gives an empty result, and other columns are ignored.
        """
        with workspace(docs.sparkSession, "resampling") as scratch:
            features = scratch.stage(self.features(select_unique_texts(docs)))
            scored = scratch.stage(
                self._model(features, target).score_features(features)
            )
            ranked, n_candidates = _rank_by_score(
                scored.where(F.col("n_words") >= self.min_words), scratch
            )
            sampled = ranked.where(F.col("rank") <= self.percent * n_candidates // 100)
            return checkpoint(scored.join(sampled, "doc_id", "left").drop("n_words"))

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows of the documents sampled by `weigh`, with all their columns."""
        sampled = self.weigh(docs, target).where("rank IS NOT NULL").select("doc_id")
        candidates, _ = split_by_candidate_keys(docs, sampled, "doc_id")
        sampled_ids = sampled.toDF("id")
        return candidates.join(
            sampled_ids, docs["doc_id"] == sampled_ids["id"], "left_semi"
        )

    def fit(self, docs: DataFrame, target: DataFrame) -> "ImportanceModel":
        """Fit a model for scoring new documents, counting the features of both corpora as `weigh` does."""
        return self._model(self.features(select_unique_texts(docs)), target)

    def features(self, texts: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `n_words` and feature `buckets`, packed in the smallest unsigned dtype."""
        return texts.mapInArrow(
            self._hash_ngrams, "doc_id bigint, n_words bigint, buckets binary"
        )

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def _hash_ngrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shifter = CrcShifter()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words = normalise(batch["text"])
            starts = words.starts[:-1]
            ends = words.starts[1:] - 1
            n_words = np.diff(words.firsts)
            prefix_crcs = PrefixCrcs(words.content, shifter)
            start_crcs = prefix_crcs.prefixes(starts)
            end_crcs = prefix_crcs.prefixes(ends)

            ngrams_per_word = np.minimum(
                np.repeat(words.firsts[1:], n_words) - np.arange(len(starts)),
                self.longest,
            )
            first_word = np.repeat(np.arange(len(starts)), ngrams_per_word)
            last_word = concat_ranges(np.arange(len(starts)), ngrams_per_word)
            crcs = prefix_crcs.between(
                start_crcs[first_word],
                end_crcs[last_word],
                ends[last_word] - starts[first_word],
            )
            buckets = (crcs % self.buckets).astype(self.bucket_type)
            doc_buckets = from_byte_buffer(
                buckets.view(np.uint8),
                lengths_to_offsets(ngrams_per_word)[words.firsts] * buckets.itemsize,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": n_words, "buckets": doc_buckets}
            )

    def histogram(self, features: DataFrame) -> np.ndarray:
        """Count the features in each bucket. Tasks pre-aggregate per bucket, so frequent words cause no skew."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in iter_with_memory_release(batches):
                counts += np.bincount(
                    to_byte_buffer(batch["buckets"])[0].view(self.bucket_type),
                    minlength=self.buckets,
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial_counts = features.select("buckets").mapInArrow(
            count_buckets, "bucket bigint, features bigint"
        )
        buckets, counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        histogram = np.zeros(self.buckets)
        histogram[buckets.to_numpy()] = counts.to_numpy()
        return histogram

    def _model(self, features: DataFrame, target: DataFrame) -> "ImportanceModel":
        target_features = self.features(
            select_texts(target.select(F.lit(0).alias("doc_id"), "text"))
        )
        return ImportanceModel(
            self, self.histogram(features), self.histogram(target_features)
        )


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Feature counts of the `source` and `target` corpora for each bucket of a `resampler`.

    Counts are additive, so the model can be updated incrementally without re-reading earlier batches.
    """

    resampler: Resampler
    source: np.ndarray
    target: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        row = spark.read.parquet(escape_glob(str(folder))).first().asDict()
        source, target = (np.array(row.pop(name)) for name in ("source", "target"))
        return cls(Resampler(**row), source, target)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the settings and the counts to a new folder."""
        row = asdict(self.resampler) | {"source": self.source, "target": self.target}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(str(folder))

    def extended(self, docs: DataFrame) -> Self:
        """Return a model with `docs` added to the source counts. Documents are not deduplicated across batches."""
        features = self.resampler.features(select_unique_texts(docs))
        return replace(self, source=self.source + self.resampler.histogram(features))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features`, `weight` and `score` for each row of a table or stream.

        There is no shuffle, so duplicate rows are each scored. To keep sampling at the rate of `weigh`, filter for
        scores above the lowest one it sampled. Null or empty texts have weight 0, and a null id gives a null score.
        """
        return self.score_features(self.resampler.features(select_texts(docs)))

    def score_features(self, features: DataFrame) -> DataFrame:
        """Like `score`, but takes the output of `Resampler.features`."""
        sum_weights = partial(
            _sum_feature_weights,
            features.sparkSession.sparkContext.broadcast(self.gains),
            self.resampler.bucket_type,
        )
        weighted = features.mapInArrow(
            sum_weights,
            "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
        )
        return weighted.withColumn(
            "score", F.col("weight") + _gumbel_noise(self.resampler.seed)
        )

    @property
    def gains(self) -> np.ndarray:
        """The log-likelihood ratio of each bucket, with add-one smoothing applied to both corpora."""
        source, target = self.source + 1, self.target + 1
        return np.floor(
            _SCALE * np.log(target * source.sum() / (source * target.sum()))
        ).astype(np.int64)


def _sum_feature_weights(
    gains: Broadcast, bucket_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "buckets", _BATCH_BYTES):
        buffer, offsets = to_byte_buffer(batch["buckets"])
        offsets = offsets // bucket_type.itemsize
        weights = np.diff(
            lengths_to_offsets(gains.value[buffer.view(bucket_type)])[offsets]
        )
        columns = [batch["doc_id"], batch["n_words"], np.diff(offsets), weights]
        yield pa.record_batch(
            columns, names=["doc_id", "n_words", "n_features", "weight"]
        )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def _rank_by_score(
    scored: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, int]:
    """Return each document's global `rank` by score, and the row count. Range partitions are numbered, then offset."""
    order = F.desc("score"), F.asc("doc_id")
    sorted_scores = (
        scored.select("doc_id", "score")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    position_cols = F.spark_partition_id().alias(
        "range"
    ), F.monotonically_increasing_id().alias("number")
    numbered = scratch.stage(sorted_scores.select("doc_id", *position_cols))
    partition_stats = numbered.groupBy("range").agg(
        F.count("*").alias("size"), F.min("number").alias("first")
    )
    partition_stats = partition_stats.toArrow().sort_by("range")
    offsets = lengths_to_offsets(partition_stats["size"].to_numpy())
    partition_offsets = scratch.spark.createDataFrame(
        partition_stats.append_column("offset", pa.array(offsets[:-1], pa.int64()))
    )
    ranked = numbered.join(F.broadcast(partition_offsets), "range").selectExpr(
        "doc_id", "offset + number - first + 1 AS rank"
    )
    return ranked, int(offsets[-1])
