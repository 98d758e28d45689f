"""Score documents for toxicity with a weighted k-nearest-neighbours (k-NN) classifier.

Texts are TF-IDF vectors over *markers*: terms that are far more frequent in toxic examples than in clean ones.
Toxicity depends on only a few words, so using the full vocabulary would match examples by topic instead.
Neighbours are found by exact cosine similarity in a `BlockMaxIndex`, and each vote is weighted by its squared cosine.

The toxic vote share is calibrated to a probability by isotonic regression. The curve is fitted on out-of-fold
predictions, with each held-out fold also excluded from marker selection to avoid leakage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import escape_glob
from spanlake.core.frames import create_empty_df
from spanlake.core.scratch import ScratchDirectory
from spanlake.llm.arrays import (
    list_lengths,
    lists,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from spanlake.llm.block_max import BlockMaxIndex, Neighbours, SparseVectors
from spanlake.llm.corpus import select_unique_texts, select_texts, workspace
from spanlake.llm.terms import count_pairs, lookup_terms, dictionary_encode_terms

_NUM_FOLDS = 4
# Smoothing prior: a "clean" vote added to every text, so that a few distant neighbours have little effect.
_DOUBT = 0.5
_BATCH_BYTES = 4 * 2**20
_SCORES_SCHEMA = """doc_id bigint, score double, markers array<string>,
             evidence array<struct<doc_id:bigint,toxic:boolean,cosine:double>>"""
# Table schemas of a saved model. Each table is sorted by its first column on load.
_MODEL_SCHEMAS = {
    "terms": "number int, term string, idf double",
    "examples": "doc_id bigint, toxic int, terms array<int>, counts array<bigint>",
    "curve": "share double, probability double",
    "settings": "neighbours int",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for model training.

    Examples are sampled by a hash of their id, up to `max_examples` examples and `max_postings` total marker postings.
    Together with `max_markers`, this bounds the model size. A marker must be at least `min_lift` times as frequent in
    toxic examples as in clean ones, with a G statistic of at least `min_evidence` (15.1 corresponds to p < 0.0001).
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_markers: int = 20_000
    min_lift: float = 4.0
    min_evidence: float = 15.1


class _NeighbourClassifier:
    """A k-NN classifier over labelled examples. `idf` is 0 for terms that it does not use as markers."""

    def __init__(self, examples: pa.RecordBatch, idf: np.ndarray, neighbours: int):
        self.ids = examples["doc_id"].to_numpy()
        self.toxic = examples["toxic"].to_numpy().astype(bool)
        self.examples = examples
        self.idf = idf
        self.neighbours = neighbours
        self._index = BlockMaxIndex(self._vectors(examples), len(idf))

    def vote(self, term_counts: pa.RecordBatch) -> tuple[np.ndarray, Neighbours]:
        """Return the toxic vote share and nearest neighbours of each text in a batch from `_count_markers`."""
        nearest = self._index.nearest(self._vectors(term_counts), self.neighbours)
        votes = nearest.cosine**2
        toxic_votes, total_votes = (
            np.bincount(nearest.query, weights, len(term_counts))
            for weights in (votes * self.toxic[nearest.vector], votes)
        )
        return toxic_votes / (total_votes + _DOUBT), nearest

    def _vectors(self, term_counts: pa.RecordBatch) -> SparseVectors:
        terms, counts = (
            term_counts[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        return SparseVectors(
            lengths_to_offsets(list_lengths(term_counts["terms"])),
            terms,
            1 + np.log(counts),
        ).scaled(self.idf)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the vocabulary, the k-NN classifier and the knots of the calibration curve."""

    terms: Sequence[str]
    panel: _NeighbourClassifier
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on `labels_df` (doc_id, toxic as 0 or 1), computing document frequencies over all of `docs_df`.

        Null and unmatched labels are ignored, and a document with conflicting labels is treated as toxic. Examples are
        deduplicated by text and label. Documents with a null id are dropped, and for duplicate ids the text that sorts
        last is kept. If there are no labels, every score is 0. Other columns are ignored.
        """
        spark = docs_df.sparkSession
        texts_df = select_unique_texts(docs_df)
        with workspace(spark, "toxicity") as scratch:
            examples_df = _sample_examples(
                texts_df, labels_df, config.max_examples, scratch
            )
            terms, is_marker = _select_markers(texts_df, examples_df, config)
            schema = "doc_id bigint, terms array<int>, counts array<bigint>"
            term_counts_df = scratch.stage(
                texts_df.mapInArrow(partial(_count_markers, terms), schema)
            )
            idf = _compute_idf(term_counts_df, len(terms)) * is_marker
            examples_df = _within(
                term_counts_df.join(F.broadcast(examples_df), "doc_id"),
                config.max_postings,
                scratch,
            )

            examples = _collect_sorted(examples_df)
            train_sets = (
                examples.filter(examples["fold"].to_numpy() != fold)
                for fold in range(_NUM_FOLDS + 1)
            )
            *fold_classifiers, final_classifier = (
                _NeighbourClassifier(train_set, fold_idf, config.neighbours)
                for train_set, fold_idf in zip(train_sets, idf)
            )
            predict_fn = partial(
                _predict_out_of_fold, _broadcast_with_code(spark, fold_classifiers)
            )
            predictions = examples_df.mapInArrow(
                predict_fn, "share double, toxic int"
            ).toArrow()
        return cls(
            terms,
            final_classifier,
            _fit_isotonic_curve(
                predictions["share"].to_numpy(), predictions["toxic"].to_numpy()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model, which reproduces the original's scores and evidence exactly."""
        tables = (
            spark.read.schema(schema).parquet(f"{escape_glob(model_dir)}/{name}")
            for name, schema in _MODEL_SCHEMAS.items()
        )
        terms, examples, curve, settings = map(_collect_sorted, tables)
        classifier = _NeighbourClassifier(
            examples, terms["idf"].to_numpy(), settings["neighbours"][0].as_py()
        )
        return cls(
            terms["term"].to_pylist(),
            classifier,
            (curve["share"].to_numpy(), curve["probability"].to_numpy()),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory as Parquet. Settings are written last, so a partial save cannot be loaded."""
        tables = {
            "terms": {
                "number": range(len(self.terms)),
                "term": self.terms,
                "idf": self.panel.idf,
            },
            "examples": self.panel.examples.select(
                ["doc_id", "toxic", "terms", "counts"]
            ),
            "curve": dict(zip(("share", "probability"), self.curve)),
            "settings": {"neighbours": [self.panel.neighbours]},
        }
        for name, schema in _MODEL_SCHEMAS.items():
            table = pa.table(tables[name])
            df = (
                spark.createDataFrame(table, schema)
                if len(table)
                else create_empty_df(spark, schema)
            )
            df.write.parquet(f"{model_dir}/{name}")

    @property
    def markers(self) -> dict[str, float]:
        """Mapping from each marker to its inverse document frequency."""
        return {
            term: idf for term, idf in zip(self.terms, self.panel.idf.tolist()) if idf
        }

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `score` (0 to 1), the `markers` it contains and its nearest examples as `evidence`.

        Similarity ties are broken by the smaller id. A text without markers, including a null or empty one, gets no
        evidence and the lowest score. Long texts are not truncated. Each row is scored independently on its text, so
        duplicates and rows with a null id are kept. Empty input gives empty output, and other columns are ignored.
        """
        return select_texts(docs_df).mapInArrow(
            partial(_score, _broadcast_with_code(docs_df.sparkSession, self)),
            _SCORES_SCHEMA,
        )


def _collect_sorted(bounded: DataFrame) -> pa.RecordBatch:
    """Collect a model table to the driver, sorted by its first column. `TrainingConfig` bounds its size."""
    table = bounded.toArrow().sort_by(bounded.columns[0])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value together with its class definitions, which may not be installed on executors."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Sample up to `size` documents, each with its `toxic` label and a `fold` assigned by text hash."""
    toxic = F.col("toxic").try_cast("int")
    labels_by_doc = labels_df.where(toxic.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    matched_df = labels_by_doc.agg(F.max(toxic).alias("toxic")).join(
        texts_df, "doc_id", "left_semi"
    )
    sampled_df = scratch.stage(matched_df.orderBy(F.xxhash64("doc_id")).limit(size))
    by_text_and_label = texts_df.join(F.broadcast(sampled_df), "doc_id").groupBy(
        F.xxhash64("text").alias("digest"), "toxic"
    )
    examples_df = by_text_and_label.agg(F.min("doc_id").alias("doc_id"))
    return scratch.stage(
        examples_df.selectExpr(
            "doc_id", "toxic", f"int(pmod(digest, {_NUM_FOLDS})) AS fold"
        )
    )


def _select_markers(
    texts_df: DataFrame, examples: DataFrame, config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return the selected terms and a marker mask with one row per held-out fold and a final row for all the data."""
    groups_df = examples.selectExpr("doc_id", "2 * fold + toxic AS group")
    group_sizes = dict(groups_df.groupBy("group").count().collect())
    doc_freqs_df = texts_df.join(F.broadcast(groups_df), "doc_id").mapInArrow(
        _count_document_frequencies, "term string, group int, n bigint"
    )
    sum_exprs = (
        F.expr(f"sum(if(group = {group}, n, 0)) AS n{group}")
        for group in range(2 * _NUM_FOLDS)
    )

    def compute_fold_statistic(held_out_fold: int) -> Column:
        clean_groups, toxic_groups = (
            [2 * fold + label for fold in range(_NUM_FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        )
        doc_freqs = (
            sum(F.col(f"n{group}") for group in groups)
            for groups in (toxic_groups, clean_groups)
        )
        return _g_statistic(
            *doc_freqs,
            *(
                sum(group_sizes.get(group, 0) for group in groups)
                for groups in (toxic_groups, clean_groups)
            ),
            config,
        )

    term_stats_df = (
        doc_freqs_df.groupBy("term")
        .agg(*sum_exprs)
        .select(
            "term",
            F.array(*map(compute_fold_statistic, range(_NUM_FOLDS + 1))).alias("g"),
        )
    )
    top_terms_df = (
        term_stats_df.where(F.array_max("g") > 0)
        .orderBy(F.array_max("g").desc(), "term")
        .limit(config.max_markers)
    )
    top_terms = top_terms_df.collect()
    return [row.term for row in top_terms], np.reshape(
        [row.g for row in top_terms], (-1, _NUM_FOLDS + 1)
    ).T > 0


def _g_statistic(
    toxic_freq: Column,
    clean_freq: Column,
    num_toxic: int,
    num_clean: int,
    config: TrainingConfig,
) -> Column:
    """Compute a term's G statistic from its per-class document frequencies, or 0 if it misses a marker threshold."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.ln(F.greatest(count, F.lit(1))) for count in counts)

    num_examples = num_toxic + num_clean
    doc_freq = toxic_freq + clean_freq
    cell_sum = sum_xlogx(
        toxic_freq,
        clean_freq,
        num_toxic - toxic_freq,
        num_clean - clean_freq,
        F.lit(num_examples),
    )
    statistic = 2 * (
        cell_sum
        - sum_xlogx(
            doc_freq, num_examples - doc_freq, F.lit(num_toxic), F.lit(num_clean)
        )
    )
    lift = (toxic_freq + 0.5) / (num_toxic + 1) / ((clean_freq + 0.5) / (num_clean + 1))
    return F.when(
        (lift >= config.min_lift) & (statistic >= config.min_evidence), statistic
    ).otherwise(0.0)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        terms, *occurrences = dictionary_encode_terms(batch["text"])
        term_ids, row_indices, _ = count_pairs(*occurrences)
        term_ids, groups, doc_freqs = count_pairs(
            term_ids, batch["group"].to_numpy()[row_indices]
        )
        yield pa.record_batch(
            {"term": terms.take(term_ids), "group": groups, "n": doc_freqs}
        )


def _count_markers(
    terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        row_indices, term_ids, counts = count_pairs(
            *reversed(lookup_terms(batch["text"], terms))
        )
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
        columns = [batch["doc_id"], lists(offsets, term_ids), lists(offsets, counts)]
        yield pa.record_batch(columns, names=["doc_id", "terms", "counts"])


def _compute_idf(term_counts_df: DataFrame, terms: int) -> np.ndarray:
    term_ids, doc_freqs = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
        .columns
    )
    return 1 + np.log(
        (term_counts_df.count() + 1)
        / (np.bincount(term_ids.to_numpy(), doc_freqs.to_numpy(), terms) + 1)
    )


def _within(
    examples: DataFrame, max_postings: int, scratch: ScratchDirectory
) -> DataFrame:
    """Keep examples in sampling order while their cumulative term count does not exceed `max_postings`."""
    examples = scratch.stage(examples)
    sample_key = F.xxhash64("doc_id")
    sample_keys, sizes = (
        examples.select(sample_key.alias("draw"), F.size("terms"))
        .toArrow()
        .sort_by("draw")
        .columns
    )
    over_limit_keys = sample_keys.to_numpy()[np.cumsum(sizes.to_numpy()) > max_postings]
    return (
        examples.where(sample_key < int(over_limit_keys[0]))
        if len(over_limit_keys)
        else examples
    )


def _predict_out_of_fold(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classifiers = cloudpickle.loads(shared.value)
    for batch in batches:
        for fold, classifier in enumerate(classifiers):
            held_out = batch.filter(batch["fold"].to_numpy() == fold)
            yield pa.record_batch(
                {"share": classifier.vote(held_out)[0], "toxic": held_out["toxic"]}
            )


def _fit_isotonic_curve(
    shares: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with one knot per pool, adding a clean example at share 0 and a toxic one at 1."""
    unique_shares, inverse = np.unique(np.append(shares, [0, 1]), return_inverse=True)
    sizes = np.bincount(inverse)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [unique_shares * sizes, np.bincount(inverse, np.append(labels, [0, 1])), sizes]
    ):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    share_sums, toxic_counts, sizes = np.transpose(pools)
    return share_sums / sizes, toxic_counts / sizes


def _score(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = cloudpickle.loads(shared.value)
    vocabulary = pa.array(model.terms, pa.string())
    for term_counts in _count_markers(model.terms, batches):
        shares, nearest = model.panel.vote(term_counts)
        term_ids = term_counts["terms"].flatten().to_numpy()
        is_marker = model.panel.idf[term_ids] > 0
        evidence_columns = [
            model.panel.ids[nearest.vector],
            model.panel.toxic[nearest.vector],
            nearest.cosine,
        ]
        evidence = pa.StructArray.from_arrays(
            evidence_columns, ["doc_id", "toxic", "cosine"]
        )
        output_columns = {
            "doc_id": term_counts["doc_id"],
            "score": np.interp(shares, *model.curve),
            "markers": lists(
                lengths_to_offsets(is_marker)[term_counts["terms"].offsets],
                vocabulary.take(term_ids[is_marker]),
            ),
            "evidence": lists(
                lengths_to_offsets(
                    np.bincount(nearest.query, minlength=len(term_counts))
                ),
                evidence,
            ),
        }
        yield pa.record_batch(output_columns)
