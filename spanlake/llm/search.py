"""Ranked lexical search over a persisted inverted index.

    postings/   per shard and term, the documents containing the term and its frequency in each
    pairs/      per shard and term pair, the documents containing both terms and their maximum joint impact
    totals/     per batch, the number of documents with terms (summing to N) and their total length (summing to L)

A shard is a size-bounded subset of the documents, so it is built without a shuffle and posting lists stay small even
for frequent terms. Queries are sent to the shards in blocks, each shard is searched with `max_score`, and the top hits
are merged. Posting lists are sorted by term within a shard, so small searches can skip pages via Parquet's page index.

Postings do not depend on the rest of the corpus, so they are built in one pass, and each new batch is written to its
own folder without modifying earlier ones. Only its `totals` table, which is written last, references those folders.

Scores are BM25 in integer arithmetic, with k1 = 1.2 and b = 0.25. A term with document frequency `df` has weight
`floor(1000 * ln((2N + 2) / (2df + 1)))`. If it occurs `tf` times in a document of `n` terms, its impact is
`10**9 * tf // (1000 * tf + 12 * (75 + 25 * n * N // L))`. A score is the sum of weight times impact over the query's
terms, including repeats. Text is tokenised by `spanlake.llm.terms`.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.core.frames import create_empty_df, create_single_row_df
from spanlake.core.keyed import top_n_per_group, total
from spanlake.core.scratch import TableDirectory, ScratchDirectory, checkpoint
from spanlake.llm.arrays import (
    from_byte_buffer,
    split_by_size,
    to_byte_buffer,
    iter_with_memory_release,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    rebatch_by_group,
)
from spanlake.llm.corpus import select_unique_texts, split_by_candidate_keys, workspace
from spanlake.llm.max_score import Intersection, Postings, Shard, search_top_k
from spanlake.llm.terms import count_pairs, dictionary_encode_terms
from spanlake.session import temporary_settings

SHARD_BYTES = 12 * 2**20

# `docs` holds shard-local document indices, packed in the smallest unsigned dtype that fits the shard's `size`.
# `counts` holds the matching term frequencies, in the smallest unsigned dtype that fits the shard's maximum.
_TABLE_SCHEMAS = {
    "postings": "shard bigint, size bigint, term string, df bigint, docs binary, counts binary, length bigint",
    "pairs": """
        shard bigint, size bigint, term string, max_impact bigint, docs binary, partner string,
        documents bigint, length bigint""",
    "totals": "folder string, documents bigint, length bigint",
}
# Sentinel for a shard's metadata row; real terms are never empty. The row stores the document ids in `docs`, their
# lengths in `counts`, and the shard's contributions to N and L in `df` and `length`.
_DOC_IDS_TERM = ""
_BATCH_BYTES = 2**20
_MAX_PROBES = 2**21
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
# Maximum number of terms pushed down to Parquet as chained predicates. More terms would match most pages anyway.
_MAX_PUSHDOWN_TERMS = 200
_TERM_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_PUSHDOWN_TERMS + 1)
}


class _CorpusStats(NamedTuple):
    """The number of documents with terms (N) and their total length in terms (L)."""

    documents: int
    length: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalisation in the impact's denominator. Uses Python ints, as n * N can overflow int64."""
        return np.array(
            [
                12 * (75 + 25 * n * self.documents // self.length)
                for n in lengths.tolist()
            ]
        )


class SearchIndex:
    """An inverted index stored in a folder, including any earlier indexes that it extends."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = TableDirectory(spark, HadoopDirectory(spark, folder).location)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        query_log: DataFrame | None = None,
        max_pairs: int = 100_000,
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Build an index of all terms in `docs` and write it to a new folder.

        Intersection lists are precomputed for the `max_pairs` term pairs that the queries in `query_log` would
        use most. They improve pruning and never change the results.

        Null or empty texts have no terms and never match; long texts are not truncated. Rows with a null id are
        dropped, and duplicate ids keep the text that sorts last. Other columns are ignored.
        """
        index = cls(docs.sparkSession, folder)
        empty_totals = create_empty_df(docs.sparkSession, _TABLE_SCHEMAS["totals"])
        with workspace(index.spark, "indexing") as scratch:
            index._write(
                select_unique_texts(docs),
                empty_totals,
                query_log,
                max_pairs,
                shard_bytes,
                scratch,
            )
        return index

    def extended(
        self,
        docs: DataFrame,
        folder: str,
        query_log: DataFrame | None = None,
        max_pairs: int = 100_000,
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Incrementally index a batch into a new folder. Rankings are identical to those of a full rebuild.

        This index is not modified, and its folder must be kept. Ids already indexed with at least one term are
        skipped, so batches may overlap. Otherwise behaves like `build`.
        """
        index = type(self)(self.spark, folder)
        texts = select_unique_texts(docs)
        batches = self._batches()
        shard_metadata = _read(
            self.spark, _summarise_batches(batches)[0], "postings"
        ).where(F.col("term") == _DOC_IDS_TERM)
        with workspace(self.spark, "indexing") as scratch:
            indexed_ids = shard_metadata.select("docs", "counts").mapInArrow(
                _ids, "doc_id bigint"
            )
            incoming_ids = texts.select("doc_id")
            duplicate_ids = scratch.stage(
                split_by_candidate_keys(indexed_ids, incoming_ids, "doc_id")[0].join(
                    incoming_ids, "doc_id", "left_semi"
                )
            )
            index._write(
                texts.join(duplicate_ids, "doc_id", "left_anti"),
                batches,
                query_log,
                max_pairs,
                shard_bytes,
                scratch,
            )
        return index

    def search(
        self,
        queries: DataFrame,
        size: int = 20,
        block_terms: int = 100_000,
        postings_read: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top `size` documents per query (item_id, text) as item_id, 1-based `rank`, doc_id and `score`.

        Ties are broken by doc_id, and zero scores are excluded. Null or empty queries therefore return no rows, as
        does an empty index. Null and duplicate query ids are handled like document ids in `build`. Each shard
        processes about `block_terms` query terms at a time. `postings_read` counts the postings that were not skipped.
        """
        with workspace(self.spark, "search") as scratch, temporary_settings(
            self.spark, _TERM_PUSHDOWN_CONF
        ):
            terms, (folders, corpus) = _extract_query_terms(
                queries, scratch
            ), _summarise_batches(self._batches())
            postings = _read(self.spark, folders, "postings").where(
                _build_term_prefilter(terms)
            )
            weights = _weights(terms, postings, corpus, scratch)
            n_blocks = weights.count() // block_terms + 1
            by_term = weights.groupBy(
                F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block"), "term"
            )
            term_uses = by_term.agg(
                F.collect_list(F.struct("item_id", "weight")).alias("uses")
            )
            metadata_keys = self.spark.range(n_blocks, numPartitions=1).selectExpr(
                "id AS block", f"'{_DOC_IDS_TERM}' AS term"
            )
            term_uses = scratch.stage(
                term_uses.unionByName(metadata_keys, allowMissingColumns=True)
            )

            pairs = _read(self.spark, folders, "pairs").join(
                term_uses.drop("uses"), "term"
            )
            pairs = pairs.join(
                term_uses.selectExpr("block", "term AS partner"),
                ["block", "partner"],
                "left_semi",
            )
            posting_lists = postings.join(term_uses, "term").unionByName(
                pairs, allowMissingColumns=True
            )
            sorted_lists = posting_lists.repartition(
                "block", "shard"
            ).sortWithinPartitions("block", "shard")
            schema = "item_id bigint, doc_id bigint, score bigint"
            hits = sorted_lists.mapInArrow(
                partial(_search, corpus, size, postings_read), schema
            )
            ranked = top_n_per_group(
                hits, ["item_id"], [F.desc("score"), "doc_id"], size, "rank"
            )
            return checkpoint(
                ranked.selectExpr("item_id", "int(rank) AS rank", "doc_id", "score")
            )

    def _batches(self) -> DataFrame:
        """Read the `totals` table. Its own folder is stored as null, so that a single-batch index can be moved."""
        return _read(self.spark, [self._folder.location], "totals").fillna(
            {"folder": self._folder.location}
        )

    def _write(
        self,
        texts: DataFrame,
        previous_totals: DataFrame,
        query_log: DataFrame | None,
        max_pairs: int,
        shard_bytes: int,
        scratch: ScratchDirectory,
    ) -> None:
        with temporary_settings(self.spark, _SMALL_PAGE_OPTIONS):
            postings = self._folder.stage(
                texts.mapInArrow(
                    partial(_build_postings, shard_bytes), _TABLE_SCHEMAS["postings"]
                ),
                "postings",
            )
        batch_totals = postings.where(F.col("term") == _DOC_IDS_TERM).agg(
            F.lit(None), total("df"), total("length")
        )
        batches = scratch.stage(previous_totals.union(batch_totals))
        pairs = create_empty_df(self.spark, _TABLE_SCHEMAS["pairs"])
        if query_log is not None:
            folders, corpus = _summarise_batches(
                batches.fillna({"folder": self._folder.location})
            )
            weights = _weights(
                _extract_query_terms(query_log, scratch),
                _read(self.spark, folders, "postings"),
                corpus,
                scratch,
            )
            pairs = _build_intersections(postings, weights, corpus, max_pairs, scratch)
        self._folder.stage(pairs, "pairs")
        self._folder.stage(batches, "totals")


def _read(spark: SparkSession, folders: Sequence[str], table: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
        *(escape_glob(f"{folder}/{table}") for folder in folders)
    )


def _summarise_batches(batches: DataFrame) -> tuple[Sequence[str], _CorpusStats]:
    """Return the folders of an index's batches and their combined corpus statistics."""
    folders, *counts = zip(*batches.collect())
    return folders, _CorpusStats(*map(sum, counts))


def _weights(
    terms: DataFrame,
    postings: DataFrame,
    corpus: _CorpusStats,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute the `weight` (IDF times query term frequency) per item_id and indexed term, dropping zero weights."""
    doc_freqs = (
        postings.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    idf = F.floor(1000 * F.ln((2.0 * corpus.documents + 2) / (2 * F.col("df") + 1)))
    weights = terms.join(doc_freqs, "term").select(
        "item_id", "term", (idf * F.col("repeats")).alias("weight")
    )
    return scratch.stage(weights.where("weight > 0"))


def _build_intersections(
    postings: DataFrame,
    weights: DataFrame,
    corpus: _CorpusStats,
    max_pairs: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Intersect query terms that are adjacent in weight, since a pair saves at most its lower-weight term's bound."""
    by_weight = Window.partitionBy("item_id").orderBy("weight", "term")
    pair = F.sort_array(F.array("term", F.lead("term").over(by_weight))).alias("pair")
    pair_counts = (
        weights.select(pair).where("pair[0] IS NOT NULL").groupBy("pair").count()
    )
    top_pairs = (
        pair_counts.orderBy(F.desc("count"), "pair")
        .limit(max_pairs)
        .select("pair", F.explode("pair").alias("term"))
    )
    partners = top_pairs.groupBy("term").agg(
        F.expr("collect_list(nullif(pair[1], term)) AS partners")
    )
    partners = scratch.stage(
        partners.union(
            create_single_row_df(scratch.spark, F.lit(_DOC_IDS_TERM), F.lit(None))
        )
    )
    sorted_lists = (
        postings.join(partners, "term")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return sorted_lists.mapInArrow(
        partial(_intersect_postings, corpus), _TABLE_SCHEMAS["pairs"]
    )


def _extract_query_terms(queries: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    texts = select_unique_texts(queries.selectExpr("item_id AS doc_id", "text"))
    return scratch.stage(
        texts.mapInArrow(
            _count_query_terms, "item_id bigint, term string, repeats bigint"
        )
    )


def _build_term_prefilter(terms: DataFrame) -> Column:
    """Build a pushdown filter that keeps at least the required posting lists. Later joins do the exact filtering."""
    distinct_terms = [
        row.term
        for row in terms.select("term").distinct().take(_MAX_PUSHDOWN_TERMS + 1)
    ]
    return (
        F.col("term").isin(_DOC_IDS_TERM, *distinct_terms)
        if len(distinct_terms) <= _MAX_PUSHDOWN_TERMS
        else F.lit(True)
    )


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the ids of documents with at least one term from the `_DOC_IDS_TERM` rows."""
    for batch in batches:
        ids, lengths = (
            to_byte_buffer(batch[name])[0].view(np.int64) for name in ("docs", "counts")
        )
        yield pa.record_batch({"doc_id": ids[lengths > 0]})


def _count_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        terms, *occurrences = dictionary_encode_terms(batch["text"])
        term_idx, query_idx, repeats = count_pairs(*occurrences)
        yield pa.record_batch(
            {
                "item_id": batch["doc_id"].take(query_idx),
                "term": terms.take(term_idx),
                "repeats": repeats,
            }
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(
        batches, "text", min(shard_bytes, _BATCH_BYTES)
    ):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _build_postings(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the `postings` rows of each shard. The shard id is the id of its first document with terms."""
    for shard in _split_into_shards(batches, shard_bytes):
        terms, *occurrences = dictionary_encode_terms(shard["text"])
        if not len(terms):
            continue
        ids, (term_idx, doc_idx, tf) = shard["doc_id"].to_numpy(), count_pairs(
            *occurrences
        )
        shard_id = ids[doc_idx.min()]
        lengths = np.bincount(doc_idx, tf, len(ids)).astype(np.int64)
        doc_idx = doc_idx.astype(np.min_scalar_type(len(ids)))
        tf = tf.astype(np.min_scalar_type(tf.max()))
        starts = lengths_to_offsets(np.bincount(term_idx))
        columns = {
            "shard": np.full(len(terms), shard_id),
            "size": np.full(len(terms), len(ids)),
            "term": terms,
            "df": np.diff(starts),
            "docs": from_byte_buffer(doc_idx.view(np.uint8), starts * doc_idx.itemsize),
            "counts": from_byte_buffer(tf.view(np.uint8), starts * tf.itemsize),
            "length": pa.nulls(len(terms), pa.int64()),
        }
        postings = pa.record_batch(columns)
        metadata = {
            "shard": shard_id,
            "size": len(ids),
            "term": _DOC_IDS_TERM,
            "docs": ids.tobytes(),
            "counts": lengths.tobytes(),
        }
        metadata |= {"df": np.count_nonzero(lengths), "length": lengths.sum()}
        yield pa.RecordBatch.from_pylist([metadata], postings.schema)
        yield postings.sort_by("term")


class _DecodedShard(NamedTuple):
    """A shard's documents and a subset of its posting `lists`, with postings concatenated at the `starts` offsets."""

    ids: np.ndarray
    lengths: np.ndarray
    lists: pa.RecordBatch
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def _decode_postings(rows: pa.RecordBatch, corpus: _CorpusStats) -> _DecodedShard:
    """Decode `postings` rows of one shard and compute their impacts. `rows` must include the `_DOC_IDS_TERM` row."""
    is_metadata = pc.equal(rows["term"], _DOC_IDS_TERM)
    metadata = rows.filter(is_metadata)
    lists = rows.filter(pc.invert(is_metadata))
    ids, lengths = (
        np.frombuffer(metadata[name][0].as_py(), np.int64)
        for name in ("docs", "counts")
    )
    docs = to_byte_buffer(lists["docs"])[0].view(np.min_scalar_type(len(ids)))
    counts = to_byte_buffer(lists["counts"])[0]
    tf = counts.view(f"u{len(counts) // len(docs) if len(docs) else 1}").astype(
        np.int64
    )
    impacts = (10**9 * tf // (1000 * tf + corpus.damping(lengths)[docs])).astype(
        np.uint32
    )
    return _DecodedShard(
        ids, lengths, lists, lengths_to_offsets(lists["df"].to_numpy()), docs, impacts
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    for batch, starts in rebatch_by_group(iter_with_memory_release(batches), keys):
        yield from (batch[start:stop] for start, stop in pairwise(starts))


def _intersect_postings(
    corpus: _CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Intersect each posting list of a shard with those of its `partners`, probing the longer with the shorter."""
    for rows in _iter_groups(batches, "shard"):
        ids, _, lists, starts, docs, impacts = _decode_postings(rows, corpus)
        size, lengths = len(ids), np.diff(starts)
        keys = np.repeat(np.arange(len(lists)), lengths) * size + docs
        partner_idx = (
            pc.index_in(lists["partners"].flatten(), lists["term"])
            .fill_null(-1)
            .to_numpy()
        )
        pairs = np.stack(
            [
                np.repeat(np.arange(len(lists)), list_lengths(lists["partners"])),
                partner_idx,
            ]
        )[:, partner_idx >= 0]
        pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
        for start, stop in split_by_size(
            lengths_to_offsets(lengths[pairs[0]]), _MAX_PROBES
        ):
            shorter, longer = pairs[:, start:stop]
            pair_idx = np.repeat(np.arange(len(shorter)), lengths[shorter])
            probes = concat_ranges(starts[shorter], lengths[shorter])
            probe_keys = longer[pair_idx] * size + docs[probes]
            positions = keys[:-1].searchsorted(probe_keys)
            is_match = keys[positions] == probe_keys
            max_impacts = np.zeros(len(shorter), np.uint32)
            np.maximum.at(
                max_impacts,
                pair_idx[is_match],
                impacts[probes[is_match]] + impacts[positions[is_match]],
            )
            offsets = (
                lengths_to_offsets(
                    np.bincount(pair_idx[is_match], minlength=len(shorter))
                )
                * docs.itemsize
            )
            yield (
                lists.select(["shard", "size", "term"])
                .take(shorter)
                .append_column("max_impact", pa.array(max_impacts, pa.int64()))
                .append_column(
                    "docs",
                    from_byte_buffer(docs[probes[is_match]].view(np.uint8), offsets),
                )
                .append_column("partner", lists["term"].take(longer))
                .append_column("documents", pa.repeat(corpus.documents, len(shorter)))
                .append_column("length", pa.repeat(corpus.length, len(shorter)))
            )


def _search(
    corpus: _CorpusStats,
    size: int,
    postings_read: Accumulator | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top hits for each query. Hits from earlier shards set the threshold for later ones."""
    for _, groups in groupby(
        _iter_groups(batches, "block", "shard"), lambda rows: rows["block"][0].as_py()
    ):
        top_hits: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros((2, 0), np.int64)
        )
        for ids, shard, queries in map(partial(_load_shard, corpus), groups):
            for item_id, weights in queries.items():
                threshold = (
                    int(top_hits[item_id][1, -1])
                    if top_hits[item_id].shape[1] == size
                    else 1
                )
                hits = search_top_k(shard, weights, size, threshold)
                merged = np.hstack([top_hits[item_id], [ids[hits.docs], hits.scores]])
                top_hits[item_id] = merged[
                    :, np.lexsort((merged[0], -merged[1]))[:size]
                ]
                if postings_read is not None:
                    postings_read.add(hits.postings_read)
        if top_hits:
            item_ids = np.repeat(
                list(top_hits),
                [query_hits.shape[1] for query_hits in top_hits.values()],
            )
            yield pa.record_batch(
                [item_ids, *np.hstack(list(top_hits.values()))],
                names=["item_id", "doc_id", "score"],
            )


def _load_shard(
    corpus: _CorpusStats, rows: pa.RecordBatch
) -> tuple[np.ndarray, Shard, dict[int, dict[str, int]]]:
    """Return a shard's document ids, its posting lists, and each query's term weights for those lists."""
    ids, lengths, lists, starts, docs, impacts = _decode_postings(
        rows.filter(rows["partner"].is_null()), corpus
    )
    shard = Shard(len(ids), {}, defaultdict(dict))
    queries = defaultdict(dict)
    ranges = pairwise(starts.tolist())
    max_impacts = np.maximum.reduceat(impacts, starts[:-1]).tolist()
    for term, uses, (start, stop), max_impact in zip(
        lists["term"].to_pylist(), lists["uses"].to_pylist(), ranges, max_impacts
    ):
        shard.lists[term] = Postings(docs[start:stop], impacts[start:stop], max_impact)
        for use in uses:
            queries[use["item_id"]][term] = use["weight"]

    @cache
    def max_impact_growth(stored_stats: _CorpusStats) -> float:
        """Bound the factor by which an impact can have grown since later batches changed the mean document length."""
        return float(
            (
                (1000 + stored_stats.damping(lengths))
                / (1000 + corpus.damping(lengths))
            ).max()
        )

    pairs = rows.select(
        ["term", "partner", "docs", "max_impact", *_CorpusStats._fields]
    ).filter(rows["partner"].is_valid())
    for term, partner, common_docs, joint_impact, *stored_stats in zip(
        *pairs.to_pydict().values()
    ):
        # Add 2 because both impacts in the stored maximum were rounded down.
        bound = (
            math.ceil((joint_impact + 2) * factor)
            if (factor := max_impact_growth(_CorpusStats(*stored_stats))) > 1
            else joint_impact
        )
        shard.pairs[term][partner] = shard.pairs[partner][term] = Intersection(
            np.frombuffer(common_docs, docs.dtype), bound
        )
    return ids, shard, queries
