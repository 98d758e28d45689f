"""Similarity self-join on Spark: compute link counts and connected components from bucketed items.

A link is a pair of items that meets the similarity threshold. Items are compared in *tiles*, each processed by a
single task, in two passes. The first pass uses only compact sketches to find candidate pairs. Texts or vectors are
fetched for the candidates only, and the second pass verifies them exactly. Pairs are never shuffled as rows: a tile
emits one row per item, with its link count in that tile and an edge to the smallest id it is connected to there.

Most buckets fit in one small tile. Skew from large groups of duplicates is handled in four steps, none of which
loses a link:

1. Exact duplicates are collapsed into a single representative.
2. Items in oversized buckets are grouped into *clusters* (the `crowd` column), each around a leader. A cluster is
   self-joined once, as a separate bucket, rather than in each of the many buckets its members share.
3. The *core* of a cluster is the set of items within half the distance threshold of the leader. By the triangle
   inequality all core pairs are links, so they are counted without being compared. When only components are needed,
   the core starts with every item linked to the leader and expands in rounds: each non-core item is compared with
   the few core members whose sketches are most similar to its own, and is added as soon as a link is found.
4. The rest of an oversized bucket is hash-partitioned into chunks, and each pair of chunks gets its own tile.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.frames import create_empty_df
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory
from spanlake.llm.arrays import (
    iter_with_memory_release,
    binary_to_matrix,
    rebatch_by_group,
)
from spanlake.llm.components import find_connected_components
from spanlake.llm.corpus import split_by_candidate_keys

_BUCKET_KEY = ["bucket", "rank"]
_TILE_KEY = [*_BUCKET_KEY, "low_chunk", "high_chunk"]
_CLUSTER_SCHEMA = "id long, crowd long, core boolean"
_CANDIDATE_SCHEMA = "bucket binary, rank int, low_chunk int, high_chunk int, chunk int, id long, copies long, partners binary"
# Tolerance that prevents rounding errors from adding an item to a core.
_EPSILON = 1e-9
# Number of core members each item is compared with in each expansion round.
_GROWTH_ROUNDS = (1, 1, 2, 4, 8, 16)
# Up to this many non-core items, comparing them with the whole cluster is cheaper than repartitioning it.
_MAX_FEW_OUTLIERS = 4


class Comparison(NamedTuple):
    """Functions and thresholds used to compare items in a similarity join."""

    screen: Callable[[pa.RecordBatch], Callable[[slice, slice, int], np.ndarray]]
    """Takes rows with sketches and returns a function mapping two row slices and a count `n` to a candidate pair mask.

    The mask must exclude pairs that share any of their first `n` buckets."""

    measure: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    """Takes payloads and pairs of indices into them, and returns the exact similarity of each pair."""

    threshold: float
    """Minimum similarity for a pair to count as a link."""

    core: float
    """Items whose similarity to their leader exceeds this value are treated as linked to each other.

    Link counts are exact if it corresponds to half the distance threshold. Components are exact for any value down
    to `threshold`."""

    resemblance: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray] | None = None
    """Takes two batches of rows with sketches and returns a positive similarity estimate per pair, or 0 for a non-link.

    If set, cores expand beyond the leader's direct links. Components remain exact, but link counts do not."""


def group_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Replace each row's `digest` with its group's minimum `id` (`representative`) and row count (`copies`)."""
    groups_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    return join_lookup_table(sketches_df, groups_df, ["digest"], "inner").drop("digest")


def find_links(
    items_df: DataFrame,
    payloads_df: DataFrame,
    comparison: Comparison,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return a row of `id`, `links` and `anchor` for each tile or core in which a representative has links.

    `items_df` is a materialised table of representatives with their `id`, `copies`, sketches, an array of binary
    `buckets`, and `load`, the fraction of a chunk that the item occupies. Two items share a bucket if their arrays
    match at any position. `payloads_df` maps each `id` to its `payload`.
    """
    clusters_df = _cluster_oversized_buckets(items_df, payloads_df, comparison, scratch)
    clustered_df = items_df.join(clusters_df, "id", "left")
    candidates_df = _partition_by_tile(_assign_tiles(clustered_df, scratch)).mapInArrow(
        partial(_find_candidate_pairs, comparison), _CANDIDATE_SCHEMA
    )
    with_payloads_df = _partition_by_tile(
        _join_payloads(scratch.stage(candidates_df), payloads_df)
    )
    verified_df = with_payloads_df.mapInArrow(
        partial(_verify_candidate_pairs, comparison), "id long, links long, anchor long"
    )

    core_members_df = clustered_df.where("core").select("id", "copies", "crowd")
    core_stats_df = core_members_df.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("id").alias("anchor")
    )
    core_links_df = join_lookup_table(
        core_members_df, core_stats_df, ["crowd"], "inner"
    ).selectExpr("id", "size - copies", "anchor")
    return scratch.stage(verified_df.union(core_links_df))


def summarise_links(
    ids_df: DataFrame,
    members_df: DataFrame,
    links_df: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for every `id`.

    `component_id` is the smallest id in the connected component, and `kept` is true for the row with that id.
    `members_df` comes from `group_exact_duplicates` and `links_df` from `find_links`. Ids missing from `members_df`
    have no links.
    """
    link_counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    components_df = link_counts_df.join(
        find_connected_components(links_df.where("anchor < id"), scratch), "id", "left"
    )
    representatives_df = components_df.withColumnRenamed("id", "representative")
    member_links_df = join_lookup_table(
        members_df.select("id", "representative", "copies"),
        representatives_df,
        ["representative"],
    )
    summary_df = ids_df.join(member_links_df, "id", "left").selectExpr(
        "id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, representative, id) AS component_id",
    )
    return summary_df.withColumn("kept", F.col("id") == F.col("component_id"))


def _cluster_oversized_buckets(
    items_df: DataFrame,
    payloads_df: DataFrame,
    comparison: Comparison,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign each item in an oversized bucket a cluster (`crowd`, the leader's id) and a `core` membership flag.

    The more oversized buckets an item is in, the more central it is to its group. Each bucket's leader is its most
    central item, and each item picks the most frequent leader among its buckets. The item is then assigned to that
    leader's own pick, so that a secondary leader does not split a group. Cores expand within the chunks of a cluster,
    which is repartitioned as long as each iteration adds at least a third of the non-core items.
    """
    exploded_df = items_df.select(
        "id", "load", F.posexplode("buckets").alias("rank", "bucket")
    ).where("bucket IS NOT NULL")
    oversized_df = scratch.stage(
        exploded_df.groupBy(*_BUCKET_KEY)
        .agg(F.sum("load").alias("total"))
        .where("total > 1")
    )
    if oversized_df.isEmpty():
        return create_empty_df(items_df.sparkSession, _CLUSTER_SCHEMA)
    item_buckets_df = (
        exploded_df.join(oversized_df, _BUCKET_KEY)
        .groupBy("id", "load")
        .agg(F.collect_list(F.struct(*_BUCKET_KEY)).alias("own"))
    )
    scored_df = item_buckets_df.selectExpr(
        "id", "load", "struct(size(own), hash(id), id) AS merit", "inline(own)"
    )
    bucket_leaders_df = scratch.stage(
        scored_df.groupBy(*_BUCKET_KEY).agg(F.max("merit")["id"].alias("leader"))
    )
    most_frequent_leader = F.mode("leader", deterministic=True).alias("leader")
    item_leaders_df = scratch.stage(
        scored_df.join(bucket_leaders_df, _BUCKET_KEY)
        .groupBy("id", "load")
        .agg(most_frequent_leader)
    )
    clustered_df = join_lookup_table(
        item_leaders_df,
        item_leaders_df.selectExpr("id AS leader", "leader AS crowd"),
        ["leader"],
        "inner",
    )
    members_df = clustered_df.withColumn("core", F.lit(False))
    converged_df = create_empty_df(items_df.sparkSession, _CLUSTER_SCHEMA)
    for iteration in count():
        flagged_df = _chunk_clusters(
            members_df, iteration, items_df, payloads_df, comparison, scratch
        )
        count_exprs = F.expr("count_if(NOT core) AS outside"), F.expr(
            "count_if(joined) AS new"
        )
        expanding_df = (
            flagged_df.groupBy("crowd")
            .agg(*count_exprs)
            .where(f"outside > {_MAX_FEW_OUTLIERS} AND 2 * new >= outside")
        )
        if (
            comparison.resemblance is None
            or (expanding_df := scratch.stage(expanding_df)).isEmpty()
        ):
            return converged_df.union(flagged_df.select(*converged_df.columns))
        members_df = join_lookup_table(flagged_df, expanding_df, ["crowd"], "left_semi")
        converged_df = converged_df.union(
            join_lookup_table(flagged_df, expanding_df, ["crowd"], "left_anti").select(
                *converged_df.columns
            )
        )


def _chunk_clusters(
    members_df: DataFrame,
    salt: int,
    items_df: DataFrame,
    payloads_df: DataFrame,
    comparison: Comparison,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Hash-partition each cluster into chunks, replicate its leader to each, and flag new core members as `joined`."""
    chunk_counts_df = members_df.groupBy("crowd").agg(
        F.expr("int(ceil(sum(load))) AS chunks")
    )
    chunk_col = F.pmod(F.hash("id", F.lit(salt)), "chunks").alias("chunk")
    member_chunks_df = join_lookup_table(members_df, chunk_counts_df, ["crowd"]).select(
        "id", "load", "crowd", chunk_col, "core"
    )
    leader_chunks_df = chunk_counts_df.selectExpr(
        "crowd", "NULL", "crowd", "explode(sequence(0, chunks - 1))", "true"
    )
    chunked_df = scratch.stage(member_chunks_df.union(leader_chunks_df))
    with_sketches_df = (
        chunked_df.join(items_df.drop("load", "buckets"), "id")
        if comparison.resemblance
        else chunked_df
    )
    with_payloads_df = with_sketches_df.join(
        split_by_candidate_keys(payloads_df, chunked_df, "id")[0], "id"
    )
    partitioned_df = with_payloads_df.repartition(
        "crowd", "chunk"
    ).sortWithinPartitions("crowd", "chunk", F.isnotnull("load"), "id")
    return scratch.stage(
        partitioned_df.mapInArrow(
            partial(_mark_core_members, comparison),
            f"load double, {_CLUSTER_SCHEMA}, joined boolean",
        )
    )


def _assign_tiles(clustered_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one row per item and tile. Rows with the same non-null `settled` need no comparison within a bucket.

    In an oversized bucket, the largest such group goes into the inner chunks, which are paired only with outer chunks.
    """
    buckets_with_cluster = F.array_prepend(
        "buckets", F.col("crowd").cast("string").cast("binary")
    )
    exploded_df = (
        clustered_df.select(
            "*", F.posexplode(buckets_with_cluster).alias("rank", "bucket")
        )
        .where("bucket IS NOT NULL")
        .withColumn("settled", F.expr("if(rank > 0 OR core, crowd, NULL)"))
        .drop("buckets", "crowd", "core")
    )
    group_loads_df = exploded_df.groupBy(*_BUCKET_KEY, "settled").agg(
        F.sum("load").alias("load")
    )
    largest_group = F.expr(
        "max(struct(load, settled)) FILTER (WHERE settled IS NOT NULL) AS largest"
    )
    chunk_plans_df = (
        group_loads_df.groupBy(*_BUCKET_KEY)
        .agg(largest_group, F.sum("load").alias("total"))
        .where("total > 1")
        .selectExpr(
            *_BUCKET_KEY,
            "largest.settled AS insiders",
            "int(ceil(coalesce(largest.load, 0))) AS inner_chunks",
            "int(ceil(total - coalesce(largest.load, 0))) AS outer_chunks",
        )
    )
    chunk_expr = "if(settled = insiders, outer_chunks + pmod(hash(id), inner_chunks), pmod(hash(id), outer_chunks))"
    paired_chunks_expr = (
        "sequence(0, outer_chunks - 1 + if(chunk < outer_chunks, inner_chunks, 0))"
    )
    return (
        exploded_df.join(scratch.stage(chunk_plans_df), _BUCKET_KEY, "left")
        .fillna({"inner_chunks": 0, "outer_chunks": 1})
        .where("outer_chunks > 0")
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn("partner", F.explode(F.expr(paired_chunks_expr)))
        .withColumns(
            {
                "low_chunk": F.least("chunk", "partner"),
                "high_chunk": F.greatest("chunk", "partner"),
            }
        )
        .drop("load", "insiders", "inner_chunks", "outer_chunks", "partner")
    )


def _join_payloads(df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    return df.join(split_by_candidate_keys(payloads_df, df, "id")[0], "id")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "chunk", "id")


def _mark_core_members(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(
        iter_with_memory_release(batches), ["crowd", "chunk"]
    ):
        for rows in (batch[start:stop] for start, stop in pairwise(offsets)):
            was_core = rows["core"].to_numpy(zero_copy_only=False)
            is_core = was_core.copy()
            non_core_idx = np.flatnonzero(~was_core)
            is_core[non_core_idx] = (
                _compute_exact_similarity(
                    rows, 0 * non_core_idx, non_core_idx, comparison
                )
                > comparison.core + _EPSILON
            )
            if comparison.resemblance:
                _expand_core(is_core, rows, comparison)
            flagged_rows = rows.select(["load", "id", "crowd"]).append_column(
                "core", pa.array(is_core)
            )
            yield flagged_rows.append_column("joined", pa.array(is_core & ~was_core))[
                1:
            ]


def _compute_exact_similarity(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, comparison: Comparison
) -> np.ndarray:
    """Compute the exact similarity of the given row pairs, using only the payloads of those rows."""
    unique_idx, pairs = np.unique([left, right], return_inverse=True)
    return (
        comparison.measure(rows["payload"].take(unique_idx), *pairs.reshape(2, -1))
        if len(left)
        else np.zeros(0)
    )


def _expand_core(
    is_core: np.ndarray, rows: pa.RecordBatch, comparison: Comparison
) -> None:
    """Update `is_core` in place to include the rows found to be linked to a core member."""
    non_core_idx = np.flatnonzero(~is_core)
    unchecked_scores = comparison.resemblance(rows.take(non_core_idx), rows)
    for k in _GROWTH_ROUNDS:
        scores = unchecked_scores * is_core * ~is_core[non_core_idx, None]
        top_k = np.argsort(-scores, kind="stable")[:, :k]
        row_idx, rank_idx = np.nonzero(np.take_along_axis(scores, top_k, axis=1))
        if not len(row_idx):
            return
        unchecked_scores[row_idx, top_k[row_idx, rank_idx]] = 0
        is_link = (
            _compute_exact_similarity(
                rows, non_core_idx[row_idx], top_k[row_idx, rank_idx], comparison
            )
            >= comparison.threshold
        )
        is_core[non_core_idx[row_idx[is_link]]] = True


def _find_candidate_pairs(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in any candidate pair, each with a `partners` bitmap of the later such rows it is paired with."""
    for batch, offsets in rebatch_by_group(
        iter_with_memory_release(batches), _TILE_KEY
    ):
        get_candidate_mask = comparison.screen(batch)
        chunk, rank, low_chunk, high_chunk = (
            batch[name].to_numpy()
            for name in ("chunk", "rank", "low_chunk", "high_chunk")
        )
        group_ids = (
            batch["settled"].dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        row_indices, partner_bitmaps = [], []
        for start, stop in pairwise(offsets):
            is_diagonal = low_chunk[start] == high_chunk[start]
            right_start = (
                start
                if is_diagonal
                else start + int(chunk[start:stop].searchsorted(high_chunk[start]))
            )
            left = slice(start, stop if is_diagonal else right_start)
            right = slice(right_start, stop)
            pair_mask = get_candidate_mask(left, right, max(0, rank[start] - 1))
            if not pair_mask.any():
                continue
            pair_mask &= (group_ids[left, None] != group_ids[right]) | (
                group_ids[right] < 0
            )
            adjacency = np.zeros((stop - start, stop - start), bool)
            adjacency[: len(pair_mask), right_start - start :] = (
                np.triu(pair_mask, 1) if is_diagonal else pair_mask
            )
            paired_idx = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
            row_indices += (start + paired_idx).tolist()
            partner_bitmaps += map(
                bytes, np.packbits(adjacency[np.ix_(paired_idx, paired_idx)], axis=1)
            )
        candidates = batch.select([*_TILE_KEY, "chunk", "id", "copies"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield candidates.append_column(
            "partners", pa.array(partner_bitmaps, pa.binary())
        )


def _verify_candidate_pairs(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(
        iter_with_memory_release(batches), _TILE_KEY
    ):
        ids = batch["id"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        anchors = ids.copy()
        for start, stop in pairwise(offsets):
            tile = slice(start, stop)
            left, right = np.nonzero(
                np.unpackbits(
                    binary_to_matrix(batch["partners"][tile], np.uint8), axis=1
                )
            )
            is_link = (
                comparison.measure(batch["payload"][tile], left, right)
                >= comparison.threshold
            )
            left, right = left[is_link], right[is_link]
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            np.add.at(link_counts[tile], src, copy_counts[tile][dst])
            min_ids = anchors[tile]
            while (min_ids[left] != min_ids[right]).any():
                np.minimum.at(min_ids, src, min_ids[dst])
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "anchor": anchors}
        ).filter(link_counts > 0)
