"""Self-join documents on the Jaccard similarity of word shingles, using a MinHash LSH forest (Bawa et al., 2005).

A document's signature is split into one label per tree. Each tree is a prefix trie of labels, stored as
rows sorted by prefix so that the documents under a node are contiguous. Two documents are candidates
if they share a node, and a pair with similarity `s` shares a node at depth `d` with probability `s**d`.

Each tree is sorted by full label, and a single pass compares every label with its neighbours. The longer of the two
common prefixes is the deepest node a document shares with another, and the search starts there. Long prefixes
reduce false positives and short ones improve recall, so the prefix length adapts to the data:

1. In a sparse sub-trie, the prefix is shortened to include each successive neighbour, until the next one
   shares fewer than `min_depth` hashes. The cost is negligible.
2. In crowded sub-tries, which are caused by boilerplate, a document's prefixes are shortened one level at a time,
   only until its trees together reach the target recall.
3. A crowded sub-trie is cut at the shortest prefix required by any of its documents.

Candidates that pass a signature similarity prefilter are then verified against the full texts.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.llm.arrays import (
    matrix_to_binary,
    to_byte_buffer,
    iter_with_memory_release,
    binary_to_matrix,
    split_batches_by_bytes,
)
from spanlake.llm.corpus import (
    select_unique_texts,
    deduplicate_by_id,
    split_by_candidate_keys,
    workspace,
)
from spanlake.llm.shingles import jaccard, minhash_signatures
from spanlake.llm.similarity import (
    Comparison,
    group_exact_duplicates,
    find_links,
    summarise_links,
)

_SKETCH_SCHEMA = "id long, digest binary, load double, signature binary"
_BATCH_BYTES = 2**19
# Prune a pair only if its signature match count is this many standard deviations below the mean at the threshold.
_DEVIATIONS = 6


@dataclass(frozen=True)
class LshForest:
    """Links documents whose shingles of `shingle_words` words have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. Pairs below it are never linked. A sub-trie is crowded if it has more than `crowd` documents.
    A task compares at most two chunks of about `chunk_rows` documents or `chunk_bytes` of text at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    min_depth: int = 4
    crowd: int = 64
    chunk_rows: int = 512
    chunk_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.min_depth <= self.depth):
            raise ValueError(
                "the threshold must be in (0, 1], and min_depth between 1 and depth"
            )
        if self.recall_at(0, self.depth) < self.recall:
            raise ValueError("this recall needs more trees or a smaller min_depth")

    def recall_at(self, crowded_trees: int, depth: int) -> float:
        """Return the recall for a pair at the threshold, using `depth` in crowded trees and `min_depth` elsewhere."""
        p_miss_crowded, p_miss_sparse = (
            1 - self.threshold**length for length in (depth, self.min_depth)
        )
        return 1 - p_miss_crowded**crowded_trees * p_miss_sparse ** (
            self.trees - crowded_trees
        )

    def crowded_depth(self, crowded_trees: int) -> int:
        """Return the largest depth that meets the target recall for a document in this many crowded sub-tries."""
        depth = self.depth
        while (
            depth > self.min_depth
            and self.recall_at(crowded_trees, depth) < self.recall
        ):
            depth -= 1
        return depth

    def link(self, docs: DataFrame) -> DataFrame:
        """Group near-duplicate documents into connected components.

        Returns one row per `doc_id` with `n_links`, `class_id` (the smallest id in its component) and `kept`
        (whether the row has that id).

        Texts are never truncated; see `shingles` for tokenisation. Identical texts are always linked, except that
        null, empty or blank texts are never linked. Rows with a null id are dropped, and for duplicate ids the text
        that sorts last is used. Other columns are ignored, and empty input gives empty output.
        """
        return self._join(docs, counted=True)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Like `link`, but without `n_links`, and much cheaper for large clusters of near-duplicates.

        Documents transitively linked to the same leader belong to one component whether or not they are linked
        directly, so those pairs are not compared.
        """
        return self._join(docs, counted=False).drop("n_links")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, with all its columns. Rows with a null id are kept."""
        docs = deduplicate_by_id(docs)
        duplicate_ids = self.classes(docs).where("NOT kept").select("doc_id")
        candidates, non_candidates = split_by_candidate_keys(
            docs, duplicate_ids, "doc_id"
        )
        return non_candidates.unionByName(
            candidates.join(duplicate_ids, "doc_id", "left_anti")
        )

    def _join(self, docs: DataFrame, counted: bool) -> DataFrame:
        core_args = (
            ((1 + self.threshold) / 2, None)
            if counted
            else (self.threshold, self._resemblance)
        )
        comparison = Comparison(
            self._screen,
            partial(jaccard, size=self.shingle_words),
            self.threshold,
            *core_args
        )
        texts = select_unique_texts(docs).toDF("id", "payload")
        with workspace(docs.sparkSession, "lsh-forest") as scratch:
            sketches = scratch.stage(texts.mapInArrow(self._sketch, _SKETCH_SCHEMA))
            members = scratch.stage(group_exact_duplicates(sketches))
            items = self._place(
                members.where("id = representative").drop("representative"), scratch
            )
            links = find_links(items, texts, comparison, scratch)
            summary = summarise_links(texts.select("id"), members, links, scratch)
            return checkpoint(
                summary.withColumnsRenamed({"id": "doc_id", "component_id": "class_id"})
            )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES):
            has_words, signatures = minhash_signatures(
                batch["payload"], self.shingle_words, self.trees * self.depth
            )
            content, offsets = to_byte_buffer(batch["payload"])
            starts, ends = offsets[:-1][has_words], offsets[1:][has_words]
            digests = [
                hashlib.sha256(content[start:end]).digest()[:16]
                for start, end in zip(starts, ends)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"].filter(has_words),
                    "digest": pa.array(digests, pa.binary()),
                    "load": np.clip(
                        (ends - starts) / self.chunk_bytes, 1 / self.chunk_rows, 1
                    ),
                    "signature": matrix_to_binary(signatures),
                }
            )

    def _prefix(self, tree: Column, depth: Column | int) -> Column:
        """Return the first `depth` hashes of the row's label in the given tree."""
        return F.substring("signature", tree * 2 * self.depth + 1, 2 * depth)

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter sorted leaves to those that share a prefix of at least `min_depth` hashes with a neighbour.

        Adds `matched`, the longest common prefix (LCP) length with a neighbour, and `shortest`, the shortest with a
        neighbour in the same sub-trie. Neighbours across batch boundaries are unknown, so both extremes are assumed.
        """
        for batch in filter(len, iter_with_memory_release(batches)):
            labels = binary_to_matrix(batch["label"], np.uint16)
            trees = batch["tree"].to_numpy()
            lcp = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1) * (
                trees[1:] == trees[:-1]
            )
            padded_lcp = np.pad(lcp, 1, constant_values=self.depth)
            subtrie_lcp = np.pad(
                np.where(lcp >= self.min_depth, lcp, self.depth),
                1,
                constant_values=self.min_depth,
            )
            max_lcp = np.maximum(padded_lcp[1:], padded_lcp[:-1])
            min_lcp = np.minimum(subtrie_lcp[1:], subtrie_lcp[:-1])
            annotated = batch.append_column("matched", pa.array(max_lcp)).append_column(
                "shortest", pa.array(min_lcp)
            )
            yield annotated.filter(max_lcp >= self.min_depth)

    def _place(self, sketches: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return documents that share a node in any tree, with per-tree `depths` and those prefixes as `buckets`."""
        tree_ids = F.lit(list(range(self.trees)))
        tree = F.col("tree")
        label = self._prefix(tree, self.depth).alias("label")
        leaves = sketches.withColumn("tree", F.explode(tree_ids)).select(
            "id", tree, label
        )
        # Sorting by label prefix first interleaves the trees, but keeps sub-tries contiguous and balances partitions.
        sort_keys = F.substring("label", 1, 2 * self.min_depth), tree, "label", "id"
        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        matches = sorted_leaves.mapInArrow(
            self._walk, "id long, tree int, label binary, matched long, shortest long"
        )
        matches = scratch.stage(
            matches.withColumn("root", F.xxhash64(*sort_keys[:2])).drop("label")
        )
        subtrie_stats = matches.groupBy("root").agg(
            F.count("*").alias("count"), F.min("shortest").alias("top")
        )
        subtries = subtrie_stats.where("count > 1").select(
            "root", "top", (F.col("count") > self.crowd).alias("crowded")
        )
        entries = scratch.stage(join_lookup_table(matches, subtries, ["root"], "inner"))

        crowded = entries.where("crowded")
        depth_by_count = F.lit(
            [self.crowded_depth(count) for count in range(self.trees + 1)]
        )
        required_depths = crowded.groupBy("id").agg(
            depth_by_count[F.count("*").cast("int")].alias("depth")
        )
        cut_depths = (
            crowded.join(required_depths, "id")
            .groupBy("root")
            .agg(F.min("depth").alias("depth"))
        )
        with_depth = join_lookup_table(entries, cut_depths, ["root"]).withColumn(
            "depth", F.coalesce("depth", "top")
        )
        depth_by_tree = F.map_from_entries(F.collect_list(F.struct(tree, "depth")))
        doc_depths = (
            with_depth.where("matched >= depth")
            .groupBy("id")
            .agg(depth_by_tree.alias("depth_of"))
        )
        depths = F.transform(
            tree_ids,
            lambda tree_id: F.coalesce(F.col("depth_of")[tree_id], F.lit(0)).cast(
                "tinyint"
            ),
        )
        candidates, _ = split_by_candidate_keys(sketches, entries, "id")
        items = scratch.stage(
            candidates.join(doc_depths.select("id", depths.alias("depths")), "id")
        )
        buckets = F.transform(
            "depths",
            lambda depth, tree_id: F.when(depth > 0, self._prefix(tree_id, depth)),
        )
        return items.withColumn("buckets", buckets)

    def _least_agreement(self) -> float:
        expected = self.threshold * self.trees * self.depth
        return expected - _DEVIATIONS * math.sqrt(expected * (1 - self.threshold))

    def _resemblance(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        right_signatures = binary_to_matrix(right["signature"], np.uint16)
        match_counts = np.zeros((len(left), len(right)), np.int32)
        for row, signature in enumerate(left["signature"].to_pylist()):
            match_counts[row] = (
                right_signatures == np.frombuffer(signature, np.uint16)
            ).sum(axis=1)
        return match_counts * (match_counts >= self._least_agreement())

    def _screen(
        self, batch: pa.RecordBatch
    ) -> Callable[[slice, slice, int], np.ndarray]:
        signatures = binary_to_matrix(batch["signature"], np.uint16)
        depths = batch["depths"].flatten().to_numpy()
        prefixes = signatures.reshape(-1, self.depth) * (
            np.arange(self.depth) < depths[:, None]
        )
        prefix_ids = matrix_to_binary(prefixes).dictionary_encode().indices.to_numpy()
        node_ids = np.where(
            depths > 0, prefix_ids, -1 - np.arange(len(depths), dtype=np.int32)
        ).reshape(-1, self.trees)
        min_matches = self._least_agreement()

        def build_candidate_mask(
            left: slice, right: slice, tree_index: int
        ) -> np.ndarray:
            mask = (
                node_ids[left, None, :tree_index] != node_ids[None, right, :tree_index]
            ).all(axis=2)
            for row in np.flatnonzero(mask.any(axis=1)):
                cols = np.flatnonzero(mask[row])
                mask[row, cols] = (
                    signatures[right][cols] == signatures[left][row]
                ).sum(axis=1) >= min_matches
            return mask

        return build_candidate_mask
