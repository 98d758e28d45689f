"""Remove boilerplate lines using an incremental index that supports inserting and deleting documents.

A line's key is the line with leading and trailing ASCII whitespace trimmed and ASCII letters lowercased. A key
that meets the minimum length and document frequency is *boilerplate*. Its lines are dropped from every
document that contains it except the one with the largest id. The index has three tables:

    references   the line numbers at which each key occurs in each document
    counts       the exact document frequency and the largest document id for each key
    filters      cuckoo filters of the boilerplate keys, in shards of bounded size

A key is inserted into its filter when its count reaches the threshold and deleted when the count drops below it.
Cleaning probes the filters first, then checks the few matches against the exact counts to remove false positives.
Texts are never modified in place, so deleting documents restores lines that no longer qualify as boilerplate.
An update shuffles only the counts it may affect, and sends each filter only the keys to insert or delete.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import escape_glob
from spanlake.core.frames import create_empty_df, create_single_row_df
from spanlake.core.keyed import total
from spanlake.core.scratch import checkpoint, stage
from spanlake.functions.binding import let
from spanlake.llm.arrays import (
    list_lengths,
    lists,
    concat_ranges,
    split_batches_by_bytes,
)
from spanlake.llm.corpus import (
    select_unique_texts,
    deduplicate_by_id,
    split_by_candidate_keys,
    checkpoint_step,
    text_or_empty,
    select_texts,
    with_updated_text,
)
from spanlake.llm.cuckoo import CuckooFilter, FilterFullError

_SCHEMAS = {
    "references": "key binary, doc_id long, lines array<int>",
    "counts": "key binary, n_docs long, keeper long",
    "filters": "shard int, stored binary",
}
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LineRules:
    """Boilerplate thresholds and memory limits for a `LineIndex`.

    A key is boilerplate if it has at least `min_chars` code points and occurs in at least `min_docs` documents.
    The other settings affect only memory use. A task holds at most about `shard_keys` keys or references. Filters
    are broadcast if their total size is at most `broadcast_bytes`; otherwise references are shuffled by shard.
    """

    min_chars: int = 20
    min_docs: int = 3
    shard_keys: int = 1_000_000
    broadcast_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. `insert` and `delete` return a new snapshot backed by shared storage.

    A null or empty text counts as one empty line, and texts and lines may be of any length. Rows with a null id are
    not indexed and keep all their lines. For duplicate ids, only the row whose text sorts last is indexed and
    returned. Other columns are ignored or passed through, and empty input gives empty output.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    rules: LineRules
    shards: int = 1

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules = LineRules()) -> Self:
        return cls(
            *(create_empty_df(spark, schema) for schema in _SCHEMAS.values()), rules
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        root = escape_glob(folder)
        settings = spark.read.parquet(f"{root}/settings").first().asDict()
        shards = settings.pop("shards")
        tables = (
            spark.read.schema(schema).parquet(f"{root}/{name}")
            for name, schema in _SCHEMAS.items()
        )
        return cls(*tables, LineRules(**settings), shards)

    def save(self, folder: str) -> None:
        """Write the snapshot to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = [
            F.lit(value).alias(name)
            for name, value in (asdict(self.rules) | {"shards": self.shards}).items()
        ]
        create_single_row_df(self.counts.sparkSession, *settings).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents, replacing any indexed document with the same id."""
        texts = select_unique_texts(docs)
        new_refs = checkpoint_step(
            texts.mapInArrow(
                partial(_extract_line_references, self.rules.min_chars),
                _SCHEMAS["references"],
            )
        )
        return self._changed(new_refs, texts.select("doc_id"))

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents by id, as if they had never been inserted. Unknown ids are ignored."""
        return self._changed(self.references.limit(0), docs.select("doc_id"))

    def dropped_lines(self) -> DataFrame:
        """Return the zero-based line numbers to remove, as `dropped`, for each indexed document that has any."""
        boilerplate_refs = self._filtered_references().join(
            self.counts.where(self._is_boilerplate("n_docs")), "key"
        )
        drops_by_doc = boilerplate_refs.where("doc_id != keeper").groupBy("doc_id")
        return drops_by_doc.agg(F.flatten(F.collect_list("lines")).alias("dropped"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines, preserving all columns. `docs` must be unchanged since they were inserted."""
        docs = deduplicate_by_id(docs)
        drops = self.dropped_lines()
        return with_updated_text(
            docs.join(drops, "doc_id", "left"), docs, _remove_lines(drops["dropped"])
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_lines` before cleaning, `n_dropped` and non-null cleaned `text`."""
        return (
            deduplicate_by_id(select_texts(docs))
            .join(self.dropped_lines(), "doc_id", "left")
            .select(
                "doc_id",
                (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
                F.coalesce(F.array_size("dropped"), F.lit(0))
                .cast("long")
                .alias("n_dropped"),
                F.coalesce(_remove_lines(F.col("dropped")), "text").alias("text"),
            )
        )

    def _is_boilerplate(self, count_col: str) -> Column:
        return F.col(count_col) >= self.rules.min_docs

    def _changed(self, new_refs: DataFrame, removed_ids: DataFrame) -> Self:
        # A removed document may be a key's `keeper`, so re-aggregate its keys from their remaining references.
        stale_keys = (
            self.references.join(removed_ids, "doc_id", "left_semi")
            .select("key")
            .distinct()
        )
        if stale_keys.isEmpty():
            stale_keys = stale_keys.limit(0)
            remaining_refs = self.references
        else:
            stale_keys, remaining_refs = map(
                checkpoint,
                (stale_keys, self.references.join(removed_ids, "doc_id", "left_anti")),
            )
        affected = unaffected = self.counts.limit(0)
        if not self.counts.isEmpty():
            affected, unaffected = split_by_candidate_keys(
                self.counts, new_refs.select("key").union(stale_keys), "key"
            )
        base_counts = affected.join(
            stale_keys.withColumn("stale", F.lit(True)), "key", "left"
        ).selectExpr(
            "key",
            "if(stale, 0, n_docs) AS n_docs",
            "if(stale, NULL, keeper) AS keeper",
            "n_docs AS before",
        )
        increments = new_refs.unionByName(
            remaining_refs.join(stale_keys, "key", "left_semi")
        ).selectExpr("key", "1", "doc_id", "0")
        aggs = [
            F.sum("n_docs").alias("n_docs"),
            F.max("keeper").alias("keeper"),
            F.sum("before").alias("before"),
        ]
        counts = checkpoint(
            base_counts.union(increments)
            .groupBy("key")
            .agg(*aggs)
            .union(unaffected.select("*", "n_docs"))
        )

        min_shards = math.ceil(
            counts.where(self._is_boilerplate("n_docs")).count() / self.rules.shard_keys
        )
        shards = self.shards if min_shards <= self.shards else 2 * min_shards
        return replace(
            self,
            references=new_refs.unionByName(remaining_refs),
            counts=counts.where("n_docs > 0").drop("before"),
            filters=self._changed_filters(counts, shards),
            shards=shards,
        )

    def _changed_filters(self, counts: DataFrame, shards: int) -> DataFrame:
        """Update the filters incrementally, rebuilding missing or overflowing ones from their exact keys."""
        flags = (
            self._is_boilerplate("before").alias("was"),
            self._is_boilerplate("n_docs").alias("now"),
        )
        keys = _with_shard_and_hash(counts.select("key", *flags), shards).drop("key")
        schema = _SCHEMAS["filters"]
        updated = self.filters.limit(0)
        if shards == self.shards and not self.filters.isEmpty():
            changes = keys.where("was != now").groupBy("shard")
            updated = checkpoint(
                self.filters.groupBy("shard")
                .cogroup(changes)
                .applyInArrow(_update_shard, schema)
            )
            keys = keys.join(stage(updated.select("shard")), "shard", "left_anti")
        return updated.union(
            checkpoint(
                keys.where("now").groupBy("shard").applyInArrow(_build_shard, schema)
            )
        )

    def _filtered_references(self) -> DataFrame:
        """Return the references whose key matches the boilerplate filters, including false positives."""
        sharded_refs = _with_shard_and_hash(self.references, self.shards)
        if (
            self.filters.agg(total(F.length("stored"))).first()[0]
            <= self.rules.broadcast_bytes
        ):
            broadcast_filters = sharded_refs.sparkSession.sparkContext.broadcast(
                dict(self.filters.collect())
            )
            return sharded_refs.mapInArrow(
                partial(_probe_all_shards, broadcast_filters), _SCHEMAS["references"]
            )
        # Salt skewed shards, such as one containing a very common line, to spread the probes across several tasks.
        per_shard = _with_shard_and_hash(self.counts, self.shards).groupBy("shard")
        salt_counts = checkpoint(
            per_shard.agg(
                F.ceil(F.sum("n_docs") / self.rules.shard_keys).alias("salts")
            )
        )
        salted_refs = sharded_refs.join(salt_counts, "shard").withColumn(
            "salt", F.pmod(F.xxhash64("key", "doc_id"), "salts")
        )
        salted_filters = self.filters.join(salt_counts, "shard").withColumn(
            "salt", F.explode(F.expr("sequence(0, salts - 1)"))
        )
        cogrouped = (
            salted_filters.drop("salts")
            .groupBy("shard", "salt")
            .cogroup(salted_refs.drop("salts").groupBy("shard", "salt"))
        )
        return cogrouped.applyInArrow(_probe_shard, _SCHEMAS["references"])


def _with_shard_and_hash(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumns(
        {"shard": F.pmod(F.hash("key"), F.lit(shards)), "hash": F.xxhash64("key")}
    )


def _remove_lines(dropped: Column) -> Column:
    """Return the row's text without the line numbers in `dropped`, or null if `dropped` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return F.when(
        dropped.isNotNull(), let(F.split(text_or_empty(), "\n"), join_remaining_lines)
    )


def _extract_line_references(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and key of at least `min_chars`. Keys are stored as 16-byte SHA-256 prefixes."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        is_long = pc.utf8_length(keys).to_numpy() >= min_chars
        encoded, line_counts = keys.filter(is_long).view(
            pa.binary()
        ).dictionary_encode(), list_lengths(lines)
        row_idx = np.repeat(np.arange(len(batch)), line_counts)[is_long]
        line_numbers = concat_ranges(0, line_counts)[is_long]
        group_ids = row_idx * len(encoded.dictionary) + encoded.indices.to_numpy()
        order = np.argsort(group_ids, kind="stable")
        group_starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
        digests = [
            hashlib.sha256(key).digest()[:16]
            for key in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        yield pa.record_batch(
            {
                "key": pa.array(digests, pa.binary()).take(
                    encoded.indices.take(order[group_starts])
                ),
                "doc_id": batch["doc_id"].take(row_idx[order[group_starts]]),
                "lines": lists(
                    np.append(group_starts, len(order)),
                    line_numbers[order].astype(np.int32),
                ),
            }
        )


def _build_shard(members: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": members["shard"][:1],
            "stored": [CuckooFilter.of(members["hash"].to_numpy()).to_bytes()],
        }
    )


def _update_shard(previous: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. Return no rows if the filter is missing or overflows."""
    if not len(previous):
        return previous
    hashes = changes["hash"].to_numpy()
    is_insert = changes["now"].to_numpy()
    cuckoo_filter = CuckooFilter(previous["stored"][0].as_py())
    cuckoo_filter.delete(hashes[~is_insert])
    try:
        cuckoo_filter.insert(hashes[is_insert])
    except FilterFullError:
        return previous[:0]
    return pa.table({"shard": previous["shard"], "stored": [cuckoo_filter.to_bytes()]})


def _probe_all_shards(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = {
        shard: CuckooFilter(serialised) for shard, serialised in shared.value.items()
    }
    for batch in batches:
        shards = batch["shard"].to_numpy()
        hashes = batch["hash"].to_numpy()
        is_match = np.zeros(len(batch), bool)
        for shard, cuckoo_filter in filters.items():
            is_match[shards == shard] = cuckoo_filter.contains(hashes[shards == shard])
        yield batch.select(["key", "doc_id", "lines"]).filter(is_match)


def _probe_shard(filters: pa.Table, references: pa.Table) -> pa.Table:
    projected = references.select(["key", "doc_id", "lines"])
    if not len(filters):
        return projected[:0]
    return projected.filter(
        CuckooFilter(filters["stored"][0].as_py()).contains(
            references["hash"].to_numpy()
        )
    )
