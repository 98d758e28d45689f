"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame."""

from collections.abc import Callable
from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.scratch import ScratchDirectory, resolve_output_dir
from spanlake.llm import (
    embedding_dedup,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    token_store,
)
from spanlake.llm.bpe import BpeCodec
from spanlake.llm.fixity import audit_replicas
from spanlake.llm.line_dedup import LineIndex
from spanlake.llm.lsh_forest import LshForest
from spanlake.llm.resampling import Resampler
from spanlake.llm.search import SearchIndex
from spanlake.llm.tokenizing import tokenizer_path
from spanlake.llm.toxicity import ToxicityModel
from spanlake.llm.warc import write_warc
from spanlake.sources.tables import SourceTables

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID, PAD_ID = 2, 0
CAPTURE_TIME = datetime(2024, 2, 15, tzinfo=UTC)
TOXICITY_THRESHOLD = 0.3


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the named query's expected result over the same tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return SourceTables(spark, folder).spread(name)


def stored_token_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store (in `output` if given) and read back their offsets, sizes and checksums."""
    store_path = resolve_output_dir(spark, output, "tokens").location
    token_store.write_token_store(
        read_table(spark, folder), store_path, tokenizer_path(TOKENIZER_FILE), END_ID
    )
    tokens = token_store.read_token_store(spark, store_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with the BPE automaton, and return digests of its token ids and decoded text."""
    round_tripped = BpeCodec(spark, tokenizer_path(TOKENIZER_FILE)).round_trip(
        read_table(spark, folder)
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbor count at a cosine similarity threshold of 0.95, and its connected component."""
    return embedding_dedup.link_embeddings(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets. Return counts per pattern, a digest of pattern spans, and all spans as text."""
    docs = read_table(spark, folder)
    scanner = secret_scan.SecretScanner.train(
        secret_scan.generate_labelled_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return secret_scan.find_secrets(docs, scanner).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_table(spark, folder), tokenizer_path(TOKENIZER_FILE)
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 100+ bytes. Return per-document removal counts and a digest of the kept text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_passages.remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def replica_damage(
    spark: SparkSession, folder: str, replicate: Callable[[str, str], object]
) -> DataFrame:
    """Write all pages as WARC files, copy them with `replicate`, and return the faults found by auditing the copy."""
    with ScratchDirectory(spark, "replicas") as scratch:
        original_path = scratch.path("original")
        replica_path = scratch.path("copy")
        write_warc(read_table(spark, folder, "pages"), original_path, CAPTURE_TIME)
        replicate(original_path, replica_path)
        return audit_replicas(spark, original_path, {"copy": replica_path})


def dropped_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines shared by 3+ documents. Return per-document line counts and a digest of the kept text."""
    docs = read_table(spark, folder)
    cleaned = LineIndex.empty(spark).insert(docs).report(docs)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate count (80% overlap of five-word shingles) and its duplicate cluster."""
    return LshForest().link(read_table(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.assess_documents(read_table(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and return the top 20 search hits for each benchmark item."""
    benchmark = SourceTables(spark, folder)["benchmark"]
    with ScratchDirectory(spark, "search-index") as scratch:
        return SearchIndex.build(
            read_table(spark, folder), scratch.location, query_log=benchmark
        ).search(benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels with a 25% holdout, and return each document's score and prediction."""
    docs = read_table(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.fit(
        docs, SourceTables(spark, folder)["labels"].where(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json(F.struct("markers", F.col("evidence").alias("examples"))).alias(
            "evidence"
        ),
    )


def importance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    return Resampler(longest=1).weigh(
        read_table(spark, folder), SourceTables(spark, folder)["benchmark"]
    )
