"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full dataset."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import find_contamination
from daybook.llm.jaccard_join import find_similarity_groups
from daybook.llm.mixing import mix_sources
from daybook.llm.pii.candidates import BASE_PII_KINDS
from daybook.llm.pii.detection import find_personal_data
from daybook.llm.sharding import ShardLookupTable, write_shards
from daybook.llm.substring_dedup import remove_duplicate_substrings
from daybook.llm.token_counts import WordPieceAutomaton, count_tokens
from daybook.llm.toxicity.scoring import THRESHOLD, score_toxicity, train_toxicity
from daybook.llm.vector_search import quantize, top_k
from daybook.llm.warc import read_archives, write_archives
from daybook.sources.datasets import read_dataset
from daybook.sources.scratch import new_work_folder

N_SHARDS = 64
VOCABULARY_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_dataset(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on the training split and score every document."""
    documents = read_dataset(spark, data_dir, "documents")
    model = train_toxicity(documents, training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return counts and a checksum per document."""
    return remove_duplicate_substrings(
        read_dataset(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources with temperature sampling and return one row per document draw."""
    sampled_df = mix_sources(read_dataset(spark, data_dir, "documents"))
    return sampled_df.select(
        "doc_id", "source", "epoch", "token_offset", "n_tokens", "weight"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedy WordPiece tokens per document.

    The vocabulary is loaded from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    automaton = WordPieceAutomaton.from_sentencepiece(model_path)
    counts_df = count_tokens(read_dataset(spark, data_dir, "documents"), automaton)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read back each document's slot and shard."""
    documents = read_dataset(spark, data_dir, "documents")
    sharded_df = write_shards(
        documents, ShardLookupTable.even(N_SHARDS), new_work_folder(spark).uri
    )
    return sharded_df.select("doc_id", "slot", "shard")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    location = new_work_folder(spark).uri
    write_archives(read_dataset(spark, data_dir, "pages"), location, datetime.now(UTC))
    return read_archives(spark, location).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize(F.col("embedding"), 1024))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have Jaccard similarity >= 0.75."""
    return find_similarity_groups(read_dataset(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched test items."""
    contamination_df = find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
