"""Exact self-join of documents on the Jaccard similarity of their word shingles.

PartEnum signatures (``partenum``) are computed for every document and counted across the corpus, so
each document can select its rarest ones. Only documents that select a common signature can be
similar. Candidate pairs become edges once verified against their full shingle sets. Identical sets
are deduplicated, with the smallest id as their representative.

Grouping needs far fewer comparisons than enumerating all edges, and runs in two stages:

1. Compare each set with pivots, the most typical sets among those that share its signatures. This
   connects most of a near-duplicate cluster with two comparisons per member.
2. Assign a main group to each signature that still spans several groups. Sets that select any of
   that group's signatures form a candidate pool. Only sets outside the main group are compared with
   the rest of the pool, which finds every cross-group edge and skips pairs within a group. Pools
   with many outside sets are also blocked by prefix shingle: with shingles ordered rarest first,
   both sets must have enough remaining to reach the threshold. This prunes near misses around a
   cluster. The remaining pairs are filtered by a bit sketch, in tiles of bounded size.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm import arrays, blocks
from daybook.llm.columns import pack_row
from daybook.llm.partenum import CandidateSignatures, Signatures
from daybook.llm.shingles import PackedSets, build_shingle_sets
from daybook.llm.shipping import ship_library
from daybook.operators.components import connected_components
from daybook.operators.names import column_named
from daybook.operators.skew import enable_skew_join
from daybook.operators.versions import first_per_key
from daybook.sources.scratch import ScratchTable, materialize

_SKETCH_COLUMNS = [f"sketch_{number}" for number in range(8)]
_PROFILES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("rarity", pa.float64()),
        ("signatures", pa.list_(pa.int64())),
        ("shingles", pa.list_(pa.int64())),
        *((name, pa.int64()) for name in _SKETCH_COLUMNS),
    ]
)
_PORTION_BYTES = 1 << 18
# Comparing each set in a pool with this many sketches is cheaper than ranking its shingles.
_FEW_OUTSIDE = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class JoinOptions:
    """Join options. Sets of ``shingle_words``-word shingles match at or above ``threshold``.

    The work per group in a task is limited to ``block_bytes`` of text and ``tile_rows`` squared
    comparisons. Neither setting affects the result.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    block_bytes: int = blocks.BLOCK_BYTES
    tile_rows: int = 2_048

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("threshold must be a Fraction above 0 and at most 1")


class SimilarPairs(NamedTuple):
    """``links``: ``(left_id, right_id, similarity)`` between representatives, smaller id first.
    ``members``: ``(doc_id, n_shingles, representative)`` for every document."""

    links: DataFrame
    members: DataFrame


def find_similarity_groups(
    docs: DataFrame,
    options: JoinOptions = JoinOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group similar documents into connected components, each labeled by its smallest id.

    Returns ``(doc_id, n_shingles, component_id)``. Shingles come from ``build_shingle_sets`` and
    are compared by their 64-bit hashes. Null, empty or blank texts have no shingles and match
    nothing; a text can be any length that fits in a task. Rows that share an id, such as duplicate
    rows, count as one document with the minimum text. Rows with a null id are dropped, other
    columns are ignored, and empty input gives empty output.
    """
    return _compute_groups(_prepare_corpus(docs, options, id_col, text_col), options)


def find_similar_pairs(
    docs: DataFrame,
    options: JoinOptions = JoinOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, following the rules of ``find_similarity_groups``.

    A cluster of n near duplicates has up to n squared pairs, so prefer groups when they suffice.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        sets, members = _deduplicate_sets(
            _prepare_corpus(docs, options, id_col, text_col), options
        )
        postings = _build_postings(sets.withColumn("group", F.col("doc_id")))
        pairs = _find_cross_group_candidates(postings, sets, options, ScratchTable())
    return SimilarPairs(
        _verified(pairs.select("left_id", "right_id"), sets, options), members
    )


def drop_near_duplicates(
    docs: DataFrame,
    options: JoinOptions = JoinOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similarity_groups`` group, unchanged.

    Ties on id are broken by the minimum text. All rows with a null id are kept. The ids to drop
    are materialized first, so Spark avoids reshuffling the documents when there are few of them.
    """
    corpus = _prepare_corpus(docs, options, id_col, text_col)
    duplicates = _compute_groups(corpus, options).where(
        F.col("doc_id") != F.col("component_id")
    )
    rows = docs.select(
        pack_row(docs).alias("row"), column_named(id_col).cast("long").alias("doc_id")
    )
    if corpus.has_repeated_id:
        has_id = F.col("doc_id").isNotNull()
        unique_rows = first_per_key(
            rows.where(has_id), ["doc_id"], F.col("row")[text_col]
        )
        rows = unique_rows.union(rows.where(~has_id))
    return rows.join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")


def _prepare_corpus(
    docs: DataFrame, options: JoinOptions, id_col: str, text_col: str
) -> blocks.Corpus:
    docs_with_id = docs.where(column_named(id_col).isNotNull())
    return blocks.measure_corpus(docs_with_id, id_col, text_col, options.block_bytes)


def _compute_groups(corpus: blocks.Corpus, options: JoinOptions) -> DataFrame:
    with _eager_shuffle_cleanup(corpus.texts.sparkSession):
        sets, members = _deduplicate_sets(corpus, options)
        with ScratchTable() as table:
            pivot_edges = _verified(
                _pair_with_pivot_sets(sets, options, table), sets, options
            )
            initial_groups = connected_components(
                pivot_edges.select("left_id", "right_id")
            )
        with ScratchTable() as table:
            postings = _build_postings(
                _relabel_groups(
                    sets.withColumn("group", F.col("doc_id")), initial_groups
                )
            )
            cross_edges = _verified(
                _find_cross_group_candidates(postings, sets, options, table),
                sets,
                options,
            )
            merged_groups = connected_components(
                cross_edges.select("left_group", "right_group")
            )
    grouped = members.withColumnRenamed("representative", "group")
    grouped = _relabel_groups(_relabel_groups(grouped, initial_groups), merged_groups)
    return grouped.select("doc_id", "n_shingles", F.col("group").alias("component_id"))


def _deduplicate_sets(
    corpus: blocks.Corpus, options: JoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return profiles of distinct sets with selected signatures, and each doc's representative."""
    texts, n_blocks = corpus.texts, corpus.n_blocks
    ship_library(texts.sparkSession)
    if corpus.has_crowded_id:
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))

    def count_signatures(rows: pa.Table) -> pa.Table:
        parts = [
            blocks.hashes_to_fingerprints(s.usable(), n_blocks)
            for _, s in _iter_signature_batches(rows, options)
        ]
        return blocks.emit_fingerprint_counts(
            rows["block"][0].as_py(), np.concatenate(parts)
        )

    def select_signatures(rows: pa.Table, repeated_fingerprints: pa.Table) -> pa.Table:
        occurrences = blocks.FingerprintCounts(repeated_fingerprints)
        parts = []
        for doc_ids, signatures in _iter_signature_batches(rows, options):
            counts = occurrences.of(
                blocks.hashes_to_fingerprints(signatures.usable(), n_blocks)
            )
            parts.append(
                _build_profiles(doc_ids, signatures.sets, signatures.listed(counts))
            )
        return pa.concat_tables(parts)

    # Both passes over the blocks reuse the same shuffle.
    by_block = blocks.deal(texts, n_blocks, "doc_id")
    block_counts = by_block.applyInArrow(count_signatures, blocks.FINGERPRINTS.schema)
    cogrouped = by_block.cogroup(
        blocks.find_repeated_fingerprints(block_counts).groupBy("target")
    )
    profiles = materialize(
        cogrouped.applyInArrow(select_signatures, from_arrow_schema(_PROFILES))
    )

    first_values = [
        F.first(name).alias(name) for name in _PROFILES.names[1:] if name != "digest"
    ]
    candidates = profiles.where(F.col("digest").isNotNull())
    sets = materialize(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *first_values)
    )
    with_representative = candidates.join(
        sets.select("digest", F.col("doc_id").alias("first")), "digest"
    )
    singletons = profiles.where(F.col("digest").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    members = with_representative.select("doc_id", "n_shingles", "first").union(
        singletons
    )
    return sets, members.toDF("doc_id", "n_shingles", "representative")


def _iter_signature_batches(
    rows: pa.Table, options: JoinOptions
) -> Iterator[tuple[np.ndarray, Signatures]]:
    """Yield the ids and signatures of a block's documents in small batches."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    rows = rows.filter(arrays.is_run_start(rows["doc_id"].to_numpy()))
    doc_ids = rows["doc_id"].to_numpy()
    texts = rows["text"].combine_chunks()
    for batch in arrays.chunk_slices(
        np.diff(arrays.flatten_to_bytes(texts)[1]), _PORTION_BYTES
    ):
        sets = build_shingle_sets(texts[batch], options.shingle_words)
        yield doc_ids[batch], Signatures.of(sets, options.threshold)


def _build_profiles(
    doc_ids: np.ndarray, sets: PackedSets, selected: CandidateSignatures
) -> pa.Table:
    """Build one row per document. Only those with a selected signature store a set and digest."""
    n_selected = np.bincount(selected.owner, minlength=len(doc_ids))
    candidate_sets = PackedSets(
        sets.elements[np.repeat(n_selected > 0, sets.sizes)],
        arrays.sizes_to_offsets(sets.sizes * (n_selected > 0)),
    )
    digests = [
        hashlib.sha256(shingles).digest() if len(shingles) else None
        for shingles in candidate_sets.each()
    ]
    # Each element flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    sketches = np.zeros((len(_SKETCH_COLUMNS), len(doc_ids)), np.uint64)
    word_index = (candidate_sets.elements >> 6).astype(np.int64) % len(sketches)
    bit_mask = np.uint64(1) << (candidate_sets.elements & 63)
    np.bitwise_xor.at(
        sketches,
        (word_index, arrays.expand_segment_indices(candidate_sets.sizes)[0]),
        bit_mask,
    )

    def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))

    columns = [doc_ids, sets.sizes, digests, selected.rarity]
    columns += [to_list_array(arrays.sizes_to_offsets(n_selected), selected.signature)]
    columns += [
        to_list_array(candidate_sets.offsets, candidate_sets.elements),
        *sketches.view(np.int64),
    ]
    return pa.table(columns, schema=_PROFILES)


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.withColumn("signature", F.explode("signatures"))


def _pair_with_pivot_sets(
    sets: DataFrame, options: JoinOptions, table: ScratchTable
) -> DataFrame:
    """Pair each set with up to two pivots of its signatures: the most frequent and the most
    typical. A signature's pivot is its most typical set, the one with the lowest ``rarity``.
    """
    postings = _build_postings(sets)
    pivot = F.min(F.struct("rarity", "doc_id", "n_shingles")).alias("typical")
    pivots = postings.groupBy("signature").agg(pivot, F.count("*").alias("n_sets"))
    # Materialize the pivots so that Spark can split the join on a skewed signature.
    pivots = table.save(pivots.where(F.col("n_sets") > 1))
    pivot_counts = (
        postings.join(pivots, "signature")
        .where(F.col("doc_id") != F.col("typical.doc_id"))
        .where(
            _passes_size_filter(
                F.col("n_shingles"), F.col("typical.n_shingles"), options.threshold
            )
        )
        .groupBy("doc_id", "typical")
        .count()
    )
    most_frequent = F.max(F.struct("count", "typical"))["typical"]
    pivot_ids = F.array_distinct(
        F.array(most_frequent["doc_id"], F.min("typical")["doc_id"])
    )
    pivots_by_doc = pivot_counts.groupBy(F.col("doc_id").alias("left_id")).agg(
        pivot_ids.alias("partners")
    )
    return pivots_by_doc.select("left_id", F.explode("partners").alias("right_id"))


def _find_cross_group_candidates(
    postings: DataFrame, sets: DataFrame, options: JoinOptions, table: ScratchTable
) -> DataFrame:
    """Return cross-group pairs that share a pool and pass the size, prefix and sketch filters."""
    keyed_sets = table.save(
        _assign_blocking_keys(
            _build_candidate_pools(postings, table), sets, options.threshold
        )
    )

    # Bucket by pool, shingle and size. A set only probes buckets where both size limits hold.
    bucket_keys = ["main", "shingle", "size"]
    n_tiles = F.ceil(F.count("*") / options.tile_rows)
    bucketed = keyed_sets.withColumn("size", F.col("n_shingles"))
    bucket_stats = bucketed.groupBy(*bucket_keys).agg(
        n_tiles.alias("n_columns"),
        F.max("reach").alias("furthest"),
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    probes = keyed_sets.where("is_outside").join(
        enable_skew_join(bucket_stats), ["main", "shingle"]
    )
    probes = probes.where(
        "size <= reach AND n_shingles <= furthest AND NOT group <=> only_group"
    )
    tiles = enable_skew_join(
        probes.groupBy(*bucket_keys, "n_columns").agg(n_tiles.alias("n_rows"))
    )

    def hash_to_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count_col)

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probe_side = (
        probes.drop("n_columns")
        .join(tiles, bucket_keys)
        .withColumn("tile_row", hash_to_tile("n_rows"))
    )
    probe_side = probe_side.withColumn("tile_column", explode_tiles("n_columns")).alias(
        "a"
    )
    index_side = bucketed.join(tiles, bucket_keys).withColumn(
        "tile_column", hash_to_tile("n_columns")
    )
    index_side = index_side.withColumn("tile_row", explode_tiles("n_rows")).alias("b")
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    hamming_distance = sum(
        F.bit_count(F.expr(f"a.{name} ^ b.{name}")) for name in _SKETCH_COLUMNS
    )
    max_diff_ratio = (1 - options.threshold) / (1 + options.threshold)
    endpoints = F.struct("a.doc_id", "a.group"), F.struct("b.doc_id", "b.group")
    return (
        probe_side.join(index_side, [*bucket_keys, "tile_row", "tile_column"])
        .where("a.group != b.group AND (NOT b.is_outside OR a.doc_id < b.doc_id)")
        .where("a.n_shingles <= b.reach")
        .where(
            hamming_distance * max_diff_ratio.denominator
            <= sum(sizes) * max_diff_ratio.numerator
        )
        .select(
            F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
        )
        .select("left.*", "right.*")
        .toDF("left_id", "left_group", "right_id", "right_group")
        .distinct()
    )


def _build_candidate_pools(postings: DataFrame, table: ScratchTable) -> DataFrame:
    """Return ``(main, doc_id, group, is_outside, is_crowded)``, one row per set in each pool.

    Sets from different groups that share a signature both go in the pool of its main group,
    which is the group with the most postings for that signature.
    """
    cross_group_signatures = table.save(
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("main"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    pools = (
        postings.join(cross_group_signatures, "signature")
        .select("main", "doc_id", "group")
        .distinct()
    )
    pools = pools.withColumn("is_outside", F.col("group") != F.col("main"))
    is_crowded = (F.count_if("is_outside") > _FEW_OUTSIDE).alias("is_crowded")
    return table.save(
        pools.join(enable_skew_join(pools.groupBy("main").agg(is_crowded)), "main")
    )


def _assign_blocking_keys(
    pools: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add sketches to ``pools`` and emit a row per blocking key ``shingle``, with the maximum match
    size in ``reach``. In pools where ``is_crowded`` is false, all sets share one constant key.
    """
    with_sketches = pools.join(
        sets.select("doc_id", "n_shingles", *_SKETCH_COLUMNS), "doc_id"
    )
    large_pool_sets = sets.join(
        pools.where("is_crowded").select("doc_id", "group").distinct(), "doc_id"
    )
    prefix_keyed = with_sketches.where("is_crowded").join(
        _compute_prefix_shingles(large_pool_sets, threshold), "doc_id"
    )
    max_match_size = F.expr(
        f"n_shingles * {threshold.denominator} DIV {threshold.numerator}"
    )
    constant_keyed = with_sketches.where("NOT is_crowded").withColumns(
        {"shingle": F.lit(0), "reach": max_match_size}
    )
    return prefix_keyed.unionByName(constant_keyed)


def _compute_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, shingle, reach)`` for each shingle that could be the rarest one a set shares
    with a similar set in another group. ``reach`` is the maximum size of that other set.

    This applies the positional filter of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", WWW 2008, to the shingles that occur in more than one group.
    """
    exploded = sets.select(
        "doc_id", "group", "n_shingles", F.explode("shingles").alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("n_sets"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    shared = exploded.join(
        enable_skew_join(counts.where("is_shared").drop("is_shared")), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n_sets"), "shingle")
    ranked = shared.withColumn(
        "n_left", F.row_number().over(frequency_window).cast("long")
    )
    min_overlap_ratio = threshold / (1 + threshold)
    max_match_size = F.expr(
        f"n_left * {min_overlap_ratio.denominator} DIV {min_overlap_ratio.numerator} - n_shingles"
    )
    is_in_prefix = (
        max_match_size * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return ranked.where(is_in_prefix).select(
        "doc_id", "shingle", max_match_size.alias("reach")
    )


def _passes_size_filter(size: Column, other: Column, threshold: Fraction) -> Column:
    smaller = F.least(size, other)
    larger = F.greatest(size, other)
    return smaller * threshold.denominator >= larger * threshold.numerator


def _verified(pairs: DataFrame, sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Filter ``pairs`` to those that meet the threshold and add their Jaccard ``similarity``."""
    shingles = sets.select("doc_id", "shingles")
    joined = pairs.join(shingles.toDF("left_id", "left_set"), "left_id")
    joined = joined.join(shingles.toDF("right_id", "right_set"), "right_id")
    overlap = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    total_size = F.size("left_set").cast("long") + F.size("right_set")
    min_overlap_ratio = options.threshold / (1 + options.threshold)
    similar = joined.where(
        overlap * min_overlap_ratio.denominator
        >= total_size * min_overlap_ratio.numerator
    )
    return similar.select(
        *pairs.columns, (overlap / (total_size - overlap)).alias("similarity")
    )


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with its connected component id, if it has one."""
    joined = rows.join(components.toDF("group", "component"), "group", "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
