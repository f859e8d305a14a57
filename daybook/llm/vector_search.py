"""Exact top-k search over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned by id, so duplicate vectors spread across all shards. Each query first
searches one home shard. The k-th score found there becomes a lower bound for the other shards,
which prune the bounding boxes that cannot beat it and return only the results that do.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.arrays import expand_segment_indices
from daybook.llm.kd_tree import INNER_PRODUCT, NO_SCORE, KdTree, TopKBuffer, Metric
from daybook.llm.shipping import ship_library
from daybook.operators.names import column_named
from daybook.sources.scratch import ScratchTable, materialize

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: Metric = INNER_PRODUCT,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_size: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` ``vectors`` of each query.

    Both tables have an integer id and an array of integers; other columns are ignored. Ranks start
    at 1, ties go to the smaller id, and a query never matches its own id. A task holds one shard of
    about ``shard_rows`` vectors and one block of about ``block_rows`` queries.

    Rows with a null id, vector or component are dropped. Scores that overflow are clamped to the
    64-bit range. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(vectors.sparkSession)
    queries = materialize(_get_valid_vectors(queries, id_col, vector_col))
    n_blocks, query_dim = _get_partition_count_and_dim(queries, block_rows)
    with ScratchTable() as table:
        vectors = table.save(_get_valid_vectors(vectors, id_col, vector_col))
        n_shards, vector_dim = _get_partition_count_and_dim(vectors, shard_rows)
        trees = materialize(
            _build_trees(vectors, n_shards, max(query_dim, vector_dim), leaf_size)
        )

    queries = queries.withColumn("home", _hash_partition_id("id", "shard", n_shards))
    search = partial(_search_shards, trees, k=k, metric=metric)
    no_bound = F.lit(None).cast("long")
    visits = queries.withColumns(
        {"shard": F.col("home"), "floor": no_bound, "floor_id": no_bound}
    )
    home_results = materialize(search(visits, math.ceil(n_blocks / n_shards)))

    lower_bounds = (
        _rank_results(home_results)
        .where(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
    )
    visits = (
        queries.join(lower_bounds.toDF("id", "floor", "floor_id"), "id", "left")
        .withColumn("shard", _explode_partition_ids(n_shards))
        .where(F.col("shard") != F.col("home"))
    )
    ranked_results = _rank_results(home_results.unionByName(search(visits, n_blocks)))
    return ranked_results.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        column_named(id_col).cast("long").alias("id"),
        column_named(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = df.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _get_partition_count_and_dim(
    df: DataFrame, rows_per_partition: int
) -> tuple[int, int]:
    """Return the number of partitions needed for ``df`` and its maximum vector dimension."""
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(n_rows / rows_per_partition)), dim or 1


def _hash_partition_id(key_col: str, salt: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key_col, F.lit(salt)), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _rank_results(results: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(rank_window))


def _build_trees(
    vectors: DataFrame, n_shards: int, dim: int, leaf_size: int
) -> DataFrame:
    def build_tree(table: pa.Table) -> pa.Table:
        tree = KdTree.build(
            table["id"].to_numpy(), _to_matrix(table["vector"], dim), leaf_size
        )
        return pa.table({"shard": table["shard"][:1], "tree": [tree.to_bytes()]})

    sharded_df = vectors.withColumn(
        "shard", _hash_partition_id("id", "shard", n_shards)
    )
    return sharded_df.groupBy("shard").applyInArrow(
        build_tree, "shard INT, tree BINARY"
    )


def _search_shards(
    trees: DataFrame, visits: DataFrame, n_blocks: int, k: int, metric: Metric
) -> DataFrame:
    """For each query-shard pair in ``visits``, return the top ``k`` results that beat its bound."""

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if shard.num_rows == 0 or block.num_rows == 0:
            return _RESULT_SCHEMA.empty_table()
        tree = KdTree.from_bytes(shard["tree"][0].as_py())
        query_ids = block["id"].to_numpy()
        buffer = TopKBuffer(
            block["floor"].fill_null(NO_SCORE).to_numpy(),
            block["floor_id"].fill_null(0).to_numpy(),
            k,
        )
        tree.search(
            query_ids, _to_matrix(block["vector"], tree.points.shape[1]), buffer, metric
        )
        query_idx, vec_ids, scores = buffer.results()
        return pa.table([query_ids[query_idx], vec_ids, scores], schema=_RESULT_SCHEMA)

    shards = trees.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    blocks = visits.withColumn(
        "block", _hash_partition_id("id", "block", n_blocks)
    ).groupBy("shard", "block")
    return shards.cogroup(blocks).applyInArrow(
        search_block, from_arrow_schema(_RESULT_SCHEMA)
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[expand_segment_indices(pc.list_value_length(vectors).to_numpy())] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
