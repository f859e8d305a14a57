"""Aggregate values up a parent hierarchy of any depth, including cycles, using pointer jumping.

Each iteration doubles the distance covered from every node, so depth ``d`` takes ``log d``
iterations. The state has one row per node: ancestor-descendant pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.running import add_running_aggregates
from daybook.sources.scratch import ScratchTable

_RESULT_COLUMNS = ["node", "value", "n_members", "depth", "total"]
_CYCLE_BLOCK_NODES = 65_536


def roll_up(nodes_df: DataFrame) -> DataFrame:
    """Aggregate each node with all its descendants, given unique ``(node, parent, value)`` rows.

    ``n_members`` counts those nodes and ``total`` sums their values, each exactly once. ``depth``
    is the longest of their shortest paths to the node. A null or unknown parent terminates a
    chain.
    """
    checkpoint = ScratchTable()
    state_df = checkpoint.save(
        nodes_df.select(
            "node",
            "parent",
            "value",
            F.col("parent").alias("ancestor"),
            F.struct("node", F.lit(0).alias("steps")).alias("least"),
            *_initial_metrics(),
        )
    )
    stride, prev_n_reached = 1, None
    while True:
        state_df = checkpoint.save(_pointer_jump(state_df, stride))
        n_reached, n_unconverged = state_df.agg(
            F.count_if("is_reached"),
            F.count_if(F.col("is_reached") & F.col("found_lesser")),
        ).first()
        if n_reached == 0:
            return state_df.select(*_RESULT_COLUMNS)
        # Once a longer stride stops reducing the reached count, only cycle nodes are still reached.
        if n_reached == prev_n_reached and n_unconverged == 0:
            trees_df = state_df.filter("NOT is_reached")
            return trees_df.select(*_RESULT_COLUMNS).union(
                _aggregate_cycles(state_df.filter("is_reached"), trees_df)
            )
        stride, prev_n_reached = 2 * stride, n_reached


def _pointer_jump(state_df: DataFrame, stride: int) -> DataFrame:
    """Double the number of levels covered in each direction, from ``stride`` to ``2 * stride``.

    ``ancestor`` is the node ``stride`` steps up, and the metrics cover the nodes fewer than
    ``stride`` steps down. ``least`` is the minimum node fewer than ``stride`` steps up, with the
    distance to it. On a cycle it converges to a cycle ID and each node's position in that cycle.
    """
    ancestors_df = state_df.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("least")
        .withField("steps", F.col("least.steps") + stride)
        .alias("next_least"),
    )
    return (
        state_df.join(ancestors_df, "ancestor", "left")
        .join(_aggregate_by_target(state_df, "ancestor"), "node", "left")
        .select(
            "node",
            "parent",
            "value",
            F.col("next_ancestor").alias("ancestor"),
            F.least("least", "next_least").alias("least"),
            *_merge_descendant_metrics(stride),
            F.col("n_below").isNotNull().alias("is_reached"),
            (F.col("next_least") < F.col("least")).alias("found_lesser"),
        )
    )


def _aggregate_cycles(cycle_nodes_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Compute metrics for cycle nodes, each of which is reachable from its entire component."""
    position = F.col("position")
    cycle_cols = [
        F.col("least.node").alias("cycle"),
        F.col("least.steps").alias("position"),
    ]
    # Start with each node's own subtree; its deepest leaf is ``leaf_distance`` from position 0.
    members_df = (
        cycle_nodes_df.select("node", "value", *cycle_cols, *_initial_metrics())
        .join(_aggregate_by_target(trees_df, "parent"), "node", "left")
        .select("node", "value", "cycle", "position", *_merge_descendant_metrics(1))
    )
    leaf_distance = F.col("depth") + position
    cycles_df = members_df.groupBy("cycle").agg(
        F.count("*").alias("length"),
        F.sum("n_members").alias("n_members"),
        F.sum("total").alias("total"),
        F.max(leaf_distance).alias("greatest_reach"),
    )
    members_df = members_df.withColumn("block", F.floor(position / _CYCLE_BLOCK_NODES))
    members_df = add_running_aggregates(
        members_df,
        ["cycle"],
        [position],
        "block",
        {"reach_ahead": (F.max, leaf_distance)},
    )
    # Nodes at lower positions are downstream, so their paths to this node wrap around the cycle.
    depth = (
        F.greatest("greatest_reach", F.col("reach_ahead") + F.col("length")) - position
    )
    return (
        members_df.drop("n_members", "total")
        .join(cycles_df, "cycle")
        .withColumn("depth", depth.cast("int"))
        .select(*_RESULT_COLUMNS)
    )


def _initial_metrics() -> list[Column]:
    return [
        F.lit(1).cast("bigint").alias("n_members"),
        F.lit(0).alias("depth"),
        F.col("value").alias("total"),
    ]


def _aggregate_by_target(state_df: DataFrame, target_col: str) -> DataFrame:
    return state_df.groupBy(F.col(target_col).alias("node")).agg(
        F.sum("n_members").alias("n_below"),
        F.max("depth").alias("depth_below"),
        F.sum("total").alias("total_below"),
    )


def _merge_descendant_metrics(distance: int) -> list[Column]:
    return [
        (F.col("n_members") + F.zeroifnull("n_below")).alias("n_members"),
        F.coalesce(F.col("depth_below") + distance, "depth").alias("depth"),
        (F.col("total") + F.zeroifnull("total_below")).alias("total"),
    ]
