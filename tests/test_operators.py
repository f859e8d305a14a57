"""Test the shared operators against brute-force results on hot keys, long chains and cycles."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.filters import filter_by_window, preview
from daybook.operators.hierarchy import roll_up
from daybook.operators.running import find_hot_keys, add_running_aggregates
from daybook.sources.datasets import create_small_df
from tests.builders import DAY_1, DAY_2, at, values


def test_adjacent_windows_have_no_overlap_or_gap(spark):
    timestamps = [at(DAY_1), at(DAY_2, microseconds=-1), at(DAY_2), None]
    df = create_small_df(spark, enumerate(timestamps), "n int, instant timestamp")

    def get_ids_in_window(start, end):
        return values(filter_by_window(df, F.col("instant"), start, end), "n")

    assert (
        get_ids_in_window(DAY_1, DAY_2) == get_ids_in_window(None, str(DAY_2)) == [0, 1]
    )
    assert (
        get_ids_in_window(DAY_2, None)
        == get_ids_in_window(datetime(2025, 4, 22), None)
        == [2]
    )


def test_preview_does_not_require_ordering(spark):
    assert preview(spark.range(100)).count() == 5


@pytest.mark.parametrize("block_size", [None, 1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(0)
    rows = [
        (rng.choice([*"aab", None]), n, rng.choice([None, -2, 1, n]))
        for n in range(300)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, n, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (n, sum(preceding) if preceding else None, max(preceding, default=None))
        )
        preceding += [] if value is None else [value]

    df = create_small_df(spark, rows, "key string, n int, value int")
    df = df.withColumn("block", F.floor(F.col("n") / F.lit(block_size)))
    aggregates = {"total": (F.sum, F.col("value")), "greatest": (F.max, F.col("value"))}
    result_df = add_running_aggregates(
        df, ["key"], [F.col("n")], block_size and "block", aggregates
    )
    assert values(result_df, "n", "total", "greatest") == expected


def test_detects_hot_key_with_a_third_of_the_rows(spark):
    df = spark.range(90_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    assert set(values(df.filter(find_hot_keys(df, "key")), "key")) == {30_000}
    assert find_hot_keys(df, "id") is None


def test_treats_all_keys_as_hot_when_too_many_to_list(spark):
    df = spark.range(5_001).withColumn("key", F.floor(F.col("id") / 2))
    assert df.filter(find_hot_keys(df, "key", hot_rows=2)).count() == 5_001


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(900), 900)
    edges = list(zip(nodes[:199], nodes[1:200], strict=True))
    edges += [(nodes[200], node) for node in nodes[200:500]]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(250)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert values(result_df, "node", "component") == expected


@pytest.mark.parametrize("with_cycles", [False, True])
def test_roll_up_handles_deep_chains_and_cycles(spark, with_cycles):
    rng = random.Random(0)
    nodes = rng.sample(range(400), 400)
    parents = dict(zip(nodes[:70], [-1, *nodes[:69]], strict=True))
    for start, length in [(70, 1), (71, 2), (73, 3), (76, 8), (84, 37)]:
        chain = nodes[start : start + length]
        parents |= dict(
            zip(chain, [chain[-1] if with_cycles else None, *chain[:-1]], strict=True)
        )
    for index in range(121, 400):
        parents[nodes[index]] = rng.choice(nodes[:index])

    subtrees = defaultdict(dict)
    for node in nodes:
        ancestor, depth = node, 0
        while ancestor in parents and node not in subtrees[ancestor]:
            subtrees[ancestor][node] = depth
            ancestor, depth = parents[ancestor], depth + 1
    expected = sorted(
        (n, len(subtree), max(subtree.values()), sum(subtree))
        for n, subtree in subtrees.items()
    )

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = create_small_df(spark, rows, "node int, parent int, value bigint")
    assert values(roll_up(nodes_df), "node", "n_members", "depth", "total") == expected
