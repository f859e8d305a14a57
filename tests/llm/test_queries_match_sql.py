"""Tests that queries expressible in plain SQL return the same rows as their reference SQL."""

import pytest

from daybook.llm import queries, statements
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["warc_round_trip", "nearest_vectors", "jaccard_groups", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    result_df = getattr(queries, name)(spark, larger_sample_dir)
    assert_matches_sql(
        result_df, getattr(statements, f"{name.upper()}_SQL"), larger_sample_dir
    )
