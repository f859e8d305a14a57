"""Test data builders for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.datasets import create_small_df

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key block lot place label target digest group id payload vector".split(),
    *["_fields", "_added", "_findings", "a.b", "back`tick"],
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMN_NAMES`` added."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_cluster_with_near_misses(
    n_members: int, n_misses: int
) -> list[tuple[int, str]]:
    """Return a document, its near-duplicates, then variants just below the similarity threshold to all."""
    rng, rows = random.Random(8), []
    original = random_words(rng, 400)
    for doc_id, n_edits in enumerate([0] + [2] * n_members + [13] * n_misses):
        words = list(original)
        for position in rng.sample(range(5, 395, 5), n_edits):
            words[position] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow", "ExistingRDD"))
