"""Temperature-based mixing of data sources, using only DataFrame functions.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the original
proportions and 0 weights all sources equally. The weight determines the source's token budget.
Documents are hashed into blocks, each epoch reads the blocks in a new permutation, and sampling
stops at the budget. Only block totals are ordered across a source, which avoids a full sort.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty, unpack_row, pack_row
from daybook.operators.names import column_named
from daybook.operators.running import add_running_aggregates
from daybook.sources.scratch import ScratchTable, materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixPolicy:
    """Configuration for a source mixture.

    The exponent is lowered from 1 until the weights' entropy reaches ``target_entropy``, as a
    fraction of the maximum entropy, or until the smallest source would be read more than
    ``max_epochs`` times. The total budget is ``budget_ratio`` times the corpus token count.
    """

    target_entropy: float = 0.97
    max_epochs: float = 2.0
    budget_ratio: float = 0.8
    block_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if not 0 < self.budget_ratio <= self.max_epochs:
            raise ValueError("budget_ratio must be positive and at most max_epochs")


def compute_source_budgets(
    sizes: DataFrame, policy: MixPolicy = MixPolicy()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` columns to ``sizes``.

    Expects one row per source with a ``source_tokens`` column. Sources with no tokens are dropped.
    """
    sizes = sizes.filter(F.col("source_tokens") > 0)
    fit = _fit_exponent(sizes, policy)
    exponent, normaliser, total_tokens = (F.lit(value).cast("double") for value in fit)
    weight = F.pow("source_tokens", exponent) / normaliser
    budget = F.least(
        F.round(weight * total_tokens * policy.budget_ratio).cast("long"),
        F.floor(F.col("source_tokens") * policy.max_epochs),
    )
    return sizes.withColumns({"exponent": exponent, "weight": weight, "budget": budget})


def mix_sources(
    docs: DataFrame,
    policy: MixPolicy = MixPolicy(),
    *,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Sample documents into a mixture, returning one row for each time a document is sampled.

    Adds ``n_tokens``, the source's ``weight``, the zero-based ``epoch`` and ``token_offset``, the
    document's position in its source's token stream. A document is included in full if it starts
    within the budget. ``tokens`` gives a document's token count and defaults to its word count.

    Null sources and ids are treated as ordinary values. Documents with no tokens are never
    sampled, so input with no tokens gives no rows. Duplicate rows are sampled as separate
    documents. The result depends on the seed but not on how ``docs`` is partitioned.
    """
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(text_col), F.lit(r"\S+"))
    rows = docs.select(
        pack_row(docs).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(column_named(source_col).cast("string").alias("name")).alias("source"),
        F.xxhash64(
            F.lit(policy.seed), column_named(id_col), text_or_empty(text_col)
        ).alias("lot"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    with ScratchTable() as hash_table, ScratchTable() as size_table:
        doc_hashes = hash_table.save(rows.drop("row"))
        sizes = doc_hashes.groupBy("source").agg(
            F.sum("n_tokens").alias("source_tokens")
        )
        sizes = size_table.save(sizes)
        max_source_tokens = sizes.agg(F.max("source_tokens")).first()[0] or 1
        block = F.pmod("lot", F.lit(math.ceil(max_source_tokens / policy.block_tokens)))
        schedule = _build_epoch_schedule(
            doc_hashes.withColumn("block", block),
            compute_source_budgets(sizes, policy),
            policy,
        )
        schedule = materialize(schedule)

    block_window = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(F.xxhash64("lot", "epoch"), "n_tokens")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        F.col("block_offset") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    sampled = (
        rows.withColumn("block", block)
        .join(schedule, ["source", "block"])
        .withColumn("token_offset", offset)
        .filter((F.col("token_offset") < F.col("budget")) & (F.col("n_tokens") > 0))
    )
    return unpack_row(sampled, "row", "n_tokens", "weight", "epoch", "token_offset")


def _fit_exponent(sizes: DataFrame, policy: MixPolicy) -> Row:
    """Return the fitted exponent, the sum of the sizes raised to it, and the total token count.

    Sources are aggregated into a histogram by size. A corpus of n tokens has at most sqrt(2n)
    distinct sizes, so the histogram fits in one row and the bisection runs as a single expression.
    """
    size = F.col("source_tokens")
    count = F.col("count")
    histogram = (
        sizes.groupBy("source_tokens")
        .count()
        .agg(
            F.sort_array(F.collect_list(F.struct(size.alias("size"), count))).alias(
                "bars"
            ),
            F.sum(size * count).alias("total"),
            F.sum(count).alias("n_sources"),
            F.min(size).alias("smallest"),
        )
    )

    def compute_moment(exponent: Column, order: int) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            return (
                acc
                + bucket["count"]
                * bucket["size"] ** exponent
                * F.ln(bucket["size"]) ** order
            )

        return F.nullif(F.aggregate("bars", F.lit(0.0), add_bucket), F.lit(0.0))

    def is_exponent_too_low(exponent: Column) -> Column:
        normaliser = compute_moment(exponent, 0)
        entropy = F.ln(normaliser) - exponent * compute_moment(exponent, 1) / normaliser
        budget = F.col("total") * policy.budget_ratio
        epochs = budget * F.pow("smallest", exponent - 1) / normaliser
        return (entropy > policy.target_entropy * F.ln("n_sources")) | (
            epochs > policy.max_epochs
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        upper_half = F.array(midpoint, bounds[1])
        lower_half = F.array(bounds[0], midpoint)
        return F.when(is_exponent_too_low(midpoint), upper_half).otherwise(lower_half)

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    fitted = histogram.withColumn(
        "exponent", F.aggregate(steps, F.lit([0.0, 1.0]), bisect_bounds)[1]
    )
    return fitted.select(
        "exponent", compute_moment(F.col("exponent"), 0), "total"
    ).first()


def _build_epoch_schedule(
    doc_hashes: DataFrame, budgets: DataFrame, policy: MixPolicy
) -> DataFrame:
    """Return the blocks to read for each source and epoch, with their starting token offsets."""
    last_epoch = F.expr("(budget - 1) div source_tokens").cast("int")
    epoch_blocks = (
        doc_hashes.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(budgets, "source")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.greatest(last_epoch, F.lit(0))))
        )
        .withColumn("turn", F.xxhash64(F.lit(policy.seed), "source", "epoch", "block"))
        .withColumn("stretch", F.shiftright("turn", 56))
    )
    with_running_totals = add_running_aggregates(
        epoch_blocks,
        keys=["source", "epoch"],
        order=[F.col("turn"), F.col("block")],
        block="stretch",
        folds={"before": (F.sum, F.col("block_tokens"))},
    )
    offset = F.col("epoch") * F.col("source_tokens") + F.coalesce("before", F.lit(0))
    return with_running_totals.filter(offset < F.col("budget")).select(
        "source", "block", "epoch", "weight", "budget", offset.alias("block_offset")
    )
