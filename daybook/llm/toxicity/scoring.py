"""Train a toxicity model from a labelled table and score corpora with it."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty, pack_row
from daybook.llm.shipping import ship_library
from daybook.llm.toxicity.model import ToxicityModel
from daybook.llm.toxicity.training import TrainingOptions, fit
from daybook.operators.names import column_named

THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    options: TrainingOptions = TrainingOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to a stratified sample of labelled documents, bounded by ``options``.

    Both tables need ``id_col``, which is used only as the join key and for sampling. Training
    excludes labels other than 0 and 1, null ids, texts without words and texts over an eighth of
    the byte limit. Conflicting labels resolve to 1, and duplicate rows count once. If only one
    class is present, the model predicts that class; with no labels it predicts non-toxic.
    """
    doc_id = column_named(id_col).alias("id")
    label = column_named(label_col).cast("int")
    sample_hash = F.xxhash64("id", F.lit(options.seed))
    sample_window = Window.partitionBy("label").orderBy(sample_hash)
    doc_labels = (
        labels.select(doc_id, label.alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select(doc_id), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    counts = dict(doc_labels.groupBy("label").count().collect())
    fractions = {
        key: min(1.0, 1.2 * options.sample_documents / n) for key, n in counts.items()
    }
    sample_rate = F.when(F.col("label") == 1, fractions.get(1, 0.0)).otherwise(
        fractions.get(0, 0.0)
    )
    doc_labels = (
        doc_labels.filter(F.pmod(sample_hash, F.lit(2**40)) < sample_rate * 2**40)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= options.sample_documents)
    )
    n_bytes = F.octet_length("text")
    sample = (
        docs.select(doc_id, text_or_empty(text_col).alias("text"))
        .join(F.broadcast(doc_labels), "id")
        .filter(n_bytes <= options.sample_bytes // 8)
        .groupBy("label", "place")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "so_far", F.sum(n_bytes).over(Window.partitionBy("label").orderBy("place"))
        )
        .filter(F.col("so_far") <= options.sample_bytes)
        .select("label", "place", F.make_valid_utf8("text").alias("text"))
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )
    odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
    return fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, odds, options
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, based only on its text and without a shuffle.

    The score is the maximum over all overlapping windows of the text, which may have any length
    that fits in a task. Texts without words, including null and empty ones, score 0. Duplicate rows
    are each scored, and empty input gives an empty result. The training options bound the size of
    the broadcast model.
    """
    ship_library(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("DOUBLE")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.score(texts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    score_udf = score_batch.asNondeterministic()
    return docs.withColumn(
        "score", score_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged; texts without words score 0."""
    packed_df = docs.select(
        pack_row(docs).alias("row"), text_or_empty(text_col).alias("text")
    )
    return (
        score_toxicity(packed_df, model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )
