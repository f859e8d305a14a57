"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` datasets. Its output is written as Parquet and read back
by the next stage. All stages but the last preserve the input schema, including any extra columns.
Every stage processes full document texts and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.columns import pack_row
from daybook.llm.decontamination import decontaminate
from daybook.llm.jaccard_join import drop_near_duplicates
from daybook.llm.mixing import mix_sources
from daybook.llm.queries import N_SHARDS, training_labels
from daybook.llm.sharding import ShardLookupTable, assign_shards, write_shards
from daybook.llm.toxicity.scoring import drop_toxic, train_toxicity
from daybook.session import start_session
from daybook.sources.datasets import read_dataset
from daybook.sources.scratch import ScratchTable

MAX_MATCH_WORDS = 12


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Texts without words are kept."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the lowest id. Rows without words or id are kept."""
    return drop_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a long or high-coverage benchmark match, and strip out short matches.

    All other rows are unchanged, including null or empty texts and duplicate rows.
    """
    benchmark_df = read_dataset(spark, sf_dir, "benchmark")
    return decontaminate(
        docs, benchmark_df, max_match_words=MAX_MATCH_WORDS, length_col="n_chars"
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, whose documents may appear twice.

    A null source is treated as a separate source, and texts without words are never sampled.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", pack_row(docs).alias("document")
    )
    return mix_sources(packed_df).select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(docs, ShardLookupTable.even(N_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final output is retained in the shared folder."""
    docs = read_dataset(spark, sf_dir, "documents")
    scratch_table = ScratchTable()
    for _, stage in STAGES:
        docs = scratch_table.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one folder of Parquet for each shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    docs = run(start_session("corpus pipeline"), args.data_dir)
    write_shards(docs, ShardLookupTable.even(N_SHARDS), args.output)


if __name__ == "__main__":
    main()
