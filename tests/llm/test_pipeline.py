"""Integration tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random

import pytest

import corpus_pipeline
from daybook.sources.datasets import read_dataset, create_small_df
from daybook.sources.scratch import materialize
from tests.llm.builders import (
    make_cluster_with_near_misses,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(spark, data_dir, documents, labels, items):
    rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in documents
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_small_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_small_df(spark, labels, "doc_id BIGINT, toxic INT"),
        "benchmark": create_small_df(spark, items, "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by name. The toxic word is made up."""
    rng = random.Random(0)

    def random_text(n_words):
        return " ".join(random_words(rng, n_words, 300))

    item = random_text(30)
    texts = {n: random_text(60) + " snarkling snarkling" * (n < 60) for n in range(300)}
    texts |= {
        300: texts[100],
        301: f"{texts[101]} more",
        302: f"{random_text(400)} {item}",
    }
    texts |= {
        303: f"{random_text(99)} x {' '.join(item.split()[:10])}",
        304: None,
        305: "",
    }
    texts |= {306: random_text(20_000), None: random_text(9)}
    sources = {doc_id: "web" for doc_id in texts} | dict.fromkeys(range(200, 220))
    rows = [(doc_id, texts[doc_id], sources[doc_id]) for doc_id in [*texts, 102]]
    labels = [(n, int(n < 60)) for n in range(10, 250)]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, item)]
    )
    docs_df = read_dataset(spark, data_dir, "documents")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_filters_drop_only_expected_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == set(range(60))
    assert ids(stages["toxicity"]) - ids(stages["jaccard_join"]) == {300, 301}
    assert len(stages["jaccard_join"]) == len(ids(stages["jaccard_join"]))
    assert ids(stages["jaccard_join"]) - ids(stages["decontamination"]) == {302}


def test_removes_short_benchmark_match_and_leaves_other_rows_unchanged(stages):
    (changed_row,) = set(stages["decontamination"]) - set(stages["input"])
    assert changed_row.doc_id == 303 and changed_row.text.endswith(" x …")
    assert changed_row.n_chars == len(changed_row.text)


def test_upsamples_small_source_and_downsamples_large_source(stages):
    assert len([row for row in stages["mixing"] if row.source is None]) == 40
    assert ids(stages["mixing"]) < ids(stages["decontamination"]) - {304, 305}


def test_only_sharding_stage_adds_columns(stages):
    columns = list(stages["input"][0].asDict())
    for name, rows in stages.items():
        assert list(rows[0].asDict()) == columns + ["slot", "shard"] * (
            name == "sharding"
        )
        assert preserves_conflicting_columns(rows)
    assert len(stages["sharding"]) == len(stages["mixing"])


def test_deduplicates_cluster_with_few_comparisons(spark, tmp_path, compared_pairs):
    rows = make_cluster_with_near_misses(150, 50)
    docs_df = create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, str(tmp_path))
    assert sorted(map(tuple, deduped_df.collect())) == [rows[0], *rows[-50:]]
    assert sum(compared_pairs) <= 2 * len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
