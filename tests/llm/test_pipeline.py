"""The stages of the corpus pipeline keep the columns of documents and act on what they get."""

from __future__ import annotations

import os

import corpus_pipeline
from feedlens.llm.storage import in_written_order, saved


def test_stages(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    raw = docs = spark.read.parquet(f"{root}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, root).cache()
        assert after.columns == raw.columns and 0 < after.count() <= docs.count(), name
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
    packed = corpus_pipeline.run(spark, root)
    assert packed.join(docs, "doc_id", "left_anti").count() == 0 and packed.count() > 0


def test_stages_keep_values_of_columns_with_any_name(spark):
    names = ["score", "predicted", "size", "target", "copies", "positions", "position", "_position", "_node", "_gone", "_row"]
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    raw = spark.read.parquet(f"{root}/documents.parquet").limit(60)
    docs = raw.selectExpr("*", *(f"concat('{n}', doc_id) {n}" for n in names)).cache()
    want = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, root).collect()
        assert after and all(r == want[r.doc_id] for r in after), name
        assert stage(spark, docs.limit(0), root).count() == 0, name


def test_sequences_follow_the_training_order(spark):
    """Documents of one source per quarter of the order, made up for this test, some of them repeated."""
    rows = [(i % 3900, "word " * (20 + i * 7919 % 300), f"s{i // 1000}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(3)
    docs = saved(docs, "ordered")
    placed = corpus_pipeline.packed(spark, docs, "").toPandas()
    assert placed["training_place"].nunique() == 4000 and not placed.duplicated(["training_place", "piece"]).any()
    sequences = placed.groupby("sequence_id").agg(words=("length", "sum"), place=("training_place", "median")).sort_index()
    assert sequences["words"].max() <= 1024 and sequences["words"].mean() > 0.98 * 1024
    assert sequences["place"].rank().corr(sequences.index.to_series().rank()) > 0.95


def test_order_of_rows_in_memory_and_in_files(spark):
    rows = spark.range(0, 1000, 1, 7)
    for table in (rows, saved(rows, "ordered")):
        assert [r.id for r in in_written_order(table, "place").orderBy("place").collect()] == list(range(1000))
