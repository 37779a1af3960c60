"""Quality rules learnt from all trusted documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from feedlens.llm import rules
from feedlens.session import new_folder


def test_words_of_every_trusted_document_count(spark):
    # Made-up texts: 400 of 20,400 trusted documents have a word of their own, those with the largest hashes.
    ids = spark.range(20_400).withColumnRenamed("id", "doc_id")
    last = ids.orderBy(F.xxhash64("doc_id").desc()).limit(400).withColumn("text", F.lit("rare"))
    docs = ids.join(last, "doc_id", "left").withColumn("text", F.coalesce("text", F.lit("usual")))
    found = rules.quality_rules(docs, ids, least_words=1).join(last, "doc_id").agg(F.min("log_ratio"), F.count("*")).first()
    assert found[1] == 400 and found[0] > -0.3


def test_texts_are_not_shuffled_to_find_the_trusted_ones(spark, monkeypatch, capsys):
    folder = new_folder(spark, "texts")
    spark.range(2_000).selectExpr("id as doc_id", "concat('word ', id) as text").write.parquet(folder)
    docs, trusted = spark.read.parquet(folder), spark.range(0, 2_000, 3).withColumnRenamed("id", "doc_id")
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: (df.explain("formatted"), collect(df))[1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the trusted ids were too many for a broadcast
    try:
        rules.quality_rules(docs, trusted, least_words=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.M)
    assert shuffles and not [s for s in shuffles if "text#" in s]


def test_marks_find_every_trusted_document(spark, monkeypatch):
    monkeypatch.setattr(rules, "BLOCK", 20)
    folder = new_folder(spark, "texts")
    ids = [*range(100), 7, 7, None]
    spark.createDataFrame([(i, "a") for i in ids], "doc_id long, text string").repartition(3).write.parquet(folder)
    stored, trusted = spark.read.parquet(folder), spark.createDataFrame([(i,) for i in (0, 7, 41, 42, 99, 500)], "doc_id long")
    crossed = stored.select("text").crossJoin(spark.range(9).withColumnRenamed("id", "doc_id"))  # one place, many documents
    for docs in (stored, crossed):
        found = Counter(tuple(r) for r in rules._marked(docs, trusted).select("doc_id", "trusted").collect())
        assert found == Counter((r.doc_id, r.doc_id in (0, 7, 41, 42, 99, 500)) for r in docs.select("doc_id").collect())
