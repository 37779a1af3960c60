"""From raw documents to packed training sequences.

Each stage takes all documents that the one before has kept, repeated rows included, with all
their columns as they are; an empty table passes through. ``run`` applies the stages to the
``documents`` table of a dataset folder and returns where each piece of text lies in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import mixing, neardup, packing, pieces, quality, tokens, toxicity
from feedlens.llm.storage import in_written_order, saved, whole_rows


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a toxic sentence; null and empty texts stay."""
    rows = whole_rows(docs, "doc_id", "text")
    return toxicity.toxicity(rows, _labels(spark, root), F.lit(True)).where("predicted = 0").select("_row.*")


def good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that resemble the good examples more than the bad ones."""
    rows = whole_rows(docs, "doc_id", "text")
    return quality.quality(rows, _labels(spark, root), F.lit(True)).where("predicted = 1").select("_row.*")


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return neardup.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in order of training, as often as their source's weight asks for."""
    return mixing.training_order(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of each piece of the documents in a training sequence, with sequences in order of training.

    ``training_place`` says where the document comes in that order; it tells the copies of a repeated document apart.
    """
    ordered = in_written_order(docs.select("doc_id", "text"), "training_place")
    cut = pieces.token_pieces(ordered, tokens.vocabulary_file(), more=("training_place",))
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), order="training_place")


STAGES = [
    ("toxicity", clean),
    ("quality", good),
    ("near_duplicates", distinct),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written as a table before the next one starts."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
