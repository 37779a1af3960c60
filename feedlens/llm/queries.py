"""The standard runs of the corpus operators over one dataset folder.

Each function takes a Spark session and the folder that holds ``documents``, ``labels``,
``pages``, ``embeddings`` and ``benchmark`` (Parquet), applies one operator to the whole table with its
production parameters and returns what it found per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (importance, lexical, matrices, mixing, nearest, neardup, packing, pieces, quality, rules, simhash,
                          tokens, toxicity, warc)
from feedlens.llm.samples import in_fold
from feedlens.llm.storage import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four of five labelled ones; the fifth is held out."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scored = quality.quality(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three labelled ones; the third is held out."""
    held_out = in_fold(F.col("doc_id"), 3, 1)
    scored = toxicity.toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentence_start", "sentence_end")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of tokens of every document, and whether it exceeds a training sequence."""
    counted = tokens.with_token_counts(_table(spark, root, "documents"), tokens.vocabulary_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = new_folder(spark, "warc")
    index = warc.write_archives(_table(spark, root, "pages"), folder)
    records = warc.read_records(index, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What every document gives to a training mix of its source's weight, in the order in which training first meets them."""
    gives = ("size", "source_size", "target", "taken")
    order = mixing.training_order(_table(spark, root, "documents").select("doc_id", "source", "text"),
                                  more=(*gives, "copy", "position"), untaken=True)
    return order.where("copy is null or copy = 0").select("doc_id", *gives, F.col("position").alias("first_position"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Plain text counts of every document and the verdict of the rules, with good documents trusted."""
    trusted = _table(spark, root, "labels").where("quality = 1")
    return rules.quality_rules(_table(spark, root, "documents"), trusted)


def token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of packed token-id matrices with their segment bounds."""
    return matrices.packed_matrices(_table(spark, root, "documents"), tokens.vocabulary_file())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in as few training sequences as possible."""
    cut = pieces.token_pieces(_table(spark, root, "documents"), tokens.vocabulary_file())
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = nearest.scaled(_table(spark, root, "embeddings"))
    return nearest.highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document to keep."""
    return neardup.near_duplicates(_table(spark, root, "documents"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the longer documents, drawn by their likeness to the ``benchmark`` texts."""
    return importance.resampled(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group that close ones connect it with."""
    return simhash.similar_fingerprints(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for each text of ``benchmark``."""
    return lexical.ranked(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
