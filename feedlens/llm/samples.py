"""Bounded labelled samples on which the driver fits small models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 2500
LONGEST = 20_000


@dataclass(frozen=True)
class LabelledTexts:
    """Texts of either label in a seeded random order, and the share of label 1 among all rows."""

    positive: list[str]
    negative: list[str]
    share: float


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold`` of ``folds``; a null id belongs to none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                   per_class: int = PER_CLASS, longest: int = LONGEST) -> LabelledTexts:
    """Up to ``per_class`` texts of each value (0 and 1) of ``label`` among the ``usable`` rows.

    The rows with the smallest hashes are taken, so that reruns agree. Texts that are null,
    empty or over ``longest`` characters are passed over, which bounds what the driver receives.
    Documents labelled more than once count as their largest label.
    """
    known = (labels.where(usable).groupBy("doc_id").agg(F.max(label).alias("label"))
             .where("doc_id is not null and label in (0, 1)"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = known.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).unionByName(
        known.where("label = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    rows = (docs.select("doc_id", "text").where(F.char_length("text").between(1, longest))
            .join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    total = sum(counts.values())
    return LabelledTexts([r["text"] for r in rows if r["label"] == 1], [r["text"] for r in rows if r["label"] == 0],
                         counts.get(1, 0) / total if total else 0.5)
