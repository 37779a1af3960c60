"""Text quality by compression: does a text resemble the good examples or the bad ones?

Two Zstandard dictionaries are made of labelled texts. A text is compressed in blocks with
each; the difference of the sizes per byte of text, put through a logistic curve, is its score.
Blocks are short so that the dictionary, not the rest of the text, is what a block resembles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.samples import LabelledTexts, labelled_texts

DICTIONARY_BYTES = 112 * 1024
EXCERPT_BYTES = 200
BLOCK_BYTES = 1024
LEVEL = 5


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def difference(self, text: str) -> float:
        """Bytes per byte that the bad dictionary needs more than the good one; 0 for an empty text."""
        data = text.encode()
        good, bad = _compressors(self.good, self.bad)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return sum(len(bad(b)) - len(good(b)) for b in blocks) / max(1, len(data))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -500, 500))))


@lru_cache(maxsize=2)
def _compressors(*dictionaries: bytes):
    made = []
    for content in dictionaries:
        words = None
        if content:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                             write_checksum=False, write_dict_id=False).compress)
    return made


def dictionary(texts: list[str]) -> bytes:
    """An excerpt of each text, from a place that moves on from text to text, up to the size limit."""
    out, size = [], 0
    for k, text in enumerate(texts):
        data = text.encode()
        start = (k * 7919) % max(1, len(data) - EXCERPT_BYTES + 1)
        out.append(data[start : start + EXCERPT_BYTES])
        size += len(out[-1])
        if size >= DICTIONARY_BYTES:
            break
    return b"".join(out)


def fit(sample: LabelledTexts) -> QualityModel:
    """Dictionaries from one half of the sample, the curve from the other half.

    The curve is the logistic regression of the label on the size difference, weighted to the
    share of good texts among all labels. With one label only, all texts score that share.
    """
    parts = (sample.positive, sample.negative)
    halves = [(p[::2], p[1::2] or p) for p in parts]
    model = QualityModel(*(dictionary(h[0]) for h in halves))
    share = min(max(sample.share, 1e-3), 1 - 1e-3)
    if not all(parts):
        return QualityModel(model.good, model.bad, 0.0, float(np.log(share / (1 - share))))
    x = np.array([model.difference(t) for _, half in halves for t in half])
    y = np.repeat([1.0, 0.0], [len(half) for _, half in halves])
    importance = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum())
    design, curve = np.stack([x / (x.std() or 1), np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton's method with a slight pull towards 0
        chance = 1 / (1 + np.exp(-design @ curve))
        gradient = design.T @ (importance * (y - chance)) - 1e-4 * curve
        curvature = (design * (importance * chance * (1 - chance))[:, None]).T @ design + 1e-4 * np.eye(2)
        curve = curve + np.linalg.solve(curvature, gradient)
    return QualityModel(model.good, model.bad, float(curve[0] / (x.std() or 1)), float(curve[1]))


def quality(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float = 0.3) -> DataFrame:
    """``docs`` with a quality score and the verdict.

    Adds ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on), replacing
    columns of these names. The model learns from the ``usable`` rows of ``labels`` only. Null
    and empty texts resemble neither kind and get the curve's value for no difference. Repeated rows are
    each scored, alike; an empty table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_texts(docs, labels, "quality", usable)))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([model.value.score(t or "") for t in part], dtype="float64")

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
