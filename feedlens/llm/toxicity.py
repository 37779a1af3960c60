"""Toxic documents and their offending sentences, learnt from labels of whole documents.

This is multiple-instance learning: a document is toxic if any of its sentences is. Each
sentence has a probability from its words, a noisy-or joins them into that of the document,
and only that one is compared with the label. The trained model then names the sentence.

Sentences without a telling word have a tiny probability too, which would add up in a long text.
The chance CLEAN is therefore divided out of every sentence, in training as in scoring: those below it
add exactly nothing at any length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.samples import LabelledTexts, labelled_texts

SENTENCE = re.compile(r"[^.!?\n]*\w[^.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
LEAST_EVIDENCE = 3.0  # standard errors
CLEAN = 0.05  # probability up to which a sentence counts as clean
CLEAN_ODDS = math.log(CLEAN / (1 - CLEAN))


def features(word: str) -> tuple[str, ...]:
    """A lower-case word and its first letters, which inflected forms share."""
    return word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)


def suspicion(odds: np.ndarray | float) -> np.ndarray:
    """What sentences of these log-odds add to minus the log of the chance that a document is clean."""
    return np.logaddexp(0, np.maximum(odds, CLEAN_ODDS)) - np.logaddexp(0, CLEAN_ODDS)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of each different word in it."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        object.__setattr__(self, "word", lru_cache(1 << 15)(self._word))

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def _word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def sentence(self, text: str) -> float:
        return float(suspicion(self.bias + sum(map(self.word, set(WORD.findall(text.lower()))))))

    def score(self, text: str) -> tuple[float, int | None, int | None]:
        """Probability of the document, and bounds of its most toxic sentence if a word speaks for one.

        It is toxic unless all of its sentences are clean (a noisy-or).
        """
        if not any(map(self.word, WORD.findall(text.lower()))):
            return 0.0, None, None
        spans = [m.span() for m in SENTENCE.finditer(text)]
        each = [self.sentence(text[a:b]) for a, b in spans]
        worst = max(range(len(each)), key=each.__getitem__, default=None)
        if worst is None or not each[worst]:
            return 0.0, None, None
        return -math.expm1(-math.fsum(each)), *spans[worst]


def _bags(text: str) -> Iterator[set[str]]:
    """The different features of each sentence."""
    for sentence in SENTENCE.findall(text.lower()):
        yield {f for w in WORD.findall(sentence) for f in features(w)}


def fit(sample: LabelledTexts, rounds: int = 600, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Weights by gradient descent on the log-likelihood of the document labels.

    Candidates are the words and stems that are in more documents of label 1 than chance
    explains. Without any, all sentences are as good as clean.
    """
    texts, n_positive = [*sample.positive, *sample.negative], len(sample.positive)
    seen = Counter(), Counter()
    for k, text in enumerate(texts):
        seen[k >= n_positive].update(set().union(*_bags(text)))
    n_negative = max(1, len(sample.negative))

    def evidence(n: int, n_other: int) -> float:
        share = (n + n_other + 1) / (n_positive + n_negative + 1)
        error = math.sqrt(share * (1 - min(share, 0.99)) * (1 / n_positive + 1 / n_negative))
        return (n / n_positive - n_other / n_negative) / error

    words = sorted(w for w, n in seen[0].items() if n >= 3 and evidence(n, seen[1][w]) > LEAST_EVIDENCE)
    bias = -8.0
    if not words or not sample.negative:
        return ToxicityModel({}, bias)
    number = {w: i for i, w in enumerate(words)}
    del seen
    sentences = [(doc, [number[w] for w in bag if w in number]) for doc, text in enumerate(texts) for bag in _bags(text)]
    doc_of = np.array([d for d, _ in sentences])
    at = np.array([k for k, (_, ws) in enumerate(sentences) for _ in ws], np.int64)
    word = np.array([w for _, ws in sentences for w in ws], np.int64)
    label = np.arange(len(texts)) < n_positive
    importance = np.where(label, sample.share / n_positive, (1 - sample.share) / n_negative)
    parameters = np.append(np.zeros(len(words)), bias)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        odds = parameters[-1] + np.bincount(at, parameters[word], len(sentences))
        # Sentences below CLEAN keep their slope, so that their words can gain or lose weight.
        chance = 1 / (1 + np.exp(-odds))
        clean = np.exp(-np.bincount(doc_of, suspicion(odds), len(texts)))
        push = np.where(label, -clean / np.maximum(1 - clean, 1e-3), 1.0) * importance
        slope = push[doc_of] * chance
        gradient = np.append(np.bincount(word, slope[at], len(words)), slope.sum()) + decay * np.append(parameters[:-1], 0) / len(words)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({w: float(x) for w, x in zip(words, parameters) if abs(x) > 0.05}, float(parameters[-1]))


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float = 0.7) -> DataFrame:
    """``docs`` with a toxicity score, the verdict and where the worst sentence lies.

    Adds ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on), and ``sentence_start`` and
    ``sentence_end``, the bounds in characters of the most toxic sentence, null if no word of the
    text speaks for toxicity. Columns of these names are replaced. The model learns from the
    ``usable`` rows of ``labels`` only. Null and empty texts score 0. Repeated rows are each scored,
    alike; an empty table gives an empty one.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(fit(labelled_texts(docs, labels, "toxic", usable)))

    @F.pandas_udf("score double, sentence_start int, sentence_end int")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = [model.value.score(t or "") for t in part]
            yield pd.DataFrame(rows, columns=["score", "sentence_start", "sentence_end"]).astype(
                {"score": float, "sentence_start": "Int32", "sentence_end": "Int32"})

    kept = [c for c in docs.columns if c not in ("score", "predicted", "sentence_start", "sentence_end")]
    scored = docs.select(*kept, score("text").alias("_toxic"))
    return scored.select(*kept, "_toxic.*", (F.col("_toxic.score") >= threshold).cast("int").alias("predicted"))
