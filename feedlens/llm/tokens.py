"""Exact token counts of whole documents, also of texts too long to encode in one piece.

``TokenEncoder`` gives the ids that the ``tokenizers`` library gives for a byte-level BPE
file, through ``tiktoken``, which applies the same merges several times faster. A long text
is encoded in overlapping chunks. Two neighbouring chunks are spliced where both have a token
boundary between a visible ASCII character and white space: the splitting pattern never joins
these two characters, so the tokens on either side do not depend on what lies beyond. Where
an overlap has no such boundary, it is widened until it has one or the chunks become one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies split a text before merging (public GPT-2 pattern).
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes whole texts with the vocabulary of a byte-level BPE ``tokenizers`` file.

    Special strings inside a text become their special token, as that library does by default.
    """

    def __init__(self, path: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
        merged = [model["vocab"][m.replace(" ", "", 1)] for m in merges]
        if (model.get("type", "BPE") != "BPE" or splitter.get("type") != "ByteLevel" or spec.get("normalizer")
                or splitter.get("add_prefix_space") or merged != sorted(merged)):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary in merge order")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        of = _byte_of_character()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._lengths[i] = len(token)
        self.chunk_bytes, self.overlap_bytes = chunk_bytes, overlap_bytes

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin or end tokens."""
        if len(text) * 4 > self.chunk_bytes and len(data := text.encode()) > self.chunk_bytes:
            return np.concatenate(list(self._spliced(data)))
        return self._ids(text)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)

    def _ends(self, ids: np.ndarray, start: int) -> np.ndarray:
        return start + np.cumsum(self._lengths[ids])

    def _spliced(self, data: bytes) -> Iterator[np.ndarray]:
        raw = np.frombuffer(data, np.uint8)
        start, end = 0, self._cut(raw, self.chunk_bytes)
        ids = self._ids(data[start:end].decode())
        while end < len(data):
            overlap, stop = self.overlap_bytes, self._cut(raw, end + max(self.chunk_bytes, end - start))
            while True:
                begin = self._cut(raw, max(start, end - overlap))
                after = self._ids(data[begin:stop].decode())
                if begin == start:  # no boundary anywhere: the two chunks are encoded as one
                    ids = after
                    break
                left, right = self._ends(ids, start), self._ends(after, begin)
                common = np.intersect1d(left[left < end], right, assume_unique=True)
                before, here = raw[common - 1], raw[common]
                common = common[(before > 0x20) & (before < 0x7F) & ((here == 0x20) | (here == 0x0A))]
                if len(common):
                    at = common[len(common) // 2]
                    yield ids[:np.searchsorted(left, at, "right")]
                    ids, start = after[np.searchsorted(right, at, "right"):], at
                    break
                overlap *= 4
            end = stop
        yield ids

    @staticmethod
    def _cut(raw: np.ndarray, at: int) -> int:
        """``at``, moved back to the start of a character."""
        at = min(at, len(raw))
        while 0 < at < len(raw) and raw[at] & 0xC0 == 0x80:
            at -= 1
        return at


@lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    """One encoder per process and file."""
    return TokenEncoder(path)


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each whole text; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(path).encode
        for part in texts:
            yield pd.Series([len(encode(t)) if t else 0 for t in part], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """``docs`` with its size in bytes and tokens and whether it exceeds ``limit`` tokens.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, replacing columns of these names.
    A null text counts as empty; repeated rows are each counted.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col("text"), path))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
