"""Fingerprints, importance resampling and lexical search against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from feedlens.llm import components, importance, lexical, simhash, wordruns

WORDS = [a + b for a in "ba ke li mo nu ra so ti vu ze".split() for b in "ban der fil gos hum é9".split()]
SCHEMA = "doc_id long, text string, score string, weight string, rank string, mask string, key string, n string"


def words(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


@pytest.fixture(scope="module")
def rows():
    base = words(1, 400)
    made = [(i, words(i, 5 + 3 * i)) for i in range(60)]
    return made + [(100, base), (101, base.upper()), (102, base + " end"), (103, base.replace(" ", "\n ", 9)), (104, None), (105, ""),
                   (106, "?! \t"), (107, "One"), (108, "one, two"), (108, "one, two"), (None, base + " more"), (109, "x" * 5000 + " É É " + words(7, 30_000)),
                   (110, "a-b\x00c\x7fd " * 30), (111, "?!")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, *["own"] * 6) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hashes_of_slices_equal_the_libraries():
    found = wordruns.words([(words(3, 50) + " " + "y" * 90 + " é").encode(), b"", b"A b"], wordruns.WHITE_SPACE)
    assert found.per_text.tolist() == [52, 0, 2]
    for starts, lengths, _ in found.runs(1, 6):
        slices = [found.data[a : a + n].tobytes() for a, n in zip(starts, lengths)]
        assert wordruns.xxh64(found.data, starts, lengths, 42).tolist() == [xxhash.xxh64_intdigest(s, 42) for s in slices]
        assert wordruns.crc32(found.data, starts, lengths).tolist() == [zlib.crc32(s) for s in slices]


def test_interned_slices_share_a_slot_only_if_equal(monkeypatch):
    found = wordruns.words([words(4, 800).encode()], wordruns.WHITE_SPACE)
    starts, lengths = found.starts, found.ends - found.starts
    slices = [found.data[a : a + n].tobytes() for a, n in zip(starts, lengths)]
    real = wordruns.xxh64
    for hashes in (real, lambda *a: real(*a) % np.uint64(3)):  # also where different slices have equal hashes
        monkeypatch.setattr(wordruns, "xxh64", hashes)
        table = importance.intern(found.data, starts, lengths, 50)
        assert len(set(zip(table.slot.tolist(), slices))) == len(set(slices)) == len(table.used) == len(set(table.slot.tolist()))
        assert all(table.bucket[s] == zlib.crc32(t) % 50 and table.count[s] == slices.count(t) for s, t in zip(table.slot, slices))


def test_fingerprints_and_their_groups(docs, no_rows, rows):
    prints = []
    for _, text in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(ws[k : k + 3]).encode(), 42) for k in range(max(1, len(ws) - 2))] if ws else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, group))
    found = simhash.similar_fingerprints(docs)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found.collect()) == want
    assert simhash.similar_fingerprints(no_rows).count() == 0


def test_close_pairs_of_a_crowded_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    draw = np.random.default_rng(5)
    values = {int(x) << 40 | 5 for x in draw.integers(0, 1 << 9, 300)} | {int(x) for x in draw.integers(0, 1 << 62, 50)} | {0, 1, -1, -4}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert len(found) == len(want) > 300 and {(r.a, r.b) for r in found} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)} | {(299, 299), (300, 299)}
    assert {(r.node, r.root) for r in found.collect()} == want and found.count() == len(want)


def test_resampling_follows_the_gains(spark, docs, no_rows, rows):
    target = spark.createDataFrame([(words(i, 60), "own") for i in range(5)] + [(None, "own")], "text string, item_id string")

    def features(text):
        ws = terms_of(text)
        return ws + [f"{a} {b}" for a, b in zip(ws, ws[1:])]

    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t))

    ours, theirs = counts(t for _, t in rows), counts(r.text for r in target.collect())
    n, m = ours.total() + 10_000, theirs.total() + 10_000
    want, drawn = [], []
    for doc_id, text in rows:
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * n / ((ours[b] + 1) * m))) for b in (zlib.crc32(f.encode()) % 10_000 for f in features(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append((str(doc_id), len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        if len(terms_of(text)) >= 20:
            drawn.append((-want[-1][3], 1 << 63 if doc_id is None else doc_id))
    found = importance.resampled(docs, target).collect()
    assert sorted((str(r.doc_id), r.n_features, r.weight, r.score) for r in found) == sorted(want)
    best = sorted(drawn)[: len(drawn) * 25 // 100]
    assert [(r.score, r.doc_id, r["rank"]) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [
        (-s, i, k + 1) for k, (s, i) in enumerate(best)]
    assert importance.resampled(no_rows, target).count() == 0
    assert importance.resampled(docs, no_rows).count() == len(rows)


@pytest.mark.parametrize("tree_documents", [3, 1 << 14])
def test_lexical_ranks_equal_brute_force(spark, docs, no_rows, rows, monkeypatch, tree_documents):
    monkeypatch.setattr(lexical, "TREE_DOCUMENTS", tree_documents)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 4)
    texts = [(i, words(i, 12).title()) for i in range(8)] + [(20, "zzz"), (21, None), (22, "--"), (23, "one"), (23, "É"), (None, "one"), (24, words(1, 400)), (24, words(1, 400))]
    items = spark.createDataFrame([(i, t, "own", "own") for i, t in texts], "item_id long, text string, score string, doc_id string")
    counts = [Counter(terms_of(t)) for _, t in rows]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    want = []
    for item in sorted({i for i, _ in texts if i is not None}):
        asked = {w for i, t in texts if i == item for w in terms_of(t)}
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for c in counts) + 1))) for w in asked}
        scores = [(-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * c.total() * n // total))) for w in asked if w in c),
                   1 << 63 if r[0] is None else r[0]) for r, c in zip(rows, counts)]
        want += [(item, k + 1, None if i == 1 << 63 else i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0])[:10])]
    found = lexical.ranked(docs.repartition(3), items).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == want
    assert lexical.ranked(no_rows, items).count() == lexical.ranked(docs, items.limit(0)).count() == 0
