"""Corpus operators against brute force, exact round trips and held-out texts.

All rows are made up for the tests; the insults and damaged texts among them are not real.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm import (matrices, mixing, nearest, neardup, packing, pieces, quality, rules, sketches, tokens,
                          toxicity, warc)
from feedlens.llm.shingles import shingle_set
from feedlens.llm.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, target string"
WORDS = [a + b for a in "ba ke li mo nu ra so ti vu ze".split() for b in "ban der fil gos hum".split()]


def words(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def docs_of(spark, rows):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, None, "own", None, "own") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    base = words(1, 300)
    rows = [(1, base, "a"), (2, base.replace("baban", "x", 1), "a"), (3, base.upper(), "b"), (4, None, None), (5, "", "b"),
            (6, " \n\t", "c"), (7, "one two", "c"), (8, "one two", "c"), (8, "one two", "c"), (9, words(2, 30_000), "a"),
            (None, words(3, 80), None), (10, "é" * 3000 + "<|endoftext|> x", "é"), (11, "w " * 400, "b"), (11, words(4, 90), "b")]
    return docs_of(spark, rows)


@pytest.fixture(scope="module")
def no_rows(spark):
    return docs_of(spark, [])


def test_token_ids_equal_the_library_at_any_chunk_size():
    path = tokens.vocabulary_file()
    library = Tokenizer.from_file(path)
    small = tokens.TokenEncoder(path, chunk_bytes=64, overlap_bytes=8)
    for text in (words(5, 400), "a" * 500, " " * 300, "日本 語\n\n" * 60, "x<|endoftext|> y" * 30, "it's   we'll\t\tno " * 40, ""):
        assert small.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts(odd, no_rows):
    library = Tokenizer.from_file(tokens.vocabulary_file())
    counted = tokens.with_token_counts(odd, tokens.vocabulary_file())
    for row in counted.collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.n_bytes == len((row.text or "").encode()) and row.over_limit == (row.n_tokens > 1024)
    assert tokens.with_token_counts(no_rows, tokens.vocabulary_file()).count() == 0


def test_pieces_and_packing_lose_nothing(odd, no_rows):
    encode = tokens.encoder(tokens.vocabulary_file()).encode
    cut = pieces.token_pieces(odd, tokens.vocabulary_file(), capacity=128)
    placed = packing.pack(cut, capacity=128).collect()
    want = Counter((r.doc_id, tuple(encode(r.text or "").tolist()) + (pieces.END_ID,)) for r in odd.where("coalesce(doc_id, 0) not in (8, 11)").collect())
    by_doc = {}
    for r in placed:
        by_doc.setdefault(r.doc_id, []).append(r)
    got = Counter()
    for doc_id, parts in by_doc.items():
        if doc_id not in (8, 11):
            parts.sort(key=lambda r: r.piece)
            got[doc_id, tuple(np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist())] += 1
    assert got == want
    rows = {}
    for r in placed:
        rows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in rows.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(places))
        assert sum(n for _, n in places) <= 128
    assert len(rows) <= 1.02 * sum(r.length for r in placed) / 128 + 1
    assert packing.pack(pieces.token_pieces(no_rows, tokens.vocabulary_file())).count() == 0


def test_both_best_fits_choose_the_tightest_room():
    lengths = np.random.default_rng(6).integers(1, 65, 300)
    bins, fills = packing.best_fit(lengths, 64)
    assert (np.bincount(bins, lengths) == fills).all() and fills.max() <= 64
    rows = matrices.best_fit_rows(lengths.tolist(), 64)
    assert sorted(sum(lengths[i] for i in row) for row in rows) == sorted(fills)


def test_only_sequences_with_a_partner_go_on(spark):
    """No two of 3,000 items over half a sequence fit together, and 5 small ones can join 5 of them."""
    items = spark.createDataFrame([(600 + i % 100,) for i in range(3000)] + [(90,)] * 5, "length long").repartition(4)
    fills = {600 + i: 30 for i in range(100)} | {90: 5}
    bins = spark.createDataFrame([(i, fill, False) for fill, n in fills.items() for i in range(n)], "sequence_id long, fill long, full boolean")
    assert 5 + 5 <= bins.where(packing._open(fills, 1024)).count() <= 5 + 30
    assert packing.pack(items).select("sequence_id").distinct().count() == 3000


def test_matrices_give_documents_back(odd, no_rows):
    encode = tokens.encoder(tokens.vocabulary_file()).encode
    got = {}
    for row in matrices.packed_matrices(odd, tokens.vocabulary_file(), capacity=256).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 256 and row.cumulative_lengths[-1] == row.n_tokens
        for k, (a, b) in enumerate(pairwise(row.cumulative_lengths)):
            assert row.position_resets[k] == a
            got.setdefault(row.doc_ids[k], {}).setdefault(row.pieces[k], []).append(ids[a:b].tolist())
    for row in odd.where("coalesce(doc_id, 0) not in (8, 11)").collect():
        parts = [got[row.doc_id][k][0] for k in sorted(got[row.doc_id])]
        assert sum(parts, []) == [*encode(row.text or "").tolist(), pieces.END_ID]
    assert matrices.packed_matrices(no_rows, tokens.vocabulary_file()).count() == 0


def test_archives_round_trip(spark):
    html = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (7, "u", ""), (None, "n", "<p>é</p>"), (9, "u", "x" * 200_000)]
    pages = spark.createDataFrame(html, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    folder = new_folder(spark, "warc")
    records = {r.page_id: r for r in warc.read_records(warc.write_archives(pages, folder), folder).collect()}
    for page_id, _, text in html:
        assert records[page_id].payload_bytes == len((text or "").encode())
    assert [records[i].record_type for i in (1, 2, 3, 7, None, 9)] == ["response", "response", "revisit", "revisit", "revisit", "response"]
    assert (records[3].refers_to, records[7].refers_to, records[None].refers_to, records[1].refers_to) == (1, 2, 1, None)
    assert bytes(records[1].payload) == "<p>é</p>".encode() and records[3].payload_digest == records[1].payload_digest
    empty = new_folder(spark, "warc")
    assert warc.read_records(warc.write_archives(pages.limit(0), empty), empty).count() == 0


def test_mix_meets_its_targets(spark, odd, no_rows):
    rows = [(i, words(i, 20 + i % 60), f"s{i % 5}" if i % 50 else None) for i in range(600)]
    mix = mixing.mixed(docs_of(spark, rows)).collect()
    sizes = Counter()
    for r in mix:
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:  # share out again what sources over their cap leave
        free = total - sum(3 * sizes[s] for s in capped)
        level = free / sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source in order:
        target = 3 * sizes[source] if source in capped else level * weight[source]
        own = [r for r in mix if r.source == source]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) < 60
        assert all(r.taken <= 3 * r.size and len(r.positions) == r.copies for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
        assert sum(p == 1 for r in own for p in r.positions) <= 1
    assert mixing.mixed(odd).count() == odd.count() and mixing.mixed(no_rows).count() == 0
    assert mixing.training_order(odd).columns == odd.columns


def linked_groups(rows, percent=85):
    sets = [set(shingle_set(t).tolist()) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))]


def test_near_duplicates_equal_brute_force(spark, odd, no_rows):
    rng, rows = np.random.default_rng(8), []
    for family in range(12):
        base = words(100 + family, 150).split()
        for copy in range(12):
            text = list(base)
            for at in rng.choice(150, copy // 3, replace=False):
                text[at] = "edited"
            rows.append((1000 - len(rows), " ".join(text), "a"))
    rows += [(5000, "", "a"), (5001, None, "a"), (5002, "two words", "b"), (5003, "Two  words", "b")]
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs_of(spark, rows)).collect()}
    assert [found[i] for i, _, _ in rows] == linked_groups(rows)
    kept = neardup.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter({1: 1, 4: 1, 5: 1, 6: 1, 7: 1, 9: 1, None: 1, 10: 1, 11: 2})
    assert neardup.without_near_duplicates(no_rows).count() == 0


def test_large_cells_are_dealt_out_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 4)
    base = words(9, 400).split()
    rows = [(i, " ".join([*base[:i * 3], "edited", *base[i * 3 + 1:]]), "a") for i in range(40)]
    assert {r.component_id for r in neardup.near_duplicates(docs_of(spark, rows)).collect()} == set(linked_groups(rows))


def test_links_of_very_long_texts_survive_thinning():
    """A chain of near copies, each with several texts around it that are similar but not enough."""
    rng = np.random.default_rng(12)
    for size in (3_000, 60_000, 1_500_000):
        start = rng.integers(0, 1 << 63, size, np.uint64)

        def changed(hashes, share):
            return np.concatenate([hashes[int(share * size):], rng.integers(0, 1 << 63, int(share * size), np.uint64)])

        # Similarities: 0.87 along the chain, 0.75 and 0.77 between others.
        sets = [start, changed(start, 0.07)]
        sets += [changed(sets[1], 0.07), changed(start, 0.14), changed(start, 0.13)]
        sets = [np.unique(s) for s in sets]
        table = pa.table({
            "node": pa.array([bytes([i]) for i in range(len(sets))]), "cell": [1] * len(sets), "side": [0] * len(sets),
            "n_shingles": [len(s) for s in sets], "registers": [sketches.registers(s).tobytes() for s in sets],
            "parity": [sketches.parity(s).tobytes() for s in sets]})
        found = {frozenset((a[0], b[0])) for a, b in zip(*(c.to_pylist() for c in neardup._links(table, 0.85).columns))}
        near = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                if (both := len(np.intersect1d(a, b))) >= 0.85 * (len(a) + len(b) - both)}
        assert near and near <= found


def test_long_parity_sketches_fold_into_short_ones():
    hashes = np.random.default_rng(13).integers(0, 1 << 63, 20_000, np.uint64)
    long = sketches.parity(hashes)
    bits = np.bincount((hashes % np.uint64(2048)).astype(int), minlength=2048) % 2
    assert len(long) > 256 and (sketches.folded(long, 256) == np.packbits(bits.astype(np.uint8))).all()


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(10)
    a, b = (rng.integers(0, 1 << 63, 500, np.uint64) for _ in range(2))
    both = np.maximum(sketches.registers(a), sketches.registers(b))
    assert (sketches.registers(np.concatenate([a, b])) == both).all()
    n = np.array([500])
    same, other = sketches.registers(a)[None], sketches.registers(b)[None]
    assert sketches.may_reach(0.72, same, same, n, n)[0] and not sketches.may_reach(0.72, same, other, n, n)[0]


@pytest.mark.parametrize("page, node", [(1024, 4096), (16, 60)])
def test_search_equals_brute_force(spark, monkeypatch, page, node):
    for name, value in (("PAGE", page), ("NODE", node), ("PAGES_PER_BRANCH", 2), ("QUERY_BLOCK", 3)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(11)
    raw = [rng.normal(0, 0.2, 8).tolist() for _ in range(400)]
    raw[40:60] = [raw[40]] * 20
    rows = [*enumerate(raw), (900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    vectors = nearest.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    scaled = np.floor(np.array(raw, np.float32).astype(float) * 256).astype(int)
    found = nearest.highest_products(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 400, 50):
        scores = scaled @ scaled[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert [tuple(r) for r in found] == want
    assert nearest.highest_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_rule_counts_equal_plain_python(spark, odd, no_rows):
    def counts(text):
        found, text = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        seen = {}
        for i in range(len(found) - 2):
            seen.setdefault(tuple(found[i : i + 3]), []).append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        lines = Counter(x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r"))
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(covered))

    more = docs_of(spark, [(50, "a b c a b c d\na b\n\na b\n \n#% |", "a"), (51, "x x x x", "a")])
    table = odd.unionByName(more)
    trusted = spark.createDataFrame([(1,), (9,)], "doc_id long")
    got = Counter(tuple(r[c] for c in ("doc_id", *rules.COUNTS)) for r in rules.quality_rules(table, trusted).collect())
    assert got == Counter((r.doc_id, *counts(r.text)) for r in table.collect())
    assert rules.quality_rules(no_rows, trusted).count() == 0


def test_rules_notice_the_order_of_words(spark):
    """Trusted texts repeat fixed phrases; the others have the same words in another order."""
    rng, phrases = np.random.default_rng(14), [WORDS[i : i + 5] for i in range(0, 50, 5)]
    rows = []
    for i in range(80):
        text = [w for k in rng.integers(0, 10, 60) for w in phrases[k]]
        rows += [(i, " ".join(text), "a"), (100 + i, " ".join(rng.permutation(text)), "a")]
    trusted = spark.range(0, 60).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in rules.quality_rules(docs_of(spark, rows), trusted, most_repeated=1.0).where("kept").collect()}
    assert len(kept & set(range(80))) >= 76 and not kept & set(range(100, 180))


def test_rules_reject_unlike_texts(spark):
    rows = [(i, words(i, 200), "a") for i in range(60)] + [(100 + i, re.sub(r"(\w+)", r"\1##", words(i, 200)), "a") for i in range(20)]
    trusted = spark.range(0, 40).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in rules.quality_rules(docs_of(spark, rows), trusted).where("kept").collect()}
    assert len(kept & set(range(60))) >= 58 and not kept & set(range(100, 120))


def test_one_mislabelled_text_does_not_set_the_threshold_of_rules(spark):
    # Made-up damaged texts, one of them labelled as trusted.
    rows = [(i, words(i, 200), "a") for i in range(60)] + [(100 + i, re.sub(r"(\w+)", r"\1##", words(i, 200)), "a") for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in [*range(40), 100]], "doc_id long")
    kept = {r.doc_id for r in rules.quality_rules(docs_of(spark, rows), trusted).where("kept").collect()}
    assert len(kept & set(range(60))) >= 56 and len(kept & set(range(100, 120))) <= 1


def test_length_alone_makes_no_text_toxic():
    model = toxicity.ToxicityModel({"blorg": 12.0, "snarf": 8.0, "storm": 1.0}, -8.0)  # made-up insults
    for clean in ("The weather is mild. ", "A storm is near. "):
        assert model.score(clean * 50_000)[0] < 0.01
        score, start, end = model.score(clean * 25_000 + "You blorg! " + clean * 25_000)
        assert score > 0.9 and start == 25_000 * len(clean) - 1 and end == start + 10
    assert model.score("You snarf. " * 3)[0] > 0.8 > model.score("You snarf.")[0]
    assert model.score("")[0] == 0


def test_classifiers_on_held_out_texts(spark, odd, no_rows):
    insults = ["blorg", "blorgest", "snarf"]
    rows, labels = [], []
    for i in range(400):
        text = words(i, 120).split()
        toxic, good = i % 4 == 0, i % 5 != 0
        if not good:
            text = [w + "%%" for w in text]
        if toxic:
            text[60] = f". you {insults[i % 3]} ."
        rows.append((i, " ".join(text), "a"))
        labels.append((i, int(good), int(toxic)))
    table = docs_of(spark, rows)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    usable = F.col("doc_id") < 300
    for scored, label in ((quality.quality(table, marked, usable), 1), (toxicity.toxicity(table, marked, usable), 2)):
        held_out = scored.where("doc_id >= 300").collect()
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in held_out]) > 0.95
        assert all(0 <= r.score <= 1 for r in held_out)
    worst = toxicity.toxicity(table, marked, usable).where("doc_id = 304").first()
    assert "you" in worst.text[worst.sentence_start : worst.sentence_end]
    for operator in (quality.quality, toxicity.toxicity):
        assert operator(odd, marked, usable).where("score between 0 and 1").count() == odd.count()
        assert operator(no_rows, marked.limit(0), usable).count() == 0


def test_products_of_large_components_are_exact(spark):
    rows = [(i, [float(10_000_019 + i), float(i), -3.5]) for i in range(1, 41)] + [(50, [10_000_019.0, 1.0, 2.0]), (51, [])]
    vectors = nearest.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    scores = sorted((-sum(a * b for a, b in zip(whole[50], v)), i) for i, v in whole.items() if i != 50)
    found = nearest.highest_products(vectors, vectors.where("vec_id = 50")).orderBy("rank").collect()
    assert [(-r.score, r.vec_id) for r in found] == scores[:5]
