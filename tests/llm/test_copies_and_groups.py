"""Exact copies, near duplicates, embeddings and components against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from flightops.llm import exact_index, shingle_join, vector_links
from flightops.llm.components import components

DOCS = "doc_id long, text string, kept string, key int"
LOWER = str.maketrans(exact_index.UPPER, exact_index.LOWER)


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a family of near copies, copies that differ in case, short, empty and null ones."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(2, 6)))
    base = [word() for _ in range(120)]
    out = [None, "", " \n", "One two", "oNE  TWO", "É x", "é x", "a b c d e", "a b c d e f", "w " * 3000]
    for _ in range(40):
        copy = list(base)
        for i in r.sample(range(120), r.randint(0, 5)):
            copy[i] = word()
        out.append(" ".join(copy))
    out += [" ".join(word() for _ in range(r.randint(1, 60))) for _ in range(30)]
    out += [out[12].upper(), out[12], out[60]]
    return list(enumerate(out))


@pytest.mark.parametrize("hash_bits, capacity", [(64, 100_000), (2, 3)])
def test_exact_copies(spark, texts, hash_bits, capacity):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    same = {}
    for i, t in texts:
        same.setdefault((t or "").translate(LOWER), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}
    assert {tuple(r) for r in exact_index.exact_copies(docs, capacity, hash_bits).collect()} == want
    left = exact_index.without_copies(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {max(ids) for ids in same.values()}


def test_one_row_stays_for_each_text_whatever_its_id(spark):
    # Made-up rows that share ids or have none.
    rows = [(None, "a"), (1, "A"), (None, "only here"), (2, "b"), (2, "c"), (3, "b"), (4, "d"), (4, "D"), (4, "d"), (None, "e"), (None, "e"), (5, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    left = exact_index.without_copies(docs)
    got = [(r["doc_id"], (r["text"] or "").lower()) for r in left.collect()]
    assert left.columns == docs.columns
    assert sorted(got, key=str) == sorted([(1, "a"), (None, "only here"), (3, "b"), (2, "c"), (4, "d"), (None, "e"), (5, "")], key=str)


def test_directory_splits_only_overfull_buckets():
    full = exact_index.directory({0: 10, 1: 10, 4095: 5}, 10)
    assert [(b.first, b.last) for b in sorted(full, key=lambda b: b.first)][:2] == [(0, 0), (1, 1)]
    assert sum(b.last - b.first + 1 for b in full) == 4096 and len(exact_index.directory({7: 3}, 3)) == 1


@pytest.mark.parametrize("few, block, frequent", [(8, 1024, 8), (1, 16, 2), (1000, 1024, 2)])
def test_near_duplicates(spark, texts, monkeypatch, few, block, frequent):
    monkeypatch.setattr(shingle_join, "FEW", few)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    sets = {}
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    reached = groups(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    assert {tuple(r) for r in shingle_join.near_duplicates(docs).collect()} == {(i, len(sets[i]), reached[i]) for i in sets}


def test_near_duplicates_that_share_ids_or_have_none(spark):
    # Made-up texts. Those of one letter are near copies.
    text = lambda letter, n: " ".join(f"{letter}{i}" for i in range(100)) + f" {letter}{n}" * (n > 0)
    rows = [(1, text("a", 0)), (2, text("a", 1)), (2, text("b", 0)), (3, text("b", 1)), (None, text("a", 2)), (None, text("c", 0)),
            (None, text("c", 1)), (None, text("d", 0)), (4, text("e", 0)), (4, text("e", 1)), (4, text("e", 1)), (5, text("f", 0)), (5, text("f", 0)), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    component = {"a": 1, "b": 2, "c": None, "d": None, "e": 4, "f": 5}
    want = [(i, 96 + (not t.endswith("99")) if t else 0, component[t[0]] if t else None) for i, t in rows]
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    left = shingle_join.one_of_each(docs)
    got = [(r["doc_id"], (r["text"] or "-")[0]) for r in left.collect()]
    assert left.columns == docs.columns
    assert sorted(got, key=str) == sorted([(1, "a"), (2, "b"), (None, "c"), (None, "d"), (4, "e"), (5, "f"), (None, "-")], key=str)


def test_index_keys_meet_for_every_linked_pair():
    r = np.random.default_rng(2)
    for _ in range(400):
        both = r.choice(5000, r.integers(6, 200), replace=False).astype(np.uint64)
        differing = int(len(both) * r.uniform(0, 0.2))
        x, y = np.sort(both[r.integers(0, differing + 1) :]), None
        cut = r.permutation(len(both))[:differing]
        side = r.random(differing) < 0.5
        x, y = np.sort(np.delete(both, cut[side])), np.sort(np.delete(both, cut[~side]))
        frequent = np.sort(r.choice(5000, r.integers(0, 5000), replace=False).astype(np.uint64))
        if shingle_join.linked(x, y) and len(cut):
            assert set(shingle_join.index_keys(x, frequent)) & set(shingle_join.index_keys(y, frequent))


@pytest.mark.parametrize("block", [4096, 8])
def test_near_vectors(spark, block):
    r = np.random.default_rng(1)
    rows = [(i, r.standard_normal(16), i % 3) for i in range(60)]
    rows += [(60 + i, rows[i % 7][1] * 3 + r.standard_normal(16) * r.uniform(0, 0.8), rows[i % 7][2]) for i in range(60)]
    rows = [(i, v.tolist(), label) for i, v, label in rows]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, rows[0][1], None), (205, [], 1), (206, [1e300] * 16, 1)]
    good = {i: (np.array(v), label) for i, v, label in rows}
    cosine = lambda x, y: x @ y / np.sqrt((x @ x) * (y @ y))
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and cosine(good[a][0], good[b][0]) >= 0.93]
    reached = groups([i for i, *_ in rows + odd], links)
    n = {i: sum(i in pair for pair in links) for i in reached}
    assert len(links) > 30
    got = vector_links.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), block=block)
    assert {tuple(x) for x in got.collect()} == {(i, n[i], c, i == c) for i, c in reached.items()}


def test_components_of_chains_and_stars(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(r.randint(200, 260), r.randint(200, 260)) for _ in range(40)]
    want = groups({n for pair in links for n in pair if pair[0] != pair[1]}, links)
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_parity_bits_never_rule_out_sets_that_link():
    from flightops.llm import shingle_join as J

    rng = np.random.default_rng(8)
    ruled_out = 0
    for size in [1, 2, 5, 9, 60, 64, 65, 130, 1000, 5000] * 30:
        x = J.distinct(rng.integers(0, 1 << 64, size, np.uint64))
        kept = x[rng.random(len(x)) < rng.choice([0.5, 0.8, 0.9, 1.0])]
        y = J.distinct(np.concatenate([kept, rng.integers(0, 1 << 64, rng.integers(0, size // 4 + 1), np.uint64)]))
        if not len(y):
            continue
        a, b = sorted((np.frombuffer(J.parity(s), np.uint64)[None] for s in (x, y)), key=np.size)
        near = J.may_link(a, J.folded(b, a.size), len(x) + len(y))[0]
        assert near or not J.linked(x, y)
        ruled_out += not near
    assert ruled_out > 50
