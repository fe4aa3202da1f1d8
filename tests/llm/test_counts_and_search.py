"""Token counts against the tokenizer library, and ranked search against plain scoring of all documents."""

import math
import os
import re
from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from flightops.llm import ball_search, token_counts

WORDS = "delay Gate gate café 北京 bag 7 x'y turn-time MAX naïve the The a b".split(" ")


def test_token_counts_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = Random(2)
    texts = [None, "", " ", "\n\n  a", "<|endoftext|>", "!!<|endoftext|> a<|endoftext", "we'll it's 'S", "x" * 5000, " " * 9000 + "é", "\x85\x1c​﻿",
             *("".join(rng.choices("aeiou thns'ER19.,\n\t  éß語🙂<|>", k=rng.randint(1, 400))) for _ in range(200))]
    docs = spark.createDataFrame([(i // 2 or None, t, i, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, n_bytes int")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = token_counts.token_counts(docs, path, limit=100).collect()
    wanted = [(i // 2 or None, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, expected))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))
    assert token_counts.token_counts(docs.limit(0), path).collect() == []


def plain_search(docs, items, most):
    """Scores every document for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, query in asked.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * bag.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in query if bag[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("size, tree, block", [(700, 1 << 14, 1 << 17), (700, 100, 15), (3, 1 << 14, 1 << 17), (0, 1 << 14, 1 << 17)])
def test_search_equals_plain_scoring(spark, monkeypatch, size, tree, block):
    monkeypatch.setattr(ball_search, "QUERY_TERMS", block)
    rng = Random(size)
    text = lambda most: " ".join(rng.choices(WORDS + [f"w{i}" for i in range(60)], k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(size)]
    docs = (docs + docs[:40] + [(None, "delay at the gate"), (9000, None), (9001, "... --"), (9002, "gate " * 3000)]) if size else []
    items = [(i, text(9)) for i in range(20)] + [(3, "gate delay"), (None, "café w1"), (77, None), (78, ""), (79, "unheard of")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, n int").repartition(3)
    got = ball_search.best_matches(frame, spark.createDataFrame(items, "item_id long, text string"), most=7, tree_size=tree)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, 7)


def test_search_without_items(spark):
    docs = spark.createDataFrame([(1, "gate")], "doc_id long, text string")
    assert ball_search.best_matches(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
