"""Quality, packing, mixture, shards, secrets, archive and preference records on small made-up rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from flightops.llm import curve_packing, derivatives, exact_index, mixture, preferences, quality, secret_ledger, shard_table, shingle_join, vector_links
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, score string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def some_docs(spark, n=60):
    r = random.Random(1)
    rows = [(i, " ".join(r.choice(("the", "ship", "sails", "étoile", "\n", "7")) for _ in range(r.choice((0, 3, 40, 900)))), r.choice(("en", "fr", None)), r.choice("ab"), "x") for i in range(n)]
    return rows + [(None, "no id", "en", "a", "x"), (n, None, None, None, None), (n, None, None, None, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.keep_good(docs, model).count() == quality.with_scores(docs, model).count() == 0
    assert exact_index.exact_copies(docs).count() == shingle_join.near_duplicates(docs).count() == 0
    assert curve_packing.packed(docs, RANKS).count() == shard_table.placed(docs, ["a"]).count() == 0
    assert mixture.mixed(docs, [F.col("lang")], {}, F.length("text")).count() == 0
    assert secret_ledger.scan(docs, f"{spark.conf.get('spark.checkpoint.dir')}/empty-ledger").count() == 0
    assert vector_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert derivatives.derivatives(spark.createDataFrame([], "headers map<string,string>, block string")).count() == 0
    turns = spark.createDataFrame([], "pair_id long, turn long, role string, text string")
    assert preferences.formatted(turns, turns, RANKS).count() == 0


def test_quality_on_texts_not_seen(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeioprst") for _ in range(r.randint(2, 8)))
    rows = [(i, " ".join(word().upper() + "!!" if i % 2 else word() for _ in range(50)), "en", "a", "x") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None)], DOCS)
    model = quality.train(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (900, None)], "doc_id long, quality int"))
    scores = {x["doc_id"]: x["score"] for x in quality.with_scores(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)]) > 0.95 and 0 <= scores[900] <= 1
    kept = quality.keep_good(docs, model, 0.5)
    assert kept.schema == docs.schema and {x["doc_id"] for x in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_hilbert_curve_visits_neighbours():
    points = np.array(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1).T
    keys = curve_packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_gives_back_every_document(spark):
    from tokenizers import Tokenizer

    rows = some_docs(spark)
    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    want = sorted([*whole.encode(t or "", add_special_tokens=False).ids, 0] for _, t, *_ in rows)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in curve_packing.packed(spark.createDataFrame(rows, DOCS), RANKS, size=64).collect():
        docs[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    once = {k: sum((ids for _, ids, _ in sorted(v)), []) for k, v in docs.items() if k != 60}
    assert sorted([*once.values(), [0], [0]]) == want and all(len(once[k]) == v[0][2] for k, v in docs.items() if k != 60)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_packing_of_very_long_white_space(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    text = "One" + " " * 1_200_000 + "two!<|endoftext|> \x1c 3" + "\n\u3000" * 600_000 + "é" + "\t " * 300_000
    want = whole.encode(text, add_special_tokens=False).ids
    assert curve_packing.tokenizer(RANKS, curve_packing.SPECIAL).ids(text).tolist() == want
    pieces = curve_packing.packed(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS, size=1 << 20).collect()
    assert sum((np.frombuffer(p["ids"], "<u4").tolist() for p in sorted(pieces, key=lambda p: p["start"])), []) == [*want, 0]


def test_shortages_go_to_siblings_first():
    have = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = mixture.budgets(have, {}, 400, 1)
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    assert mixture.budgets(have, {("b",): 0}, 400, 1)[("b", "z")] == 0
    assert sum(mixture.budgets(have, {}, 10**6, 2).values()) == 4020


def test_mixture_takes_a_prefix_of_each_leaf(spark, monkeypatch):
    docs = spark.createDataFrame(some_docs(spark, 400), DOCS)
    args = [docs, [F.col("source")], {("a",): 3}, F.length("text")]
    sizes = {r["leaf"][0]: r["n"] for r in mixture.mixed(*args, epochs=1, budget=10**9).groupBy("leaf").agg(F.sum("tokens").alias("n")).collect()}
    got = mixture.mixed(*args, budget=100_000, epochs=3).collect()
    want = mixture.budgets({(k,): v for k, v in sizes.items()}, {("a",): 3}, 100_000, 3)
    for leaf, budget in want.items():
        tokens = [r["tokens"] for r in got if r["leaf"][0] == leaf[0]]
        assert budget - 1 <= sum(tokens) < budget + 2 * max(tokens)
    monkeypatch.setattr(mixture, "PART_BITS", 1)
    assert sorted(map(repr, mixture.mixed(*args, budget=100_000, epochs=3).collect())) == sorted(map(repr, got))


def test_shards_are_even_and_stay_put(spark):
    names = [f"s{i}" for i in range(10)]
    full, fewer = shard_table.fill(names), shard_table.fill(names[:-1])
    counts = [full.count(n) for n in names]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(full, fewer)) < 0.25 * len(full)
    with pytest.raises(ValueError):
        shard_table.fill(names, 1000)
    rows = shard_table.placed(spark.createDataFrame(some_docs(spark), DOCS), names).collect()
    assert len(rows) == 63 and all(full[r["slot"]] == r["shard"] for r in rows)


def test_secrets_and_ledger(spark):
    # Credentials here are made up for the test.
    texts = ["é token = \"abcdef123\" x", "API_KEY:'a' secret=token: abcdefgh", "AKIA" + "Z9" * 8 + " AKIA12", "0" * 23 + " " + "ab12" * 9, None, "", "passwd: " + "x" * 5000]
    texts.append(" ".join(t for t in texts if t))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    ledger = f"{spark.conf.get('spark.checkpoint.dir')}/ledger"

    def want(t):
        found = []
        for rule in secret_ledger.RULES:
            pattern = re.compile(rule.pattern, re.A)
            found += [(m.start(), rule.kind, m.end()) for m in pattern.finditer(t or "") if len(m[rule.group]) >= rule.least]
        kinds = [r.kind for r in secret_ledger.RULES]
        return sorted(found, key=lambda s: (s[0], kinds.index(s[1])))

    got = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in secret_ledger.scan(docs, ledger).collect()}
    assert got == {i: want(t) for i, t in enumerate([*texts, texts[0]])} and len(got[7]) == 4
    rows = spark.read.parquet(ledger).count()
    assert rows == 7 * 3  # null and empty texts are one blob, and so are copies
    secret_ledger.scan(docs, ledger)
    assert spark.read.parquet(ledger).count() == rows
    changed = (*secret_ledger.RULES[:2], secret_ledger.Rule("hex", r"[0-9a-f]{30,}"))
    assert len(secret_ledger.scan(docs, ledger, changed).filter("doc_id = 3").first()["found"]) == 1
    assert spark.read.parquet(ledger).count() == rows + 7


def test_shards_take_turns_by_preference():
    names, slots = ["a", "b", "c"], 307
    orders = {}
    for name in names:
        code = hashlib.sha256(name.encode()).digest()
        first, step = int.from_bytes(code[:8], "little") % slots, int.from_bytes(code[8:16], "little") % (slots - 1) + 1
        orders[name] = [(first + i * step) % slots for i in range(slots)]
    table = {}
    while len(table) < slots:
        for name in names[: slots - len(table)]:
            table[next(s for s in orders[name] if s not in table)] = name
    assert shard_table.fill(names, slots) == [table[i] for i in range(slots)]


def test_secrets_in_a_text_with_very_many(spark):
    # Made-up credentials.
    text = " ".join(f"é token={i:08d}" for i in range(200_000))
    found = secret_ledger.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{spark.conf.get('spark.checkpoint.dir')}/many").first()["found"]
    assert [(s["start"], s["stop"]) for s in found] == [m.span() for m in re.finditer(r"token=\d+", text)]


def test_archive_headers_that_repeat_and_types_not_declared(spark):
    # Made-up captures.
    blocks = ["HTTP/1.1 200 OK\r\nLink: <a>\r\nSet-Cookie: x=1\r\nLink: <b>\r\n\r\n<p>One</p>", "HTTP/1.1 200 OK\r\n\r\n1 < 2", "HTTP/1.1 200 OK\r\n\r\nGIF\0"]
    rows = derivatives.derivatives(spark.createDataFrame([({"WARC-Record-ID": str(i)}, b) for i, b in enumerate(blocks)], "headers map<string,string>, block string")).collect()
    assert "http-link: <a>\r\nhttp-set-cookie: x=1\r\nhttp-link: <b>\r\n" in rows[0]["block"]
    assert [r["block"] for r in rows if r["warc_type"] == "conversion"] == ["One", "1 < 2", ""]


def test_archive_derivatives(spark):
    # A made-up capture.
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:X"}
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<html><head><title>T &amp; t</title></head><script>var a='<p>';</script><p>One<b> two</b></p><p>3 &lt; 4</p><!-- no -->"
    docs = spark.createDataFrame([(source, block), (None, None), (source, "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nabc")], "headers map<string,string>, block string")
    rows = derivatives.derivatives(docs).collect()
    meta, text = rows[:2]
    assert len(rows) == 6 and text["block"] == "One two\n3 < 4" and rows[5]["block"] == ""
    assert "title: T & t" in meta["block"] and "source-warc-payload-digest: sha1:X" in meta["block"] and "http-status: HTTP/1.1 200 OK" in meta["block"]
    for r in (meta, text):
        fields = dict(x.split(": ", 1) for x in r["headers"].split("\r\n")[1:-1])
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Block-Digest"] == derivatives.digest(r["block"])
        assert int(fields["Content-Length"]) == len(r["block"].encode())


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because"), (2, 0, "user", None), (3, None, None, "x")]
    rejected = [*chosen[:3], (1, 3, "assistant", "No"), (2, 0, "user", None)]
    schema = "pair_id long, turn long, role string, text string"
    got = preferences.formatted(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema), RANKS).collect()
    assert sorted((r["pair_id"], r["part"], r["turn"]) for r in got) == [
        (1, "chosen", 3), (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "rejected", 3), (2, "prompt", 0), (3, "chosen", preferences.LAST)]
    encoding = curve_packing.tokenizer(RANKS)
    for r in got:
        learnt = [x for x in r["labels"] if x != preferences.MASKED]
        said = {"chosen": "Because", "rejected": "No"}.get(r["part"]) if r["pair_id"] == 1 else None
        assert len(r["ids"]) == len(r["labels"]) and learnt == ([*encoding.encode(said), encoding.n_vocab] if said else [])
        assert r["ids"][0] == r["ids"][-1] == encoding.n_vocab


def test_the_prompt_is_the_longest_common_beginning(spark):
    # Made-up chat turns.
    rng = random.Random(4)
    talk = lambda: [(("user", "assistant")[i % 2], rng.choice(["a", "a", "b", "user\n<|assistant|>"])) for i in range(rng.randint(0, 6))]
    pairs = {i: (talk(), talk()) for i in range(60)}
    frame = lambda side: spark.createDataFrame([(i, n, *turn) for i, p in pairs.items() for n, turn in enumerate(p[side])], "pair_id long, turn long, role string, text string")
    encoding = curve_packing.tokenizer(RANKS)
    render = lambda turns: [x for role, text in turns for x in (encoding.n_vocab, *encoding.encode(f"{role}\n"), *encoding.encode(text), encoding.n_vocab)]
    got = defaultdict(list)
    for r in preferences.formatted(frame(0), frame(1), RANKS).orderBy("turn").collect():
        got[r["pair_id"], r["part"]] += r["ids"]
    for i, (a, b) in pairs.items():
        same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert [got[i, part] for part in ("prompt", "chosen", "rejected")] == [render(a[:same]), render(a[same:]), render(b[same:])]
