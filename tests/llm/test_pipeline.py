"""The stages from raw documents to packed sequences, one after the other, on small made-up rows."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, start string"


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_copies_and_bad_texts_do_not_reach_the_sequences(spark, tmp_path):
    r = random.Random(5)
    words = ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    good = lambda: " ".join(r.choice(words) for _ in range(120))
    texts = {i: good() if i < 80 else " ".join("$$$ BUY NOW !!!" for _ in range(r.randint(5, 40))) for i in range(120)}
    labels = [(i, int(i < 80), 0) for i in texts if i % 3]
    # An exact copy, one in capitals, near copies, and rows without text or id.
    texts |= {200: texts[0], 201: texts[1].upper(), 202: texts[2] + " end", 203: "start " + texts[2]}
    rows = [(i, t, "en", f"src{i % 4}", None, "x") for i, t in texts.items()]
    rows += [rows[5], (300, None, None, None, None, None), (301, "", "en", "src1", 0, None), (None, good(), "en", "src1", 1, "x")]
    write(spark, tmp_path, rows, labels)
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.schema.names == docs.schema.names
        left.append([x["doc_id"] for x in after.collect()])
        docs = after
    assert not set(left[0]) & set(range(80, 120)) and set(range(80)) <= set(left[0])
    assert left[1].count(5) == 1 and {0, 1, 200, 201} & set(left[1]) == {200, 201}
    assert len({2, 202, 203} & set(left[2])) == 1 and set(range(3, 80)) <= set(left[2])

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {p["doc_id"] for p in pieces} <= set(left[2])
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 1024


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_no_documents(spark, tmp_path, labels):
    write(spark, tmp_path, [], labels)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
