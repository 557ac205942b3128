"""The quality classifier on texts made up for these tests."""

import numpy as np
import pyarrow as pa

from mirrortrade.llm.quality import QualitySettings, fit_quality, fit_weights, grams, score_quality, score_texts

SCHEMA = "doc_id long, text string, score string"


def _text(rng, good):
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(rng.integers(20, 90))]
    return " ".join(words) if good else " ".join(w + rng.choice(["!!", "$$$", "##"]) for w in words)


def test_scores_are_sparse_dot_products():
    settings = QualitySettings(table_bits=12)
    texts = ["One two  two\tthree.", None, "", "x", "One two  two\tthree."]
    rng = np.random.default_rng(1)
    model = fit_weights([_text(rng, g) for g in (0, 1) * 20], np.array([0, 1] * 20), settings)
    got = score_texts(pa.array(texts), model)
    counts = np.zeros((len(texts), 1 << 12))
    for n, owner, place in grams(pa.array(texts), settings):
        np.add.at(counts, (owner, place), 1)
    total = counts.sum(axis=1)
    assert total.tolist() == [4 + 3 + 4 + 3 + 2, 0, 0, 2, 16]
    want = 1 / (1 + np.exp(-(counts @ model.weights / np.maximum(total, 1) + model.bias)))
    assert np.allclose(got, want) and got[0] == got[4] and got[1] == got[2]


def test_held_out_documents(spark):
    rng = np.random.default_rng(2)
    rows = [(i, _text(rng, i % 4 > 0), "x") for i in range(600)] + [(600, None, "x"), (601, "word " * 300_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, 1), (6, None), (600, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).toPandas().set_index("doc_id")["score"]
    held = scored.loc[300:599]
    assert ((held >= 0.5) == (held.index % 4 > 0)).mean() > 0.97
    assert scored.between(0, 1).all() and len(scored) == len(rows)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, one)).first().score > 0.9
    assert score_quality(docs, fit_quality(docs, one.limit(0))).count() == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), one)).count() == 0
