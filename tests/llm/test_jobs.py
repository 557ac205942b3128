"""Corpus jobs over a folder of small tables made up for these tests, column by column against plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from mirrortrade.llm import jobs

SPACED = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _text(rng, words, syllables):
    return " ".join("".join(rng.choice(syllables, 3)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents():
    rng = np.random.default_rng(1)
    kinds = {"aa": ["nen", "sto", "ka", "Ri"], "bb": ["éau", "lri", "ou", "ça"]}
    rows = [(3 * i, _text(rng, int(rng.integers(5, 90)), kinds["ab"[i % 2] * 2]), "ab"[i % 2] * 2, f"s{i % 4}" if i % 9 else None) for i in range(150)]
    texts = dict((r[0], r[1]) for r in rows)
    odd = [None, "", "  ", texts[30], texts[33] + " end", "mail x.y@host.example now 10.0.0.7", texts[60] + " " + " ".join(texts[90].split()[:14]), "card 4111 1111 1111 1111, +1 (073) 555-8658"]
    return rows + [(1000 + i, t, None, "s1") for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def tables(spark, documents):
    from mirrortrade.session import fresh_folder

    folder = fresh_folder(spark, "corpus-tables")
    texts = {r[0]: r[1] for r in documents}
    items = [("one", " ".join(texts[90].split()[:12])), ("two", "10 0 0"), (None, None), ("blank", "!")]
    html = [None, "x", "same page " * 20, "same page " * 20, "é" * 60_000]
    made = {
        "documents": (documents, "doc_id long, text string, lang string, source string"),
        "benchmark": (items, "item_id string, text string"),
        "pages": ([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _by_id(rows, key="doc_id"):
    found = {r[key]: r for r in rows.collect()}
    return found


def test_shards(spark, tables, documents):
    got = _by_id(jobs.document_shards(spark, tables))
    slots, sizes = defaultdict(list), defaultdict(int)
    for key, text, *_ in documents:
        row, data = got[key], (text or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert len(got) == len(documents) and set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r["size"] for r in got.values())


def test_mix(spark, tables, documents):
    got, sizes = _by_id(jobs.source_mix(spark, tables)), defaultdict(int)
    for _, text, _, source in documents:
        sizes[source] += len(re.findall(SPACED, text or ""))
    names = sorted(filter(None, sizes)) + [None]
    weights, total = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}, 1.5 * sum(sizes.values())
    full: set = set()
    while True:
        open_weight = sum(weights[n] for n in names if n not in full)
        rest = total - sum(2 * sizes[n] for n in full)
        targets = {n: 2 * sizes[n] if n in full else rest * weights[n] / open_weight for n in names}
        above = {n for n in names if n not in full and targets[n] > 2 * sizes[n]}
        if not above:
            break
        full |= above
    taken = defaultdict(int)
    for key, text, _, source in documents:
        row = got[key]
        assert row["size"] == len(re.findall(SPACED, text or "")) and row.source_size == sizes[source] and row.taken <= 2 * row["size"]
        assert row.target == pytest.approx(targets[source])
        taken[source] += row.taken
    assert all(abs(taken[n] / targets[n] - 1) < 0.1 for n in names)


def test_archive(spark, tables):
    got = _by_id(jobs.web_archive(spark, tables), "page_id")
    for i, html in enumerate([None, "x", "same page " * 20, "same page " * 20, "é" * 60_000]):
        data = (html or "").encode()
        assert tuple(got[i])[:5] == (i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if i == 3 else "response", 2 if i == 3 else None)


def test_personal_data(spark, tables):
    got = _by_id(jobs.private_spans(spark, tables))
    assert [tuple(got[k])[1:5] for k in (1000, 1005, 1007)] == [(0, 0, 0, 0), (1, 1, 0, 0), (0, 0, 1, 1)]
    assert got[1005].base_sha256 == hashlib.sha256(b"email:5:21,ip:26:34").hexdigest() and got[1000].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_fingerprints(spark, tables, documents):
    got, order = _by_id(jobs.document_fingerprints(spark, tables)), sorted(documents, reverse=True, key=lambda r: r[0])
    for own, following in zip(order, order[1:] + order[:1]):
        text, other, row = own[1] or "", following[1] or "", got[own[0]]
        cut = len(text) // 3
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + other[:cut]).encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert got[30].fingerprint == got[1003].fingerprint != got[33].fingerprint


def _words(text):
    return re.findall(ALPHANUMERIC, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_leaks(spark, tables, documents):
    texts = {r[0]: r[1] for r in documents}
    windows = defaultdict(set)
    for item, text in (("one", " ".join(texts[90].split()[:12])), ("two", "10 0 0")):
        words = _words(text)
        for i in range(max(1, len(words) - 9)):
            windows[tuple(words[i : i + 10])].add(item)
    got = _by_id(jobs.benchmark_leaks(spark, tables))
    for key, text, *_ in documents:
        words, hit, items = _words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= owners
        want = len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)
        assert tuple(got[key])[1:6] == want


def test_languages(spark, tables, documents):
    got = _by_id(jobs.document_languages(spark, tables))
    held = [r for r in documents if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert {k for k, r in got.items() if r.held_out} == {r[0] for r in held}
    assert all(got[r[0]].lang_pred == r[2] for r in held if r[2]) and [got[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3


def test_pipeline(spark, tables, documents):
    shards = corpus_pipeline.run(spark, tables).toPandas()
    kept = set(shards["doc_id"])
    assert set(shards.columns) >= {"doc_id", "text", "lang", "source", "shard", "slot"}
    assert not kept & {1000, 1001, 1002, 1003, 90, 1005, 1006} and len(kept) > 60
    assert shards.groupby("doc_id").size().max() <= 2 and len(documents) > len(kept)
