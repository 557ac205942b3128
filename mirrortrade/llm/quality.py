"""Score the quality of documents with a linear model over hashed word n-grams.

Every word counts in two forms: as it is, and as its shape, in which runs of
letters, digits or one sign shrink to one character and a word equal to the one
before is marked.  Shapes let the model judge words it has never seen.  Single
words, pairs and triples are hashed to places in one weight table.  The weights
are learned document by document with follow-the-regularised-leader updates,
which keep most of them at zero, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.words import SPACED, Words, mix, text_slices


@dataclass(frozen=True)
class QualitySettings:
    """At most ``sample`` labelled documents of each label, of up to ``sample_bytes`` each, are used to fit.

    ``rate``, ``smoothing``, ``sparsity`` and ``shrinkage`` are the alpha, beta,
    L1 and L2 of the updates.
    """

    sample: int = 3000
    sample_bytes: int = 32 << 10
    table_bits: int = 20
    word_grams: tuple[int, ...] = (1, 2)
    shape_grams: tuple[int, ...] = (1, 2, 3)
    epochs: int = 4
    rate: float = 2.0
    smoothing: float = 1.0
    sparsity: float = 0.02
    shrinkage: float = 0.0
    seed: int = 13


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    weights: np.ndarray
    bias: float


def _shape_bytes() -> np.ndarray:
    """Class of each byte: small letters and non-ASCII alike, capitals, digits; signs stand for themselves."""
    kind = np.arange(256, dtype=np.uint8)
    kind[97:123] = kind[128:] = ord("a")
    kind[65:91] = ord("A")
    kind[48:58] = ord("0")
    return kind


def _shapes(words: Words) -> Words:
    """The same words by shape.  White space stays, so both have equally many."""
    kind = _shape_bytes()[words.data]
    kept = np.ones(len(kind), dtype=bool)
    kept[1:] = kind[1:] != kind[:-1]
    kept[words.bounds[:-1][words.bounds[:-1] < len(kind)]] = True
    shapes = Words(kind[kept], np.concatenate([[0], np.cumsum(kept)])[words.bounds], words.rows, SPACED, False)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    shapes.hashes = mix(shapes.hashes + again.astype(np.uint64))
    return shapes


def grams(texts: pa.Array, settings: QualitySettings) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Documents, and the document and table place of each of their n-grams, a few megabytes of text at a time."""
    for data, bounds, rows in text_slices(texts):
        words = Words(data, bounds, rows, SPACED, False)
        owners, places = [], []
        word_owner = np.repeat(np.arange(len(words)), words.counts)
        for form, lengths in ((words, settings.word_grams), (_shapes(words), settings.shape_grams)):
            for length in lengths:
                hashes, at = form.runs(length)
                owners.append(word_owner[at])
                places.append((hashes >> np.uint64(64 - settings.table_bits)).astype(np.int32))
        yield len(words), np.concatenate(owners), np.concatenate(places)


def _examples(texts: pa.Array, settings: QualitySettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct table places of each text, and their share of its n-grams."""
    for documents, owner, place in grams(texts, settings):
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(documents + 1))
        for begin, end in zip(edges[:-1], edges[1:]):
            found, count = np.unique(place[order[begin:end]], return_counts=True)
            yield found, count / max(1, end - begin)


def fit_weights(texts: list[str | None], good: np.ndarray, settings: QualitySettings = QualitySettings(), odds: float = 0.0) -> QualityModel:
    """Fit on labelled texts; ``odds`` is added to the bias, for a sample whose labels are not in their usual proportion.

    The bias is one more weight, of an input that is always 1.  Without texts of
    both labels every text is as likely as the label that there is.
    """
    size = 1 << settings.table_bits
    if not len(good) or good.min() == good.max():
        return QualityModel(settings, np.zeros(size, np.float32), 4.0 if len(good) and good.max() else -4.0)
    examples = [(np.append(place, size), np.append(share, 1.0)) for place, share in _examples(pa.array(texts, pa.string()), settings)]
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    sparsity = np.full(size + 1, settings.sparsity)
    sparsity[size] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - sparsity[at], 0)
        return -pull / ((settings.smoothing + np.sqrt(n[at])) / settings.rate + settings.shrinkage)

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            place, share = examples[i]
            w = weights(place)
            slope = (1 / (1 + np.exp(-np.clip(w @ share, -35, 35))) - good[i]) * share
            z[place] += slope - (np.sqrt(n[place] + slope**2) - np.sqrt(n[place])) / settings.rate * w
            n[place] += slope**2
    learned = weights(slice(None))
    return QualityModel(settings, learned[:size].astype(np.float32), float(learned[size]) + odds)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Score from 0 to 1 of every text; a text without words has that of the bias alone."""
    out = []
    for documents, owner, place in grams(texts, model.settings):
        total = np.bincount(owner, minlength=documents)
        logit = np.bincount(owner, weights=model.weights[place], minlength=documents) / np.maximum(total, 1) + model.bias
        out.append(1 / (1 + np.exp(-logit.clip(-700, 700))))
    return np.concatenate(out) if out else np.empty(0)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings(), key: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Fit on a bounded sample of the labelled documents, equally many of each label where there are enough.

    Labels other than 0 and 1 and documents without text are not used; a key
    that is labelled twice counts once, with its higher label.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(F.col(label).cast("int")).alias("_label"))
    counts = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    if not counts:
        return fit_weights([], np.empty(0), settings)
    share = {value: min(1.0, settings.sample / count) for value, count in counts.items()}
    wanted = F.when(F.col("_label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)) * (1 << 20)
    drawn = known.where(F.pmod(F.xxhash64(key, F.lit(settings.seed)), F.lit(1 << 20)) < wanted).limit(4 * settings.sample)
    usable = docs.select(key, text).where(F.octet_length(text) <= settings.sample_bytes)
    rows = usable.join(F.broadcast(drawn), key).orderBy(key, text).select(text, "_label").toPandas()  # bounded by the sample
    odds = float(np.log(share[0] / share[1])) if len(share) == 2 else 0.0
    return fit_weights(list(rows[text]), rows["_label"].to_numpy(), settings, odds)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, of each whole text, in place of any column of that name.  NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size set by the model's settings
    return docs.withColumn("score", F.arrow_udf(lambda texts: pa.array(score_texts(texts, shared.value), pa.float64()), "double")(F.col(text)))
