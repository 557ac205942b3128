"""Language identification by nearest centroids of character n-grams.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed to a
fixed number of dimensions.  Each language is described by several centroids,
found by clustering its sample, because one language holds texts of different
kinds.  A text takes the language of the centroid with the highest cosine, and
is rejected when even that one is too far away for a text of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.words import text_slices

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``sample`` texts of at most ``sample_bytes`` each, over all languages, are used to fit."""

    dimensions: int = 4096
    centroids: int = 4
    sample: int = 1600
    sample_bytes: int = 32 << 10
    passes: int = 10
    seed: int = 7


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    owner: np.ndarray  # language of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    half_length: float  # trigrams at which half of the squared similarity is reached
    nearest: float  # lowest length-adjusted similarity that is accepted


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes with letters in lower case (ASCII and Latin-1) and all other ASCII as spaces."""
    fold = np.full(256, 32, dtype=np.uint8)
    fold[128:] = np.arange(128, 256)
    fold[65:91] = fold[97:123] = np.arange(97, 123)
    out = fold[data]
    capital = (out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[:-1] == 0xC3)
    out[1:][capital] += 0x20
    return out


def trigram_counts(texts: pa.Array, dimensions: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Hashed letter trigram counts of some rows at a time: (rows, documents x dimensions)."""
    for data, bounds, rows in text_slices(texts, most_rows=256):
        size = len(bounds) - 1
        if len(data) < 3:
            yield rows, np.zeros((size, dimensions), dtype=np.float32)
            continue
        folded = _letters(data).astype(np.uint32)
        code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
        bins = ((code * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(dimensions)
        owner = np.repeat(np.arange(size), np.diff(bounds))
        valid = (owner[2:] == owner[:-2]) & (folded[1:-1] != 32)
        flat = owner[:-2][valid] * dimensions + bins[valid]
        yield rows, np.bincount(flat, minlength=size * dimensions).reshape(size, dimensions).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int, passes: int, rng: np.random.Generator) -> np.ndarray:
    """Unit centroids of unit vectors, each vector in the cluster of highest cosine."""
    centres = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(passes):
        member = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[member == k].sum(axis=0) for k in range(len(centres))])
        filled = np.abs(sums).sum(axis=1) > 0
        centres = _unit(sums[filled])
    return centres


def sample_by_language(labelled: DataFrame, settings: LanguageSettings, key: str, text: str, lang: str) -> pd.DataFrame:
    """A bounded sample, as many texts from each language, picked by a hash of the key."""
    usable = labelled.where(F.col(lang).isNotNull() & F.octet_length(text).between(1, settings.sample_bytes)).select(key, text, lang)
    counts = {r[lang]: r["count"] for r in usable.groupBy(lang).count().collect()}
    if not counts:
        return pd.DataFrame({text: [], lang: []})
    each = max(8, settings.sample // len(counts))
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, each / n))])
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit(settings.seed)), F.lit(1 << 20)) < F.get(F.array(share[F.col(lang)]), F.lit(0)) * (1 << 20)
    return usable.where(drawn).orderBy(key, text).select(text, lang).limit(2 * settings.sample + 8 * len(counts)).toPandas()


def fit_languages(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings(), key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit centroids on a bounded sample of the labelled rows; rows without text or language are not used.

    The lowest similarity that is accepted lies midway between what all but one
    in a thousand texts have to their own languages, and what the texts of a
    left-out language usually have to the others.
    """
    sample = sample_by_language(labelled, settings, key, text, lang)
    languages = sorted(set(sample[lang]))
    if not languages:
        return LanguageModel([], np.empty(0, int), np.empty((0, settings.dimensions), np.float32), np.ones(settings.dimensions, np.float32), 1.0, 0.0)
    counts = np.concatenate([c for _, c in trigram_counts(pa.array(sample[text], pa.string()), settings.dimensions)])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    lengths = counts.sum(axis=1)
    vectors = np.sqrt(counts, out=counts)
    vectors *= idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    rng = np.random.default_rng(settings.seed)
    labels = np.array([languages.index(x) for x in sample[lang]])
    groups = [_cluster(vectors[labels == k], settings.centroids, settings.passes, rng) for k in range(len(languages))]
    centroids, owner = np.concatenate(groups), np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    likeness = vectors @ centroids.T
    best = likeness.max(axis=1)
    seen = lengths > 0
    # Similarity rises with length like sqrt(n / (n + half)); longer texts fix the level, the rest fix ``half``.
    ratio = (1 / np.maximum(best[seen], 1e-3) ** 2 - 1) * lengths[seen]
    half = float(np.median(ratio)) if seen.any() else 1.0
    adjusted = lambda values: values[seen] / np.sqrt(lengths[seen] / (lengths[seen] + half))
    nearest = float(np.quantile(adjusted(best), 0.001)) if seen.any() else 0.0
    if len(languages) > 1 and seen.any():
        # A text without its own language's centroids stands for one in an unknown language.
        unknown = adjusted(np.where(owner == labels[:, None], 0, likeness).max(axis=1))
        # The median over languages, because wrongly labelled texts can give one language a centroid of another.
        usual = float(np.median([np.median(unknown[labels[seen] == k]) for k in np.unique(labels[seen])]))
        nearest = min(nearest, (nearest + usual) / 2)
    return LanguageModel(languages, owner, centroids.astype(np.float32), idf, half, nearest)


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``.

    Texts that are NULL or hold no letter are ``und`` with score 0 and rejected.
    ``rejected`` also marks texts too far from every centroid; their
    ``lang_pred`` still names the nearest language.  Ties go to the language
    first in order.  A model without languages calls every text ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size set by the model's settings

    def nearest(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores, rejected = [np.empty(0, dtype=object)], [np.empty(0)], [np.empty(0, dtype=bool)]
        for _, counts in trigram_counts(texts, len(m.idf)):
            if not m.languages:
                names.append(np.full(len(counts), UNDETERMINED, dtype=object))
                scores.append(np.zeros(len(counts)))
                rejected.append(np.ones(len(counts), dtype=bool))
                continue
            likeness = _unit(np.sqrt(counts) * m.idf) @ m.centroids.T
            best, lengths = np.argmax(likeness, axis=1), counts.sum(axis=1)
            scores.append(np.clip(likeness[np.arange(len(best)), best], 0, 1).astype(float))
            names.append(np.array(m.languages, dtype=object)[m.owner[best]])
            rejected.append(scores[-1] < m.nearest * np.sqrt(lengths / (lengths + m.half_length)))
        columns = [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rejected))]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])

    nearest = F.arrow_udf(nearest, "lang_pred string, score double, rejected boolean")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    found = docs.select(*kept, has_letter(text).alias("_letters"), nearest(F.col(text)).alias("_found"))
    return found.select(
        *kept,
        F.when(F.col("_letters"), F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("_found.score")).otherwise(0.0).alias("score"),
        (~F.col("_letters") | F.col("_found.rejected")).alias("rejected"),
    )
