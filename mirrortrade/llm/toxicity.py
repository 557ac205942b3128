"""Score documents for toxicity with a recurrent network over words and characters.

Each word enters as five numbers: how much more often the word itself, and its
character pieces, occur in toxic than in other labelled documents.  A long word,
or a run of text in a script without spaces, enters as several overlapping units
that together hold its pieces at every position.  A
bidirectional gated recurrent network with attention pooling reads overlapping
windows of words.  A document's score is that of its worst window, so a single
passage in a long text is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.recurrent import Parameters, forward, new_parameters, train
from mirrortrade.llm.words import ALPHANUMERIC, Words, slices

#: Bytes of a character piece.
PIECE = 4
#: Bytes of a unit, and from one unit's start to the next; four pieces then cover every position.
UNIT, UNIT_STEP = 7, 4
INPUTS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """``sample`` documents of each label, of at most ``sample_bytes`` each, are used to fit.

    With a ``step`` of half a ``window``, a passage of up to half a window lies whole in one.
    """

    sample: int = 2000
    sample_bytes: int = 32 << 10
    window: int = 48
    step: int = 24
    hidden: int = 8
    table_bits: int = 20
    folds: int = 4
    epochs: int = 4
    seed: int = 11


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    ratios: np.ndarray  # log-odds of words and pieces, by hash
    parameters: Parameters


def _units(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each unit's word and four pieces, and the number of units of each document."""
    number = 1 + np.maximum(0, -(-(words.ends - words.starts - UNIT) // UNIT_STEP))
    before = np.concatenate([[0], np.cumsum(number)])
    word = np.repeat(np.arange(len(number)), number)
    starts = words.starts[word] + (np.arange(len(word)) - before[word]) * UNIT_STEP
    ends = np.minimum(starts + UNIT, words.ends[word])
    columns = [words.hashes[word]]
    for shift in range(UNIT_STEP):
        begin = np.minimum(starts + shift, np.maximum(starts, ends - PIECE))
        columns.append(words.pieces(begin, np.minimum(begin + PIECE, ends)) ^ np.uint64(0x5555))
    return (np.stack(columns, axis=1) >> np.uint64(64 - bits)).astype(np.int32), np.diff(before[words.first])


def _windows(counts: np.ndarray, first: np.ndarray, settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and length of the windows that cover every word of every document."""
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - settings.window) // settings.step)), 0)
    owner = np.repeat(np.arange(len(counts)), number)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * settings.step
    place = np.minimum(place, np.maximum(0, counts[owner] - settings.window))
    return owner, first[owner] + place, np.minimum(counts[owner], settings.window)


def _inputs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs of some windows, time first, and their mask."""
    steps = np.arange(min(window, int(lengths.max(initial=1))))[:, None]
    mask = steps < lengths
    return values[np.where(mask, starts + steps, 0)] * mask[:, :, None], mask.astype(np.float32)


def _scores(model_parameters: Parameters, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Logits of windows, a few thousand at a time, short ones apart from full ones."""
    out, order = np.empty(len(starts), np.float32), np.argsort(lengths, kind="stable")
    for begin in range(0, len(order), 2048):
        rows = order[begin : begin + 2048]
        out[rows] = forward(model_parameters, *_inputs(values, starts[rows], lengths[rows], window))
    return out


def _worst(owner: np.ndarray, score: np.ndarray, documents: int) -> np.ndarray:
    worst = np.full(documents, -np.inf, dtype=np.float32)
    np.maximum.at(worst, owner, score)
    return worst


def fit_network(texts: list[str], toxic: np.ndarray, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit on labelled texts.

    The log-odds a text is trained with come from the other folds of the sample,
    so the network sees words as it will in new texts.  Only whole texts are
    labelled: the window that stands for a toxic text is the most suspicious
    one, first by log-odds, then by the network itself.
    """
    size = 1 << settings.table_bits
    fold = np.random.default_rng(settings.seed).permutation(len(texts)) % settings.folds
    tallies = np.zeros((2, settings.folds, size), np.float32)  # texts of each label and fold that have a word or piece
    parts, done = [], 0
    for words in slices(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True):
        found, units = _units(words, settings.table_bits)
        seen = np.unique((np.repeat(np.arange(len(words)), units)[:, None] * size + found).ravel())
        document = done + seen // size
        np.add.at(tallies, (toxic[document].astype(int), fold[document], seen % size), 1)
        parts.append((found, units))
        done += len(words)
    parameters = new_parameters(INPUTS, settings.hidden, settings.seed)
    if not parts or toxic.min() == toxic.max():  # nothing to tell apart: every text is as likely as the label
        silent = {**parameters, "out": np.zeros_like(parameters["out"]), "bias": np.full(1, 4.0 if len(toxic) and toxic.max() else -4.0, np.float32)}
        return ToxicityModel(settings, np.zeros(size, np.float32), silent)
    kinds, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)

    def ratios(left_out: int | None) -> np.ndarray:
        used = np.arange(settings.folds) != left_out
        n = [max(1, int(((toxic == label) & used[fold]).sum())) for label in (0, 1)]
        clean, bad = (tallies[label][used].sum(axis=0) for label in (0, 1))
        # Unseen words have ratio 0 whatever the share of toxic texts.
        return np.log((bad / n[1] + 1 / min(n)) / (clean / n[0] + 1 / min(n))).astype(np.float32)

    values = np.empty(kinds.shape, np.float32)
    for f in range(settings.folds):
        rows = fold[owner] == f
        values[rows] = ratios(f)[kinds[rows]]
    text, starts, lengths = _windows(counts, first, settings)
    steps = np.concatenate([[0], np.cumsum(values.max(axis=1).clip(0) ** 2)])
    suspicion = steps[starts + lengths] - steps[starts]
    rng = np.random.default_rng(settings.seed)
    for stage in range(3):
        order = np.lexsort((-suspicion, text))
        top = order[np.concatenate([[True], np.diff(text[order]) != 0])]
        extra = rng.choice(len(text), min(len(text), len(top)), replace=False)
        rows = np.concatenate([top, extra[toxic[text[extra]] == 0]])
        x, mask = _inputs(values, starts[rows], lengths[rows], settings.window)
        parameters = train(parameters, x, mask, toxic[text[rows]].astype(np.float32), settings.epochs, settings.seed + stage)
        suspicion = _scores(parameters, values, starts, lengths, settings.window)
    cut = _best_cut(_worst(text, suspicion, len(texts)), toxic)
    return ToxicityModel(settings, ratios(None), {**parameters, "bias": parameters["bias"] - np.float32(cut)})


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts the texts of the two labels with the fewest errors, in the middle of its gap."""
    known = np.isfinite(logits)
    order = np.argsort(logits[known], kind="stable")
    ranked, label = logits[known][order], toxic[known][order]
    errors = np.cumsum(label) + (label == 0).sum() - np.cumsum(label == 0)  # with the cut after each text
    best = np.flatnonzero(errors[:-1] == errors[:-1].min(initial=len(label)))
    if not len(best):
        return 0.0
    widest = best[np.argmax(np.diff(ranked)[best])]
    return float((ranked[widest] + ranked[widest + 1]) / 2)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Score from 0 to 1 of every text; texts without words get 0."""
    out = []
    for words in slices(texts, ALPHANUMERIC, lower=True):
        worst = np.full(len(words), -np.inf, np.float32)
        if len(words.hashes):
            kinds, units = _units(words, model.settings.table_bits)
            owner, starts, lengths = _windows(units, np.cumsum(units) - units, model.settings)
            values = model.ratios[kinds]
            worst = _worst(owner, _scores(model.parameters, values, starts, lengths, model.settings.window), len(words))
        out.append(1 / (1 + np.exp(-worst.astype(np.float64).clip(-700))) * (words.counts > 0))
    return np.concatenate(out) if out else np.empty(0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings(), key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents, equally many of each label where there are enough."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label")).dropDuplicates([key])
    counts = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("_label") == value, F.lit(min(1.0, settings.sample / count))).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(key, F.lit(settings.seed)), F.lit(1 << 20)) < share * (1 << 20)).limit(4 * settings.sample)
    usable = docs.select(key, text).where(F.octet_length(text) <= settings.sample_bytes)
    rows = usable.join(F.broadcast(drawn), key).orderBy(key, text).select(text, "_label").toPandas()  # bounded by the sample
    return fit_network(list(rows[text]), rows["_label"].to_numpy(), settings)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, of each whole text.  NULL counts as empty and gets 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("score", F.arrow_udf(lambda texts: pa.array(score_texts(texts, shared.value), pa.float64()), "double")(F.col(text)))
