"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs weighted by how often they occur.  Each of the
``SAMPLES`` places of a fingerprint is one consistent weighted sample: two texts
agree there with a probability equal to their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.ranges import range_edges, range_of, ranges_for
from mirrortrade.llm.words import SPACED, mix, slices

SAMPLES = 64
#: Terms whose random draws are held at once.
BLOCK = 1 << 10
#: Bytes of text in one key range.
RANGE_BYTES = 16 << 20


#: Odd multipliers of four sets of draws; a product's two halves serve two samples.
_MULTIPLIERS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64).reshape(4, SAMPLES // 2)) | np.uint64(1)


def _uniform(terms: np.ndarray, draw: int) -> np.ndarray:
    """A draw from (0, 1] for each term and sample, from all 64 bits of the term's hash."""
    bits = terms[:, None] * _MULTIPLIERS[draw]
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xD6E8FEB86659FD93)
    uniform = bits.view(np.uint32).astype(np.float32)
    uniform += np.float32(0.5)
    uniform *= np.float32(2**-32)
    return uniform


def _sample_values(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sampling value of each term; the least one of a text is its sample.

    With r and c from Gamma(2, 1), beta from [0, 1), weight w and
    t = floor(log(w) / r + beta) it is c exp(-r (t - beta) - r).  For uniform u
    and v, r = -log(u v) and beta = log(u) / log(u v) are such draws and
    independent, which makes the value c v exp(-r t), and c v at weight 1.
    """
    v = _uniform(terms, 0)
    values = _uniform(terms, 1)
    values *= _uniform(terms, 2)
    np.log(values, out=values)
    values *= -v
    heavy = np.flatnonzero(weights > 1)
    if len(heavy):
        begin = -np.log(_uniform(terms[heavy], 3))
        r = begin - np.log(v[heavy])
        steps = np.floor((np.log(weights[heavy], dtype=np.float32)[:, None] + begin) / r)
        values[heavy] *= np.exp(-r * steps)
    return values


def signatures(texts: pa.Array) -> np.ndarray:
    """Fingerprints of a text column as rows of 16-bit samples.  Texts without words get all ones."""
    out = []
    for words in slices(texts, SPACED, lower=True):
        pairs, at = words.runs(2)
        lone = np.flatnonzero(words.counts == 1)  # a single word stands for itself
        terms = np.concatenate([pairs, words.hashes[words.first[lone]]])
        owner = np.concatenate([np.searchsorted(words.first, at, side="right") - 1, lone])
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(terms) != 0) | (np.diff(owner) != 0)])[: len(terms)])
        weights = np.diff(begins, append=len(terms))
        terms, owner = terms[begins], owner[begins]
        least = np.full((len(words), SAMPLES), np.inf, dtype=np.float32)
        for begin in range(0, len(terms), BLOCK):
            part = slice(begin, begin + BLOCK)
            documents, starts = np.unique(owner[part], return_index=True)
            low = np.minimum.reduceat(_sample_values(terms[part], weights[part]), starts, axis=0)
            least[documents] = np.minimum(least[documents], low)
        samples = (mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
        samples[words.counts == 0] = 0xFFFF
        out.append(samples)
    return np.concatenate(out) if out else np.empty((0, SAMPLES), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def hexadecimal(samples: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in samples]


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, a hexadecimal string; equal texts have equal ones and NULL counts as empty."""
    return docs.withColumn("fingerprint", F.arrow_udf(lambda texts: pa.array(hexadecimal(signatures(texts)), pa.string()), "string")(F.col(text)))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows in descending key order, cut into ranges whose last row is followed by the first of the next range.

    Adds ``_range`` and ``_tail``; a tail repeats the row that follows the range.
    The table is shuffled once.  After the last range comes the first again.
    """
    narrow = docs.select(key, F.octet_length(text).alias("bytes"))
    edges = range_edges(narrow, key, "bytes", ranges_for(narrow.agg(F.sum("bytes")).first()[0], RANGE_BYTES))
    ranged = docs.withColumn("_range", range_of(F.col(key), edges))
    heads = sorted((r._range, r.head) for r in ranged.groupBy("_range").agg(F.max(key).alias("head")).collect())
    follows = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    tails = docs.sparkSession.createDataFrame(follows, "_head long, _tail_of int")  # one row for each range
    places = F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("t")), F.struct(F.col("_tail_of").alias("r"), F.lit(True).alias("t")))
    return (
        ranged.join(F.broadcast(tails), F.col(key) == F.col("_head"), "left")
        .withColumn("_place", F.explode(F.filter(places, lambda p: p.r.isNotNull())))
        .select(*docs.columns, F.col("_place.r").alias("_range"), F.col("_place.t").alias("_tail"))
        .repartition("_range")
        .sortWithinPartitions("_range", "_tail", F.col(key).desc(), text)
    )


def edit_check(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document beside an edited copy, to see how the likeness responds.

    The edited copy ends in the beginning of the next document (descending
    ``key``; after the last comes the first) in place of its own last third.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = pa.Table.from_batches([batch.slice(begin, 1000)])
                table = part if held is None else pa.concat_tables([held, part])
                held = table.slice(table.num_rows - 1)
                if table.num_rows > 1:
                    yield from rows(table).to_batches()

    def rows(table: pa.Table) -> pa.Table:
        texts = [t or "" for t in table.column(1).to_pylist()]
        whole = signatures(pa.array(texts, pa.large_string()))
        edited = []
        for own, following in zip(texts, texts[1:]):
            cut = len(own) // 3
            edited.append(own[: len(own) - cut] + following[:cut])
        changed = signatures(pa.array(edited, pa.large_string()))
        result = pa.table({
            "doc_id": table.column(0).slice(0, len(edited)),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(hexadecimal(whole[:-1]), pa.string()),
            "edited_fingerprint": pa.array(hexadecimal(changed), pa.string()),
            "near_edited": likeness(whole[:-1], changed),
            "near_next": likeness(whole[:-1], whole[1:]),
        })
        return result.filter(pc.invert(table.column(2).slice(0, len(edited))))

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs.select(key, text), key, text).select(key, text, "_tail").mapInArrow(compare, columns)
