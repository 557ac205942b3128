"""Remove passages that repeat anywhere in a corpus.

Every window of consecutive words gets a rolling hash.  The hashes, not the
text, are dealt to buckets, where equal ones meet: all but the first in corpus
order are repeats.  Each bucket answers with the places of its repeats, and the
windows they mark are merged into the longest removal intervals.

The documents are shuffled once, into contiguous key ranges, and both passes
over the text read that shuffle.  A range settles repeats among its own windows
itself and sends each distinct hash once, all of one bucket as one packed row.
So a passage that fills a third of the corpus adds one hash per range to its
bucket, however often it is copied.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.ranges import range_edges, range_of, ranges_for
from mirrortrade.llm.words import SPACED, slices

#: Bytes of text handled as one range, and as one bucket of hashes.
RANGE_BYTES = 16 << 20

_OTHER_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Windows:
    """The windows of one range of documents, numbered in corpus order."""

    counts: np.ndarray  # words of each document
    starts: np.ndarray  # first word of each window
    again: np.ndarray  # whether an earlier window of the range is equal
    distinct: np.ndarray  # the other windows, by bucket and hash
    hashes: np.ndarray  # their hashes
    bounds: np.ndarray  # where each bucket begins among them


def find_windows(texts: pa.ChunkedArray, length: int, buckets: int) -> Windows:
    """Hash every ``length`` consecutive words of each text.

    The bucket comes from a second hash, so its number adds to the bits that tell windows apart.
    """
    counts, starts, hashes, bucket, done = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int32)], 0
    for words in slices(texts, SPACED):
        found, at = words.runs(length)
        hashes.append(found)
        bucket.append((words.runs(length, _OTHER_BASE)[0] % np.uint64(buckets)).astype(np.int32))
        starts.append(at + done)
        counts.append(words.counts)
        done += len(words.hashes)
    value, part = np.concatenate(hashes), np.concatenate(bucket)
    order = np.lexsort((value, part))  # equal windows stay in corpus order
    value, part = value[order], part[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (part[1:] != part[:-1])
    again = np.zeros(len(order), dtype=bool)
    again[order[~new]] = True
    return Windows(np.concatenate(counts), np.concatenate(starts), again, order[new], value[new], np.searchsorted(part[new], np.arange(buckets + 1)))


def _in_order(table: pa.Table, key: str, text: str) -> pa.Table:
    """Rows of a range in corpus order, the same in both passes."""
    return table.sort_by([(key, "ascending"), (text, "ascending")])


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word that lies in a window of words which also starts earlier in the corpus.

    Earlier means a smaller key, or an earlier word of the same document; rows
    with equal keys are ordered by text.  Windows are judged on the input, not on
    what is left of it, and do not cross documents.  Texts shorter than a window
    lose nothing.  Returns all columns with ``text`` replaced by the remaining
    words joined by single spaces (NULL becomes empty), and adds ``n_words``,
    ``n_removed`` and ``removed`` (intervals of word numbers, end exclusive).
    """
    docs = docs.drop("n_words", "n_removed", "removed").withColumn(text, F.coalesce(text, F.lit("")))
    narrow = docs.select(key, F.octet_length(text).alias("bytes"))
    count = ranges_for(narrow.agg(F.sum("bytes")).first()[0], RANGE_BYTES)
    ranged = docs.withColumn("_range", range_of(F.col(key), range_edges(narrow, key, "bytes", count))).repartition("_range")

    def send(table: pa.Table) -> pa.Table:
        place = table.column("_range")[0].as_py()
        found = find_windows(_in_order(table, key, text).column(text), window, count)
        filled = np.flatnonzero(np.diff(found.bounds))
        packed = [found.hashes[found.bounds[b] : found.bounds[b + 1]].tobytes() for b in filled]
        return pa.table({"bucket": pa.array(filled, pa.int32()), "place": pa.array([place] * len(filled), pa.int32()), "hashes": pa.array(packed, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        packed = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        hashes = np.concatenate(packed)
        order = np.argsort(hashes, kind="stable")  # equal hashes stay in corpus order
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[later] = True
        ends = np.cumsum([len(x) for x in packed])
        marks = [np.packbits(repeated[end - len(x) : end]) for x, end in zip(packed, ends)]
        some = np.array([m.any() for m in marks])
        answer = table.select(["place", "bucket"]).append_column("marks", pa.array([m.tobytes() for m in marks], pa.binary()))
        return answer.filter(pa.array(some))

    columns = [c for c in docs.columns]

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table, key, text)
        found = find_windows(table.column(text), window, count)
        again = found.again.copy()
        for b, packed in zip(answers.column("bucket").to_pylist(), answers.column("marks").to_pylist()):
            own = found.distinct[found.bounds[b] : found.bounds[b + 1]]
            again[own[np.unpackbits(np.frombuffer(packed, np.uint8), count=len(own)).astype(bool)]] = True
        after = np.concatenate([[0], np.cumsum(found.counts)])
        change = np.zeros(after[-1] + 1, dtype=np.int32)
        change[found.starts[again]] += 1  # windows start, and end, at different words
        change[found.starts[again] + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        kept, n_removed, removed = [], [], []
        for d, content in enumerate(table.column(text).cast(pa.large_binary())):
            own = gone[after[d] : after[d + 1]]
            tokens = content.as_py().split()
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))) if own.any() else np.empty(0, int)
            if len(edges):
                tokens = [t for t, out in zip(tokens, own.tolist()) if not out]
            removed.append([{"first": int(a), "after": int(z)} for a, z in edges.reshape(-1, 2)])
            n_removed.append(int(own.sum()))
            kept.append(b" ".join(tokens))
        intervals = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))
        out = {c: table.column(c) for c in columns}
        out[text] = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table({**out, "n_words": pa.array(found.counts, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "removed": pa.array(removed, intervals)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    hashes = ranged.select(key, text, "_range") if set(columns) != {key, text} else ranged
    answers = (
        hashes.groupBy("_range").applyInArrow(send, "bucket int, place int, hashes binary")
        .groupBy("bucket").applyInArrow(compare, "place int, bucket int, marks binary")
    )
    return ranged.groupBy("_range").cogroup(answers.groupBy("place")).applyInArrow(
        apply, f"{schema}, n_words long, n_removed long, removed array<struct<first:int, after:int>>"
    )
