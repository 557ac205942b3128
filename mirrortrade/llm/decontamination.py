"""Find benchmark passages in training documents with suffix arrays.

Documents and benchmark items are compared word by word.  For each shard of
documents the suffixes that could hold a match are sorted into a suffix array,
and every suffix of every benchmark item is looked up in it by binary search.
Matches that continue each other are joined, which gives the longest verbatim
matches, with their places in document and item.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.components import stored
from mirrortrade.llm.ranges import ranges_for
from mirrortrade.llm.words import ALPHANUMERIC, Words, slices

#: Bytes of benchmark text that are searched for in one pass.
BLOCK_BYTES = 8 << 20

_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("words", pa.int32())]))
_FOUND = "n_words long, matches array<struct<item:string, item_word:int, word:int, words:int>>"


@dataclass(frozen=True)
class Queries:
    """Suffixes of benchmark items, as sorted word numbers of the items' own vocabulary."""

    window: int
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here plus one
    openers: np.ndarray  # for each word number, the fewest words a match that begins with it has
    items: list[str]
    owner: np.ndarray  # item of each suffix
    offset: np.ndarray  # its first word in the item
    length: np.ndarray  # words that must match
    window_of: np.ndarray  # its distinct window; a passage that many items share is searched once
    low: np.ndarray  # search keys of each window: the words, padded with the lowest and highest values
    high: np.ndarray


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def prepare_queries(items: list[tuple[str, str | None]], window: int) -> Queries:
    """Every suffix of at least ``window`` words, and every shorter item as a whole."""
    texts = pa.array([text for _, text in items], pa.string())
    parts = [w for w in slices(texts, ALPHANUMERIC, lower=True)]
    hashes = np.concatenate([w.hashes for w in parts]) if parts else np.empty(0, np.uint64)
    counts = np.concatenate([w.counts for w in parts]) if parts else np.empty(0, np.int64)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    numbers = np.append(numbers + 1, np.zeros(window, np.int64))
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    suffixes = np.where(counts >= window, counts - window + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(items)), suffixes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    length = np.minimum(counts[owner], window)
    grid = numbers[(first[owner] + offset)[:, None] + np.arange(window)]
    outside = np.arange(window) >= length[:, None]
    openers = np.full(len(vocabulary) + 1, np.iinfo(np.int32).max)
    np.minimum.at(openers, grid[:, 0], length)
    low, chosen, window_of = np.unique(_keys(np.where(outside, 0, grid)), return_index=True, return_inverse=True)
    high = _keys(np.where(outside, 0xFFFFFFFF, grid))[chosen]
    return Queries(window, vocabulary, openers, [name for name, _ in items], owner, offset, length, window_of, low, high)


def _search(words: Words, queries: Queries) -> dict[str, np.ndarray]:
    """Longest matches in a shard of documents: document, word, item, item_word, words."""
    none = {name: np.empty(0, np.int64) for name in ("document", "word", "item", "item_word", "words")}
    if not len(words.hashes) or not len(queries.vocabulary):
        return none
    place = np.minimum(np.searchsorted(queries.vocabulary, words.hashes), len(queries.vocabulary) - 1)
    numbers = np.where(queries.vocabulary[place] == words.hashes, place + 1, 0)
    # Words from here to the end of the document or the next word that no item has.
    stops = np.unique(np.concatenate([np.flatnonzero(numbers == 0), words.first[1:]]))
    at = np.flatnonzero(numbers)
    left = stops[np.searchsorted(stops, at, side="right")] - at
    hopeful = left >= queries.openers[numbers[at]]
    at, left = at[hopeful], left[hopeful]
    if not len(at):
        return none
    depth = np.arange(queries.window)
    grid = np.where(depth < left[:, None], numbers[np.minimum(at[:, None] + depth, len(numbers) - 1)], 0)
    keys = _keys(grid)
    order = np.argsort(keys, kind="stable")  # the suffix array
    ranked = keys[order]
    begin, end = np.searchsorted(ranked, queries.low, side="left"), np.searchsorted(ranked, queries.high, side="right")
    hits, begin = (end - begin)[queries.window_of], begin[queries.window_of]
    query = np.repeat(np.arange(len(hits)), hits)
    word = at[order[np.arange(len(query)) - np.repeat(np.cumsum(hits) - hits, hits) + begin[query]]]
    item, item_word = queries.owner[query], queries.offset[query]
    document = np.searchsorted(words.first, word, side="right") - 1
    # A match that begins one word later in both texts continues the one before.
    rank = np.lexsort((word, word - item_word, item, document))
    document, word, item, item_word, length = (x[rank] for x in (document, word, item, item_word, queries.length[query]))
    fresh = np.ones(len(word), dtype=bool)
    fresh[1:] = (np.diff(word) != 1) | (np.diff(item_word) != 1) | (np.diff(item) != 0) | (np.diff(document) != 0)
    start = np.flatnonzero(fresh)
    runs = np.diff(np.append(start, len(word)))
    return {
        "document": document[start], "word": word[start] - words.first[document[start]], "item": item[start],
        "item_word": item_word[start], "words": length[start] + runs - 1,
    }


def match_column(queries, text: Column) -> Column:
    """Word count and longest matches of each text with one block of benchmark items."""

    def find(texts: pa.Array) -> pa.Array:
        known, counts, tables, shift = queries.value, [], [], 0
        for words in slices(texts, ALPHANUMERIC, lower=True):
            found = _search(words, known)
            found["document"] = found["document"] + shift
            tables.append(found)
            counts.append(words.counts)
            shift += len(words)
        whole = {name: np.concatenate([t[name] for t in tables]) if tables else np.empty(0, np.int64) for name in ("document", "word", "item", "item_word", "words")}
        names = np.array(known.items, dtype=object)
        matches = pa.StructArray.from_arrays(
            [pa.array(names[whole["item"]] if len(whole["item"]) else [], pa.string()), *(pa.array(whole[n].astype(np.int32)) for n in ("item_word", "word", "words"))],
            fields=list(_MATCHES.value_type),
        )
        bounds = np.searchsorted(whole["document"], np.arange(shift + 1)).astype(np.int32)
        n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(n_words.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), matches)], names=["n_words", "matches"])

    return F.arrow_udf(find, _FOUND)(text)


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``matches`` (item, item_word, word, words) to every document.

    A match covers at least ``window`` consecutive words, or a whole item that
    is shorter.  Case of A-Z and everything but letters, digits and non-ASCII
    characters are ignored.  Texts that are NULL or without words match nothing,
    and so do such items; an item without an id is reported with a NULL one.

    Items are taken in blocks of bounded size, however many there are.  Each
    block is sent to the executors, searched for and released before the next;
    what it finds is stored by a digest of the text, as matches depend on nothing
    else.  The last block is searched for when the result is read.  Documents
    themselves are not shuffled unless there are several blocks.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    blocks = ranges_for(items.agg(F.sum(F.octet_length("text"))).first()[0], BLOCK_BYTES)
    digest = F.sha2(F.col(text).cast("binary"), 256).alias("digest")
    stored_parts = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        queries = spark.sparkContext.broadcast(prepare_queries([(r.item, r.text) for r in part], window))
        found = match_column(queries, F.col(text)).alias("found")
        if block < blocks - 1:
            rows = docs.select(digest, found).select("digest", F.col("found.matches").alias("matches"))
            stored_parts.append(stored(rows.where(F.size("matches") > 0).dropDuplicates(["digest"]), "block-matches"))
            queries.destroy()
    kept = [c for c in docs.columns if c not in ("n_words", "matches")]
    whole = docs.select(F.struct(*kept).alias("document"), found, digest)
    last = F.col("found.matches")
    if stored_parts:
        earlier = reduce(DataFrame.unionAll, stored_parts).groupBy("digest").agg(F.flatten(F.collect_list("matches")).alias("earlier"))
        whole = whole.join(stored(earlier, "earlier-matches"), "digest", "left")
        last = F.concat(F.coalesce("earlier", F.array()), last)
    return whole.select("document.*", F.col("found.n_words").alias("n_words"), last.alias("matches"))


def covered_words(matches: str = "matches") -> Column:
    """Words of a document that lie in any match."""
    return F.expr(f"""
        aggregate(array_sort(transform({matches}, m -> struct(m.word AS first, m.word + m.words AS after))),
                  struct(0L AS total, 0 AS done),
                  (state, m) -> struct(state.total + greatest(0, m.after - greatest(m.first, state.done)) AS total, greatest(state.done, m.after) AS done),
                  state -> state.total)""")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns; those without text stay."""
    text = options.pop("text", "text")
    whole = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return find_matches(whole, benchmark, **options).where(F.size("matches") == 0).select("row.*")
