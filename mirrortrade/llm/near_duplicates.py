"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Its sketch keeps, for each bucket
of hashed shingles, the leading zeros and a few following bits of the smallest
hash: one byte for each of ``REGISTERS`` buckets.  Documents that agree in a
band of registers are candidates.  A similarity estimated from the registers,
corrected for chance agreement, sorts most false ones out, and the full shingle
sets confirm the rest.

Groups of copies stay cheap.  Equal sets are one class from the start.  In each
band group every class is first compared with one central class only.  What these links
leave apart is joined by rare shingles: two sets above the threshold must share
one of their rarest ones, and sets that are mostly unique have none to share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.components import connected_components, stored
from mirrortrade.llm.words import SPACED, Words, mix, slices

#: Registers of a sketch, and how many make a band.  Sets with similarity 0.8 share no band once in 200,000 pairs.
REGISTERS = 240
BAND = 6
#: Standard errors by which an estimate may miss the threshold before a pair is dropped.
SLACK = 5.0

_PROBES = 16
_ROWS = 512  # documents hashed together, so that 55 bits of a shingle's hash fit beside the document's number


@dataclass(frozen=True)
class Shingling:
    """Sets of ``words`` consecutive words; similar from ``percent`` of the union on."""

    words: int = 5
    percent: int = 80


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, in order of document and hash, and their documents.

    A text with fewer words than a shingle is one shingle of all its words.
    """
    hashes, at = words.runs(length)
    owners = [np.searchsorted(words.first, at, side="right") - 1]
    found = [hashes]
    for n in range(1, length):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            value = np.full(len(short), n, dtype=np.uint64)
            for k in range(n):
                value = mix(value + words.hashes[words.first[short] + k])
            found.append(value)
            owners.append(short)
    packed = np.concatenate(owners).astype(np.uint64) << np.uint64(55) | np.concatenate(found) >> np.uint64(9)
    packed.sort()
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    return packed & np.uint64((1 << 55) - 1), (packed >> np.uint64(55)).astype(np.int64)


def sketches(shingles: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """One byte per register: four bits for leading zeros, four for the bits after the first one."""
    value = mix(shingles)
    least = np.full(documents * REGISTERS, 1 << 32, dtype=np.uint64)
    np.minimum.at(least, owner * REGISTERS + ((value >> np.uint64(32)) % np.uint64(REGISTERS)).astype(np.int64), value & np.uint64(0xFFFFFFFF))
    bits = (least.astype(np.float64) + 1).view(np.uint64)
    zeros = np.clip(1054 - (bits >> np.uint64(52)).astype(np.int64), 0, 15)
    registers = (zeros << 4 | (bits >> np.uint64(48) & np.uint64(15)).astype(np.int64)).astype(np.uint8).reshape(documents, REGISTERS)
    full = (least < 1 << 32).reshape(documents, REGISTERS)
    # An empty bucket takes over a full one, found by the same probes in every document.
    original, place = full.copy(), np.arange(REGISTERS, dtype=np.uint64)
    for probe in range(1, _PROBES + 1):
        other = (mix(place * np.uint64(_PROBES + 1) + np.uint64(probe)) % np.uint64(REGISTERS)).astype(np.int64)
        row, column = np.nonzero(~full & original[:, other])
        registers[row, column] = registers[row, other[column]]
        full[row, column] = True
    last = np.where(np.concatenate([full, full], axis=1), np.arange(2 * REGISTERS), -1)
    source = np.maximum.accumulate(last, axis=1)[:, REGISTERS:] % REGISTERS
    return np.where(full.any(axis=1)[:, None], np.take_along_axis(registers, source, axis=1), 0).astype(np.uint8)


def sketch_documents(docs: DataFrame, shingling: Shingling, key: str, text: str) -> DataFrame:
    """(``id``, ``n``, ``digest``, ``registers``): set size, a digest of the whole set, and the sketch."""

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, registers = [], [], []
        for words in slices(texts, SPACED, lower=True, most_rows=_ROWS):
            shingles, owner = _shingles(words, shingling.words)
            sums = np.zeros((len(words), 2), dtype=np.uint64)
            present, first = np.unique(owner, return_index=True)
            if len(present):
                sums[present, 0] = np.add.reduceat(mix(shingles), first)
                sums[present, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0xABCDEF)), first)
            sizes.append(np.bincount(owner, minlength=len(words)))
            digests += [row.tobytes() for row in sums]
            registers += [row.tobytes() for row in sketches(shingles, owner, len(words))]
        n = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())], names=["n", "digest", "registers"])

    found = F.arrow_udf(sketch, "n long, digest binary, registers binary")(F.col(text))
    return docs.select(F.col(key).alias("id"), found.alias("s")).select("id", "s.n", "s.digest", "s.registers")


def chance_agreement(n: np.ndarray) -> np.ndarray:
    """Probability that registers of two unrelated sets of ``n`` shingles agree."""
    zeros, bits = np.divmod(np.arange(256), 16)
    low = np.where(zeros < 15, (1 + bits / 16) * 2.0 ** -(zeros + 1), bits / 16 * 2.0**-15)
    high = low + np.where(zeros < 15, 2.0 ** -(zeros + 5), 2.0**-19)
    load = np.maximum(np.asarray(n, dtype=float)[:, None] / REGISTERS, 1.0)
    return ((np.exp(-load * low) - np.exp(-load * high)) ** 2).sum(axis=1)


def _plausible(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose corrected estimate does not rule it out."""

    def likely(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), REGISTERS) for x in (a, b))
        sizes = np.minimum(n_a.to_numpy(), n_b.to_numpy())
        chance, wanted = chance_agreement(sizes), percent / 100
        estimate = ((left == right).mean(axis=1) - chance) / (1 - chance)
        # A sketch of a small set repeats its few shingles, so it says as much as these.
        error = np.sqrt(wanted * (1 - wanted) / np.minimum(REGISTERS, np.maximum(sizes, 1)) * 2)
        return pa.array(estimate >= wanted - SLACK * error)

    one, two = (sketched.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab")
    sized = pairs.join(one, "a").join(two, "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    return sized.where(F.arrow_udf(likely, "boolean")("r_a", "r_b", "n_a", "n_b")).select("a", "b")


def _full_sets(docs: DataFrame, ids: DataFrame, shingling: Shingling, key: str, text: str) -> DataFrame:
    """(``id``, ``shingles``) of some documents: sorted 64-bit values, packed."""

    def pack(texts: pa.Array) -> pa.Array:
        out = []
        for words in slices(texts, SPACED, lower=True, most_rows=_ROWS):
            shingles, owner = _shingles(words, shingling.words)
            bounds = np.searchsorted(owner, np.arange(len(words) + 1))
            out += [shingles[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(words))]
        return pa.array(out, pa.binary())

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi").dropDuplicates(["id"])
    return chosen.select("id", F.arrow_udf(pack, "binary")("text").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold."""

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.concatenate([left, right])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            found.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(found, pa.bool_())

    one, two = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    return pairs.join(two, "b").join(one, "a").where(F.arrow_udf(similar, "boolean")("s_a", "s_b")).select("a", "b")


def _rare_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share one of their rarest shingles.

    If two sets reach the threshold, each has at most (100 - percent) percent of
    its shingles outside the other, so among so many and one more of its rarest
    there is a common one.  What follows the rarest common one in either set
    must still suffice for the overlap that the threshold asks for, which leaves
    few pairs that are not similar.  A row is strong if what follows would suffice
    for a partner of its own size.  Of two similar sets the smaller one's row is
    strong, so weak rows never meet each other: pages of one template that are
    just not alike enough cost nothing, however many there are.
    """
    unpack = F.arrow_udf(lambda packed: pa.array([np.frombuffer(x.as_buffer(), np.int64) for x in packed], pa.list_(pa.int64())), "array<long>")
    rows = sets.join(members, "id").select("id", "component", F.explode(unpack("shingles")).alias("shingle"))
    # A shingle that only one component has cannot link two.
    counts = rows.groupBy("shingle").agg(F.count("*").alias("copies"), F.min("component").alias("low"), F.max("component").alias("high"))
    order = F.array_sort(F.collect_list(F.struct("copies", "shingle", "shared")))
    ranked = rows.join(counts, "shingle").withColumn("shared", F.col("low") < F.col("high")).groupBy("id", "component").agg(order.alias("all"))
    rare = ranked.select("id", "component", F.size("all").alias("n"), F.posexplode(F.expr(f"slice(all, 1, size(all) - int(ceil(size(all) * {percent} / 100.0)) + 1)")).alias("place", "r"))
    rare = rare.where("r.shared").select("id", "component", "n", (F.col("n") - F.col("place")).alias("left"), "r.shingle")
    rare = rare.withColumn("strong", F.expr(f"{100 + percent} * left >= {2 * percent} * n"))
    one, two = (rare.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "left", "strong")]) for x in "ab")
    return (
        one.where("strong_a").join(two, "shingle")
        .where(f"component_a <> component_b AND (component_a < component_b OR NOT strong_b) AND {100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, shingling: Shingling = Shingling(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` percent
    of their union.  ``component_id`` is the smallest key that links lead to,
    the document itself included; that document is the one kept.  Texts that
    are NULL or without words have no shingles and are linked with nothing.
    A-Z count as a-z.  Rows that repeat a key with the same text are treated alike.
    """
    percent = shingling.percent
    found = stored(sketch_documents(docs, shingling, key, text), "sketches")
    classes = stored(found.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("id"), F.min_by("registers", "id").alias("registers")), "classes")
    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * BAND + 1, F.lit(BAND)))))
    banded = classes.select("id", bands.alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(groups, "band").select("band", "id", "size"), "band-members")
    # The class that meets most others is nearest to the text that the copies come from.
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    centres = members.join(met, "id").groupBy("band").agg(F.max(F.struct("met", "id")).id.alias("centre"))

    stars = members.join(centres, "band").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    stars = stored(_plausible(stars, classes, percent), "pairs")
    ids = members.select("id").distinct()
    sets = stored(_full_sets(docs.select(key, text), ids, shingling, key, text), "shingle-sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    parts = connected_components(links)

    placed = members.select("band", "id").join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    apart = stored(placed.join(mixed, "band", "left_semi").select("id", "component").distinct(), "apart")
    rest = _confirmed(_plausible(_rare_pairs(apart, sets, percent), classes, percent), sets, percent)
    # Between components one link is as good as many.
    of = lambda x: apart.select(F.col("id").alias(x), F.col("component").alias(f"component_{x}"))
    joints = rest.join(of("a"), "a").join(of("b"), "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct()
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(joints))

    linked = classes.select("digest", "n", "id").join(parts.withColumnRenamed("node", "id"), "id", "left")
    linked = linked.select("digest", "n", F.coalesce("component", "id").alias("component_id"))
    return found.join(linked, ["digest", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("component_id") == F.col(key))


def deduplicate(docs: DataFrame, shingling: Shingling = Shingling(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Rows that repeat both key and text are kept once.  Rows without a key are
    not known to be copies of others and stay.
    """
    named = near_duplicates(docs, shingling, key, text).groupBy(key).agg(F.max("kept").alias("kept"))
    return docs.join(named.where("NOT kept").select(key), key, "left_anti").dropDuplicates([key, text]).select(*docs.columns)
