"""Near-duplicate groups by an exact n-gram Jaccard join with adaptive multi-match prefixes.

Shingles have one global order, rare ones first. A quarter of all shingles, chosen by hash, is
counted over the whole corpus; those that only one class of equal sets has lead the order. They
meet nothing, so a text of mostly its own words has no candidates, however many passages it
shares with others. Two sets that are similar enough share at least l of their first
n - ceil(t * n) + l shingles. Each document picks the l (and so the
length of its prefix) with the lowest estimated number of candidates: a longer prefix
costs rows, but then more shared shingles are needed before a pair is verified.

Texts with equal shingle sets are one class. Classes that share a prefix shingle are first
compared with one leader each; linked classes then count as connected, and only pairs of
classes that are still apart are looked at one by one. So a large group of near copies costs
about as many comparisons as it has members, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.bitmaps import bitmap, holds
from landfall.llm.columns import beside
from landfall.llm.components import components
from landfall.llm.storage import stored

COMMON = 200_000  # shingles whose frequency is sent to all tasks; it orders prefixes, no more
COUNTED = 2  # upper bits of a hash that must be zero for its shingle to be counted: a quarter of them
MATCHES = 4  # most shared shingles a document may ask for
PARITY = ["b0", "b1", "b2", "b3"]  # columns of a set's parity bits, 64 in each


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text and hash: (text number, hash).

    A text with fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    words = W.split(texts, lower=True)
    hashes, count = W.word_hashes(words), words.count
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    doc = np.repeat(np.arange(len(count)), n)
    start = words.doc_start[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    grams = W.stretch_hashes(hashes, start, start + np.minimum(size, count[doc]))
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(grams) != 0))[:len(doc)]
    return doc[new], grams[new]


def set_keys(doc: np.ndarray, grams: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes and 64-bit keys that equal sets share."""
    bounds = np.searchsorted(doc, np.arange(n_docs + 1))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(W.mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return np.diff(bounds), W.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def parities(doc: np.ndarray, grams: np.ndarray, n_docs: int) -> list[np.ndarray]:
    """256 bits of each set: whether an odd number of its shingles fall on that bit.

    Two sets differ in at least as many shingles as they differ in bits.
    """
    bit = np.uint64(1) << (grams >> np.uint64(8) & np.uint64(63))
    column = grams >> np.uint64(14) & np.uint64(3)
    held, start = np.unique(doc, return_index=True)
    out = []
    for c in range(len(PARITY)):
        bits = np.zeros(n_docs, dtype=np.uint64)
        if len(doc):
            bits[held] = np.bitwise_xor.reduceat(np.where(column == c, bit, np.uint64(0)), start)
        out.append(bits.view(np.int64))
    return out


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """Which sets are the first of their key: copies within a batch need one prefix between them."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _counted(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - COUNTED) == 0


def _repeated(docs: DataFrame, size: int) -> DataFrame:
    """Shingles that sets of several keys hold, with how often they were met: (t, n).

    These are all such shingles among the counted ones, and others that some batch holds three times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, 0):
                doc, grams = shingle_sets(piece.column(0), size)
                keys = set_keys(doc, grams, piece.num_rows)[1]
                single = _first_of_each(keys)[doc]
                doc, grams = doc[single], grams[single]
                _, which, n = np.unique(grams, return_inverse=True, return_counts=True)
                mine = _counted(grams) | (n[which] > 2)
                yield pa.RecordBatch.from_arrays([pa.array(grams[mine].view(np.int64)), pa.array(keys[doc[mine]])], ["t", "k"])

    met = docs.select("text").mapInArrow(run, "t long, k long").groupBy("t").agg(
        F.min("k").alias("low"), F.max("k").alias("high"), F.count("*").alias("n"))
    return stored(met.filter("low != high").select("t", "n"), "repeated-shingles")


def _order(repeated: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all tasks order shingles by: a bitmap of the repeated ones, and the most frequent with their counts."""
    rows = repeated.orderBy(F.desc("n"), "t").limit(COMMON).toPandas()
    t, n = rows["t"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(t)
    return bitmap(repeated, "t"), t[order], n[order]


def _frequencies(grams: np.ndarray, repeated: np.ndarray, often: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for counted shingles of one class only, 1 for those not counted, else about how often they occur."""
    again = holds(repeated, grams)
    found = np.where(_counted(grams), 2 * again, 1 + again)
    if len(often):
        at = np.minimum(np.searchsorted(often, grams), len(often) - 1)
        found = np.where(often[at] == grams, counts[at], found)
    return found


def _prefixes(doc: np.ndarray, grams: np.ndarray, sizes: np.ndarray, found: np.ndarray, percent: int):
    """Each set's prefix: (rows of ``grams`` in order, prefix lengths, matches asked for)."""
    order = np.lexsort((grams, found, doc))
    start = np.cumsum(sizes) - sizes
    cost = np.append(0, np.cumsum(found[order]))
    least = sizes - -(-percent * sizes // 100)
    options = np.stack([(cost[start + np.minimum(least + m, sizes)] - cost[start]) / m + (1e18 * (least + m > sizes) if m > 1 else 0)
                        for m in range(1, MATCHES + 1)])
    matches = options.argmin(axis=0) + 1
    return order, np.minimum(least + matches, sizes), matches


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id and text; returns one row per input row: doc_id, version (the text's hash),
    n_shingles and component_id, the smallest doc_id reachable by links. A text without
    words, or null, has no shingles, links with nothing and is its own component. Rows with null
    ids take part; a group of such rows only has a null component. Repeated rows are copies.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_order(_repeated(docs, size)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, 1):
                doc, grams = shingle_sets(piece.column(1), size)
                sizes, keys = set_keys(doc, grams, piece.num_rows)
                found = _frequencies(grams, *shared.value)
                order, ends, matches = _prefixes(doc, grams, sizes, found, percent)
                # The shingles of one class only come first and are left out; their number is kept.
                alone = np.minimum(np.bincount(doc[found == 0], minlength=piece.num_rows), ends)
                length = np.where(_first_of_each(keys), ends - alone, 0)
                start = np.cumsum(sizes) - sizes + alone
                rows = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
                bounds = np.append(0, np.cumsum(length)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).cast(pa.int64()), piece.column(2), pa.array(sizes), pa.array(keys), pa.array(matches.astype(np.int32)),
                    pa.array(alone.astype(np.int32)), *map(pa.array, parities(doc, grams, piece.num_rows)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(grams[order[rows]].view(np.int64)))],
                    ["doc_id", "version", "n", "k", "m", "alone", *PARITY, "prefix"])

    table = stored(docs.select("doc_id", "text", F.hash("text").alias("version")).mapInArrow(
        sets, "doc_id long, version int, n long, k long, m int, alone int, b0 long, b1 long, b2 long, b3 long, prefix array<long>"), "shingle-prefixes")
    # Most prefix shingles occur in one class only and are left out before rows are exchanged.
    again = table.select(F.explode("prefix").alias("t")).groupBy("t").agg(F.count("*").alias("n")).filter("n > 1")
    known = spark.sparkContext.broadcast(bitmap(again, "t"))

    def meeting_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            t = b.column(4).flatten().to_numpy()
            p = b.column(4).value_lengths().to_numpy()
            row = np.repeat(np.arange(b.num_rows), p)
            i = np.arange(len(t)) - np.repeat(np.cumsum(p) - p - b.column(3).to_numpy(), p)
            keep = holds(known.value, t)
            row = row[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(t[keep]), *(b.column(c).take(pa.array(row)) for c in range(3)), pa.array(p[row].astype(np.int32)),
                 pa.array(i[keep].astype(np.int32))], ["t", "k", "n", "m", "p", "i"])

    tokens = stored(table.filter(F.size("prefix") > 0).select("k", "n", "m", "alone", "prefix").mapInArrow(
        meeting_rows, "t long, k long, n long, m int, p int, i int").dropDuplicates(["t", "k"]), "meeting-prefixes")
    # A shingle's leader is the class that has it earliest: one with few rare shingles of its own, such as
    # the original of many edited copies.
    leaders = stored(tokens.groupBy("t").agg(F.min(F.struct("i", "k")).alias("x"), F.min("k").alias("low"), F.max("k").alias("high"))
                     .filter("low != high").select("t", F.col("x.k").alias("leader")), "shared-shingles")
    tokens = tokens.join(leaders, "t")

    # First every class against the leader with which it shares most. Similar sets of one size share at
    # least t / (1 + t) of their prefixes; half of that is asked for, as some shingles have other leaders.
    led = tokens.filter("k != leader").groupBy("k", "leader", "p").agg(F.count("*").alias("c")).filter(
        F.col("c") * 2 * (100 + percent) >= F.col("p") * percent)
    stars = led.groupBy("k").agg(F.max(F.struct("c", "leader")).alias("x")).select(F.col("k").alias("a"), F.col("x.leader").alias("b"))
    links = verified(docs, stars, size, percent)
    joined = components(links)

    # Then all pairs that are still apart: at least one of the two is not with the shingle's leader.
    named = joined.select(F.col("node").alias("k"), "component")
    leads = joined.select(F.col("node").alias("leader"), F.col("component").alias("lead"))
    bits = table.filter(F.size("prefix") > 0).select("k", *PARITY).dropDuplicates(["k"])
    apart = stored(tokens.join(named, "k", "left").join(leads, "leader", "left").join(bits, "k").select(
        "t", "k", "n", "m", "p", "i", *PARITY, F.coalesce("component", "k").alias("g"), F.coalesce("lead", "leader").alias("lead")), "placed-prefixes")
    x, y = apart.filter("g != lead").alias("x"), apart.alias("y")
    need = F.ceil(F.lit(percent) * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent))
    # The first m shared shingles of similar sets leave enough shingles behind them in both.
    asked = F.least("x.m", "y.m")
    early = F.least(F.col("x.n") - F.col("x.i"), F.col("y.n") - F.col("y.i")) > need - asked
    # Similar sets differ in few shingles, and so in no more parity bits.
    differ = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in PARITY), F.lit(0))
    near = differ <= F.col("x.n") + F.col("y.n") - 2 * need
    pairs = x.join(y, (F.col("x.t") == F.col("y.t")) & (F.col("x.g") != F.col("y.g")) & early & near
                   & ((F.col("y.g") == F.col("y.lead")) | (F.col("x.k") < F.col("y.k")))
                   & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
    close = (pairs.select(F.least("x.k", "y.k").alias("a"), F.greatest("x.k", "y.k").alias("b"), asked.alias("asked"))
             .groupBy("a", "b", "asked").agg(F.count("*").alias("c")).filter("c >= asked").select("a", "b"))
    more = verified(docs, stored(close, "open-pairs"), size, percent)
    final = components(links.unionByName(more))

    named = table.select("doc_id", "version", "n", "k").join(final.withColumnRenamed("node", "k"), "k", "left").withColumn(
        "g", F.coalesce("component", "k"))
    smallest = stored(named.filter("n > 0").groupBy("g").agg(F.min("doc_id").alias("low")), "component-names")
    return named.join(smallest, "g", "left").select(
        "doc_id", "version", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("low")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of smallest id.

    Documents without words are no duplicates of each other and stay. Rows equal in id and
    text count as one; rows without id stay unless their group has an id.
    """
    return beside(docs, ("doc_id", "text"), lambda own: _one_of_each(own, size, percent))


def _one_of_each(docs: DataFrame, size: int, percent: int) -> DataFrame:
    groups = similar_groups(docs, size, percent)
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")
    alone = F.when((F.col("n_shingles") == 0) | F.col("component_id").isNull(), F.struct("doc_id", "version"))
    kept = groups.groupBy("component_id", alone.alias("alone")).agg(F.min(own).alias("x")).select(
        F.col("x.doc_id").alias("_id"), F.col("x.version").alias("_version")).distinct()
    return (docs.withColumn("_text_hash", F.hash("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_version")), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))


def _packed(grams: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: enough to tell the shingles of two texts apart."""
    return (grams >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    five = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(-1, 5)
    return np.pad(five, ((0, 0), (0, 3))).view("<u8").ravel()


def verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough, by their full shingle sets."""
    spark = docs.sparkSession
    pairs = stored(pairs, "pairs")
    wanted = spark.sparkContext.broadcast(bitmap(pairs.select("a").union(pairs.select("b")), "a"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, 0):
                doc, grams = shingle_sets(piece.column(0), size)
                sizes, keys = set_keys(doc, grams, piece.num_rows)
                first = np.unique(keys, return_index=True)[1]
                chosen = first[holds(wanted.value, keys[first]) & (sizes[first] > 0)]
                start = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[chosen]), pa.array([_packed(grams[start[i]:start[i] + sizes[i]]) for i in chosen], pa.binary())], ["k", "s"])

    found = docs.select("text").mapInArrow(sets, "k long, s binary").dropDuplicates(["k"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for left, right in zip(b.column(2), b.column(3)):
                left, right = _unpacked(left), _unpacked(right)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(found.select(F.col("k").alias("a"), F.col("s").alias("left")), "a")
                  .join(found.select(F.col("k").alias("b"), F.col("s").alias("right")), "b")
                  .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "similar-pairs")
