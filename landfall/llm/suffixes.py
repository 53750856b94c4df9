"""Removing byte strings that occurred earlier in the corpus, found by sorting suffixes.

Suffixes with a common prefix of ``size`` bytes stand side by side in a suffix array. To sort
them on many machines, those that can match have to meet in one task:

1. Every window of ``size`` bytes names one 32-byte string in it, its anchor: the one of smallest
   hash. Equal windows name equal anchors. A fixed-size bitmap of anchors that occur twice leaves
   out nearly all windows without an equal.
2. Neighbouring windows with the same anchor form a stretch. Stretches are exchanged by anchor,
   and equal ones are kept as one string with many places. Where an anchor has different
   stretches, their text travels with them.
3. Each task sorts the suffixes of its stretches by the difference-cover method: it sorts the triples
   at two thirds of all places, recurses on their names until they are unique, and merges the
   remaining suffixes in. Neighbours that agree in ``size`` bytes are copies.
4. Of an anchor with more stretches than a task sorts at once, only one window of each kind is left
   after each sort. These are exchanged once more, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.bitmaps import bitmap, holds
from landfall.llm.storage import stored

ANCHOR = 32
BYTES_AT_ONCE = 1 << 19
REMEMBERED = 1 << 19
SORTED_AT_ONCE = 1 << 19  # below 2**21, so that three names fit into one 64-bit key
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = np.uint64((1 << 21) - 1)  # room for every place in a part
NO_ID = -(1 << 63)  # a null id comes before all others
STRETCHES = "a long, doc long, version int, at long, length int, t binary"
FOUND = "doc long, version int, at long, length int, w long, v long"


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Places of all suffixes of ``s`` (integers from 1 up to its length or 256) in sorted order."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), dtype=np.int64)
    top = int(s.max()) + 1
    s = np.append(s, [0, 0, 0]).astype(np.int64)
    # The place after the end ends the first half, where it would otherwise run into the second.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, name = np.unique((s[sample] * top + s[sample + 1]) * top + s[sample + 2], return_inverse=True)
    if len(names) < len(sample):
        order = suffix_array(name + 1)
        name[order] = np.arange(len(sample))
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample] = name + 1
    ranked = np.empty(len(sample), dtype=np.int64)
    ranked[name] = sample
    ranked = ranked[ranked < n]

    # A remaining suffix is one symbol before a sampled one, which also orders it among the others.
    most = len(sample) + 2
    one = lambda i: s[i] * most + rank[i + 1]
    two = lambda i: (s[i] * top + s[i + 1]) * most + rank[i + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one(rest), kind="stable")]
    second = two(rest)
    before = np.searchsorted(one(ranked[ranked % 3 == 1]), one(rest)) + np.searchsorted(two(ranked[ranked % 3 == 2]), second)
    merged = np.full(n, -1, dtype=np.int64)
    merged[np.arange(len(rest)) + before] = rest
    merged[merged < 0] = ranked
    return merged


def _agree(data: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` bytes from each ``left`` equal those from ``right``."""
    eight = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    equal = np.arange(len(left))
    for at in [*range(0, size - 7, 8), size - 8]:
        equal = equal[eight[left[equal] + at] == eight[right[equal] + at]]
    out = np.zeros(len(left), dtype=bool)
    out[equal] = True
    return out


def _later(kind: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stand later than another row of their kind, and one earliest row of each kind."""
    order = np.lexsort((at, doc, kind))
    new = np.append(True, np.diff(kind[order]) != 0)[:len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    late = np.zeros(len(order), dtype=bool)
    late[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    return late, order[new]


@dataclass
class Part:
    """Bytes of a few texts, or of a part of one, with all stretches of windows in them.

    Parts overlap by less than a window, so that every window lies whole in one of them, however long a text is.
    """

    data: np.ndarray
    low: int  # where the part begins in the batch
    start: np.ndarray  # first window of each stretch
    length: np.ndarray  # windows of each stretch
    anchor: np.ndarray
    text: np.ndarray  # hash of each stretch's bytes


def _parts(texts: pa.Array, size: int) -> Iterator[Part]:
    data, offsets = W.buffers(texts)
    for low in range(0, len(data), BYTES_AT_ONCE):
        part = data[low:low + BYTES_AT_ONCE + size - 1]
        windows = min(BYTES_AT_ONCE, len(part))
        valid = np.ones(windows, dtype=bool)
        # A window must not reach beyond the end of its text.
        for end in (offsets[np.searchsorted(offsets, low, side="right"):] - low).tolist():
            valid[max(0, end - size + 1):max(0, end)] = False
            if end >= windows + size:
                break
        yield _stretched(part, low, valid[:max(0, len(part) - size + 1)], size)


def _stretched(data: np.ndarray, low: int, valid: np.ndarray, size: int) -> Part:
    if not valid.any():
        none = np.empty(0, dtype=np.int64)
        return Part(data, low, none, none, none.view(np.uint64), none)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * W.powers(BASE, len(data)), out=sums[1:])
    back = W.powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    grams = sums[ANCHOR:] - sums[:-ANCHOR]
    grams *= back[:len(grams)]
    grams = W.mix(grams)
    # The hash's upper bits come first, then the place: the least of a window is its leftmost smallest hash.
    lowest = grams & ~PLACE
    lowest |= np.arange(len(grams), dtype=np.uint64)
    span, reach = size - ANCHOR + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:len(valid)], lowest[span - reach:span - reach + len(valid)])
    begins = np.append(0, np.flatnonzero((lowest[1:] != lowest[:-1]) | (valid[1:] != valid[:-1])) + 1)
    length = np.diff(np.append(begins, len(valid)))
    start, length = begins[valid[begins]], length[valid[begins]]
    text = W.mix((sums[start + length + size - 1] - sums[start]) * back[start] + length.astype(np.uint64))
    return Part(data, low, start, length, grams[(lowest[start] & PLACE).view(np.int64)], text.view(np.int64))


def _picked(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The strings ``data[start:start + length]``."""
    ends = np.cumsum(length)
    where = np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[where])])


def earlier_copies(docs: DataFrame, size: int) -> DataFrame:
    """Runs of windows that also start earlier: doc, version (of its text), at (first byte), length (windows)."""
    spark = docs.sparkSession

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in _parts(b.column(0), size):
                order = np.lexsort((part.text, part.anchor))
                anchor, same = part.anchor[order], part.text[order]
                first = np.flatnonzero(np.append(True, np.diff(anchor) != 0)[:len(anchor)])
                last = np.append(first[1:], len(anchor)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[first].view(np.int64)), pa.array(last - first + 1), pa.array(same[first]), pa.array(same[last])], ["a", "n", "low", "high"])

    counted = docs.select("text").mapInArrow(anchor_rows, "a long, n long, low long, high long").groupBy("a").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    again = stored(counted.filter("n > 1").select("a", (F.col("low") != F.col("high")).alias("differs")), "repeated-anchors")
    shared = spark.sparkContext.broadcast((bitmap(again, "a"), bitmap(again.filter("differs"), "a")))

    def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differing = shared.value
        # Stretches that this task has sent, by hash: a later copy of one travels without its text.
        sent = np.full((3, REMEMBERED), NO_ID)
        for b in batches:
            doc_of, version_of = b.column(0).to_numpy(), b.column(2).to_numpy()
            offsets = W.buffers(b.column(1))[1]
            for part in _parts(b.column(1), size):
                kept = holds(repeated, part.anchor)
                start, length, anchor, same = part.start[kept], part.length[kept], part.anchor[kept].view(np.int64), part.text[kept]
                row = np.searchsorted(offsets, start + part.low, side="right") - 1
                doc, at = doc_of[row], start + part.low - offsets[row]
                late, first = _later(same, doc, at)
                slot = same[first] & (REMEMBERED - 1)
                h, d, a = sent[:, slot]
                late[first] = (h == same[first]) & ((d < doc[first]) | (d == doc[first]) & (a < at[first]))
                new = ~late[first]
                first = first[new]
                sent[:, slot[new]] = same[first], doc[first], at[first]
                late = np.flatnonzero(late)
                rows = np.concatenate([first, late])
                # An anchor whose stretches are all equal needs no text to tell them apart.
                needed = np.where(holds(differing, anchor[first].view(np.uint64)), length[first] + size - 1, 0)
                text = pa.concat_arrays([_picked(part.data, start[first], needed), pa.nulls(len(late), pa.binary())])
                spread = np.append(anchor[first], W.mix(at[late].astype(np.uint64)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spread), pa.array(doc[rows]), pa.array(version_of[row[rows]]), pa.array(at[rows]),
                     pa.array(length[rows].astype(np.int32)), text], ["a", "doc", "version", "at", "length", "t"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, text and place."""
        held, split = [], None

        def settle(table: pa.Table, more: bool) -> Iterator[pa.RecordBatch]:
            nonlocal split
            anchor, length = table.column("a").to_numpy(), table.column("length").to_numpy()
            doc, at = table.column("doc").to_numpy(), table.column("at").to_numpy()
            text = table.column("t").combine_chunks()
            if isinstance(text, pa.ChunkedArray):
                text = text.chunk(0)
            split_now = anchor == split if split is not None else np.zeros(len(anchor), dtype=bool)
            if more:
                split = anchor[-1]
                split_now |= anchor == split
            elif split is not None and anchor[-1] != split:
                split = None
            equal = pc.fill_null(pc.equal(text[1:], text[:-1]), False).to_numpy(zero_copy_only=False) & (np.diff(anchor) == 0)
            kind = np.cumsum(np.append(True, ~equal))
            late, first = _later(kind, doc, at)
            travelled = text.is_null().to_numpy(zero_copy_only=False)
            late |= travelled
            yield _found(table, np.flatnonzero(late), at[late], length[late])
            # Only an anchor with different texts can hold more copies.
            first = np.sort(first[~travelled[first]])
            meets = np.append(np.diff(anchor[first]) == 0, False)
            first = first[meets | np.append(False, meets[:-1]) | split_now[first]]
            texts = text.take(pa.array(first))
            bare = pc.equal(texts, b"").to_numpy(zero_copy_only=False)
            if bare.any():
                whole = first[bare]
                yield _found(table, whole, at[whole], length[whole], anchor[whole], np.zeros(len(whole), dtype=np.int64))
                first, texts = first[~bare], texts.filter(pa.array(~bare))
            if not len(first):
                return
            sizes = length[first].astype(np.int64) + size  # with a byte that parts the texts
            begin = np.cumsum(sizes) - sizes
            joined = np.frombuffer(b"\0".join(texts.to_pylist()) + bytes(9), dtype=np.uint8)
            symbols = joined[:sizes.sum()].astype(np.int64) + 2
            symbols[begin + sizes - 1] = 1
            owner = np.repeat(np.arange(len(first)), sizes)
            order = suffix_array(symbols)
            inside = order - begin[owner[order]]
            window = inside < length[first][owner[order]]
            order, inside = order[window], inside[window]
            of = first[owner[order]]
            new = ~_agree(joined, order[1:], order[:-1], size)
            kind = np.cumsum(np.append(True, new))
            place = at[of] + inside
            late, alone = _later(kind, doc[of], place)
            by_place = np.lexsort((place[late], of[late]))
            of_late, late_at = of[late][by_place], place[late][by_place]
            begins = np.flatnonzero(np.append(True, (np.diff(of_late) != 0) | (np.diff(late_at) != 1))[:len(of_late)])
            yield _found(table, of_late[begins], late_at[begins], np.diff(np.append(begins, len(of_late))))
            open_ = alone[split_now[of[alone]]]
            if len(open_):
                value = [np.random.default_rng(k).integers(1, 1 << 63, 256, dtype=np.uint64)[joined] for k in (5, 6)]
                w, v = (W.stretch_hashes(x, order[open_], order[open_] + size, k).view(np.int64) for k, x in enumerate(value))
                yield _found(table, of[open_], place[open_], np.ones(len(open_)), w, v)

        size_held = 0
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                piece = b.slice(at, 1000)
                if held and size_held >= SORTED_AT_ONCE // 2:
                    table = pa.Table.from_batches(held)
                    anchor = table.column("a").to_numpy()
                    last = int(np.searchsorted(anchor, anchor[-1]))
                    # Cut before the last anchor, or within it if it fills the table.
                    cut = last or len(anchor)
                    yield from settle(table.slice(0, cut), more=not last)
                    held = table.slice(cut).to_batches()
                    size_held = sum(x.nbytes for x in held)
                held.append(piece)
                size_held += piece.nbytes
        if held:
            yield from settle(pa.Table.from_batches(held), more=False)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text", F.hash("text").alias("version"))
    met = stored(texts.mapInArrow(stretch_rows, STRETCHES).repartition("a").sortWithinPartitions("a", "t", "doc", "at")
                 .mapInArrow(sort_suffixes, FOUND), "suffix-copies")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by window and place; the first of each window stays."""
        first = None
        for b in batches:
            if not b.num_rows:
                continue
            w, v, doc, at = (b.column(b.schema.get_field_index(c)).to_numpy() for c in ("w", "v", "doc", "at"))
            if first is not None:
                w, v, doc, at = (np.append(f, c) for f, c in zip(first, (w, v, doc, at)))
            kind = np.cumsum(np.append(True, (np.diff(w) != 0) | (np.diff(v) != 0)))
            late, alone = _later(kind, doc, at)
            last = alone[-1]
            first = w[last], v[last], doc[last], at[last]
            yield b.filter(pa.array(late[len(late) - b.num_rows:])).select(["doc", "version", "at", "length"])

    runs = "doc", "version", "at", "length"
    open_ = met.filter("w IS NOT NULL").repartition("w", "v").sortWithinPartitions("w", "v", "doc", "at")
    return met.filter("w IS NULL").select(*runs).unionByName(open_.mapInArrow(meet, "doc long, version int, at long, length int"))


def _found(table: pa.Table, row: np.ndarray, at: np.ndarray, length: np.ndarray, w=None, v=None) -> pa.RecordBatch:
    """Windows of some of the table's rows; ``w`` and ``v`` are hashes of those that are still open."""
    none = pa.nulls(len(row), pa.int64())
    ids = table.select(["doc", "version"]).take(pa.array(row)).combine_chunks()
    columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in ids.columns]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(at.astype(np.int64)), pa.array(length.astype(np.int32)), none if w is None else pa.array(w), none if v is None else pa.array(v)],
        ["doc", "version", "at", "length", "w", "v"])


def remove_copies(docs: DataFrame, size: int = 100) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with what is left of each text's UTF-8 bytes.

    A byte goes if it lies in a string of ``size`` bytes (40 or more) that also starts earlier: in a
    document of smaller doc_id, or before it in the same one. All strings are judged on the
    input and never cross documents. Adds kept (binary, as a cut may fall within a character), n_bytes,
    n_removed and spans, the removed stretches as (start, length) in bytes.

    A null text is empty, a null id comes before all others. Rows with the same id start at the same
    places, so they are no copies of each other there. Added columns replace input columns of the same names.
    """
    if size < ANCHOR + 8:
        raise ValueError(f"size must be {ANCHOR + 8} or more")
    docs = docs.drop("kept", "n_bytes", "n_removed", "spans")
    runs = (earlier_copies(docs.select("doc_id", "text"), size).groupBy("doc", "version")
            .agg(F.collect_list(F.struct("at", "length")).alias("_runs"))
            .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "_runs"))
    own = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == F.col("_doc")
    joined = docs.join(runs, own & (F.hash(docs["text"]) == F.col("_version")), "left").drop("_doc", "_version")
    text, names = joined.columns.index("text"), [*docs.columns, "kept", "n_bytes", "n_removed", "spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, text):
                data, offsets = W.buffers(piece.column(text))
                kept, removed, spans = [], [], []
                for i, runs in enumerate(piece.column(piece.num_columns - 1).to_pylist()):
                    own, gone, at, left = data[offsets[i]:offsets[i + 1]], [], 0, []
                    for r in sorted(runs or [], key=lambda r: r["at"]):
                        start, end = r["at"], r["at"] + r["length"] + size - 1
                        if gone and start <= gone[-1][1]:
                            gone[-1][1] = max(gone[-1][1], end)
                        else:
                            gone.append([start, end])
                    for start, end in gone:
                        left.append(own[at:start].tobytes())
                        at = end
                    kept.append(b"".join([*left, own[at:].tobytes()]))
                    removed.append(sum(e - s for s, e in gone))
                    spans.append([{"start": s, "length": e - s} for s, e in gone])
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:-1], pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))], names)

    schema = docs.withColumns({"kept": F.lit(b""), "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"),
                               "spans": F.lit(None).cast("array<struct<start:long, length:long>>")}).schema
    return joined.mapInArrow(cut, schema)
