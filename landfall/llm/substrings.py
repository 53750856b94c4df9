"""Removing word sequences that occur elsewhere, by parsing texts relative to the corpus.

Every document is factored against the whole corpus: a factor is a maximal stretch of words
each of which lies in a window of ``size`` words found at another place. The index of the
corpus is distributed by window hash, so no task needs a reference block's text:

1. Anchors. Every window names one of its 8-word sequences, the one of smallest hash.
   Equal windows name equal anchors, so a window whose anchor occurs once in the corpus is
   unique. A fixed-size bitmap of repeated anchors drops nearly all such windows. A
   crowded bitmap lets more windows through and changes no result.
2. Local factors. A task first parses its documents against the batch at hand. Windows met
   there twice are settled on the spot and sent on once, however many copies there are.
3. Windows from all batches meet by hash; those met twice are duplicates.
4. The windows found in a document are merged into factors. Each window, also one across the
   boundary of two factors, was looked up by itself, so boundaries hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.bitmaps import bitmap, holds

ANCHOR = 8
TEXT_AT_ONCE = 6 << 20
WINDOWS = "w long, v int, doc_id long, version int, at int, length int"


def anchors(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``ANCHOR``-word sequences, and the place of the smallest in each window."""
    grams = W.stretch_hashes(hashes, np.arange(max(0, len(hashes) - ANCHOR + 1)), np.arange(ANCHOR, len(hashes) + 1))
    span = size - ANCHOR + 1
    place = np.arange(len(grams))
    # Sliding minimum by doubling: the best of 1, 2, 4, ... neighbours, then two overlapping runs.
    reach = 1
    while 2 * reach <= span:
        place = _smaller(grams, place[:len(place) - reach], place[reach:])
        reach *= 2
    return grams, _smaller(grams, place[at], place[at + span - reach])


def _smaller(grams: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(grams[right] < grams[left], right, left)


def _windows(texts: pa.Array, size: int) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, word hashes, document of each word, and the first word of each whole window."""
    words = W.split(texts)
    doc = np.repeat(np.arange(len(words.count)), words.count)
    at = np.arange(max(0, len(doc) - size + 1))
    return words, W.word_hashes(words), doc, at[doc[at] == doc[at + size - 1]] if len(at) else at


def _runs(at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First windows and lengths of runs of neighbouring windows in one document."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(doc[at]) != 0)
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at)))


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Runs of repeated windows: doc_id, version (of its text), at (first word), length (windows)."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, 0, TEXT_AT_ONCE):
                _, hashes, _, at = _windows(piece.column(0), size)
                if len(at):
                    grams, place = anchors(hashes, at, size)
                    found, n = np.unique(grams[np.unique(place)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(n, 2))], ["a", "n"])

    again = docs.select("text").mapInArrow(anchor_rows, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).filter("n > 1")
    shared = spark.sparkContext.broadcast(bitmap(again, "a"))

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for b in batches:
            for piece in W.slices(b, 1, TEXT_AT_ONCE):
                words, hashes, doc, at = _windows(piece.column(1), size)
                if not len(at):
                    continue
                grams, place = anchors(hashes, at, size)
                at = at[holds(bits, grams[place])]
                w = W.stretch_hashes(hashes, at, at + size).view(np.int64)
                v = W.stretch_hashes(hashes, at, at + size, 1).view(np.int64).astype(np.int32)
                order = np.lexsort((v, w))
                same = (np.diff(w[order]) == 0) & (np.diff(v[order]) == 0)
                first = np.append(True, ~same)[:len(order)]
                settled = np.zeros(len(order), dtype=bool)
                settled[order[1:][same]] = True
                settled[order[:-1][same]] = True
                send = np.sort(order[first])
                run, length = _runs(at[settled], doc)
                # Settled runs (length > 0) travel beside the windows that others must still see.
                where = np.concatenate([at[send], run])
                place_in_doc = where - words.doc_start[doc[where]]
                spread = W.mix(where.astype(np.uint64)).view(np.int64)[len(send):]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([w[send], spread])), pa.array(np.concatenate([v[send], np.zeros(len(run), dtype=np.int32)])),
                    piece.column(0).cast(pa.int64()).take(pa.array(doc[where])), piece.column(2).take(pa.array(doc[where])),
                    pa.array(place_in_doc.astype(np.int32)),
                    pa.array(np.concatenate([-settled[send].astype(np.int32), length.astype(np.int32)]))],
                    ["w", "v", "doc_id", "version", "at", "length"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by window: one that equals a neighbour is repeated."""
        held, done = None, False
        for b in batches:
            if not b.num_rows:
                continue
            table = pa.Table.from_batches([b] if held is None else [held, b])
            w, v, length = (table.column(i).to_numpy() for i in (0, 1, 5))
            same = (w[1:] == w[:-1]) & (v[1:] == v[:-1]) & (length[1:] <= 0) & (length[:-1] <= 0)
            found = np.append(same, False) | np.append(False, same)
            out = found & (length == 0) | (length > 0)
            if held is not None and done:
                out[0] = False
            chosen = table.filter(pa.array(out)).select(["doc_id", "version", "at", "length"])
            lengths = np.maximum(chosen.column(3).to_numpy(), 1)
            yield from chosen.set_column(3, "length", pa.array(lengths, pa.int32())).to_batches()
            # The last row may still meet its equal in the next batch.
            held, done = table.slice(table.num_rows - 1).combine_chunks().to_batches()[0], bool(out[-1])

    return (texts.select("doc_id", "text", "version").mapInArrow(window_rows, WINDOWS)
            .repartition("w").sortWithinPartitions("w", "v")
            .mapInArrow(meet, "doc_id long, version int, at int, length int"))


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without words that repeat elsewhere.

    A word goes if it lies in a window of ``size`` words that also starts at another place,
    in another document or the same one; all windows are judged on the input. The white
    space after a removed word goes with it; all else stays as it was. Adds n_words,
    n_removed and factors, the removed stretches as (start, length) in words.

    A null text stays null and counts no words; texts shorter than ``size`` words are never
    changed. Repeated rows are copies of each other and lose their windows. Added columns replace
    input columns of the same names.
    """
    docs = docs.drop("n_words", "n_removed", "factors")
    runs = (repeated_windows(docs, size).groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("at", "length")).alias("factors"))
            .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "factors"))
    joined = docs.join(runs, docs["doc_id"].eqNullSafe(F.col("_doc")) & F.hash(docs["text"]).eqNullSafe(F.col("_version")), "left").drop("_doc", "_version")
    text, last = joined.columns.index("text"), len(joined.columns) - 1
    names = [*docs.columns, "n_words", "n_removed", "factors"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, text, TEXT_AT_ONCE):
                words = W.split(piece.column(text))
                _, offsets = W.buffers(piece.column(text))
                runs = piece.column(last)
                doc = np.repeat(np.arange(piece.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                flat = runs.flatten()
                first = words.doc_start[doc] + flat.field("at").to_numpy(zero_copy_only=False)
                edge = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + flat.field("length").to_numpy(zero_copy_only=False) + size - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_removed = np.diff(np.append(0, np.cumsum(gone))[words.doc_start])
                texts = piece.column(text).to_pylist()
                factors: list[list[dict]] = [[] for _ in texts]
                for i in np.flatnonzero(n_removed):
                    low, high = words.doc_start[i], words.doc_start[i + 1]
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], gone[low:high], [0]]))).reshape(-1, 2)
                    raw, at, kept = words.data, offsets[i], []
                    for start, stop in turns:
                        kept.append(raw[at:words.start[low + start]].tobytes())
                        at = words.start[low + stop] if low + stop < high else offsets[i + 1]
                    kept.append(raw[at:offsets[i + 1]].tobytes())
                    texts[i] = b"".join(kept).decode()
                    factors[i] = [{"start": int(s), "length": int(e - s)} for s, e in turns]
                columns = [*piece.columns[:-1], pa.array(words.count), pa.array(n_removed),
                           pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]
                columns[text] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "factors": F.lit(None).cast(
        "array<struct<start:long, length:long>>")}).schema
    return joined.mapInArrow(cut, schema)
