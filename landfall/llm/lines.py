"""Quality rules: simple counts of each text, and lines that recur across a host's documents.

Lines are normalized (A-Z lowered, white space collapsed) and hashed. A line found in more
than a given share of one host's documents is boilerplate and is removed; a document that
loses most of its words that way is rejected. Documents without such lines are never touched.
A share acts alike on small and large hosts; on a handful of documents it says nothing, so
a line must also be found in more than a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.llm import words as W
from landfall.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def measures(texts: pa.Array) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Counts of each text, and its distinct normalized lines (doc, line, words, copies)."""
    words = W.split(texts)
    data, offsets = W.buffers(texts)
    n_docs, count = len(words.count), words.count
    hashes = W.word_hashes(words)
    doc = np.repeat(np.arange(n_docs), count)
    inside = W._SPACE[data]
    np.logical_not(inside, out=inside)
    out = {"n_words": count, "word_chars": _sums(inside & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": _sums(_flags(SYMBOLS)[data], offsets)}

    # Words covered by 5-word windows that occur twice in their text.
    at = np.arange(max(0, len(hashes) - WINDOW + 1))
    at = at[doc[at] == doc[at + WINDOW - 1]] if len(at) else at
    same = _repeated(W.mix(W.stretch_hashes(hashes, at, at + WINDOW) + doc[at].astype(np.uint64)), first=True)
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edge, at[same], 1)
    np.add.at(edge, at[same] + WINDOW, -1)
    out["n_repeat_words"] = _sums(np.cumsum(edge[:-1]) > 0, words.doc_start)

    # Lines: cut at line feeds and at the ends of texts.
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], (feeds + 1)[~np.isin(feeds + 1, offsets)]]))
    stop = np.append(start[1:], offsets[-1] if len(start) else 0)[:len(start)]
    stop = np.where(data[stop - 1] == 0x0A, stop - 1, stop) if len(start) else stop
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, stop)
    real = last > first
    start, stop, first, last = start[real], stop[real], first[real], last[real]
    line_doc = np.searchsorted(offsets, start, side="right") - 1
    exact = W.mix(W.stretch_hashes(data.astype(np.uint64) + np.uint64(1), start, stop) + line_doc.astype(np.uint64))
    out["n_dup_lines"] = np.bincount(line_doc[_repeated(exact, first=False)], minlength=n_docs)
    lowered = W.word_hashes(W.Words(W._LOWER[words.data], words.start, words.end, words.doc_start))
    key = W.stretch_hashes(lowered, first, last)
    order = np.lexsort((key, line_doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (line_doc[order][1:] != line_doc[order][:-1])
    begin = np.flatnonzero(new)
    total = np.add.reduceat((last - first)[order], begin) if len(begin) else np.empty(0, dtype=np.int64)
    return out, {"doc": line_doc[order][begin], "line": key[order][begin], "words": total}


def _repeated(values: np.ndarray, first: bool) -> np.ndarray:
    """Which values occur more than once; without ``first``, only their later occurrences."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][same]] = True
    if first:
        out[order[:-1][same]] = True
    return out


def _counted(docs: DataFrame) -> DataFrame:
    """The counts and distinct lines of every row of ``docs`` (doc_id, source, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in W.slices(b, 2):
                counts, lines = measures(piece.column(2))
                bounds = np.searchsorted(lines["doc"], np.arange(piece.num_rows + 1)).astype(np.int32)
                per_doc = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
                    [pa.array(lines["line"].view(np.int64)), pa.array(lines["words"].astype(np.int64))], ["line", "words"]))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).cast(pa.int64()), piece.column(1).cast(pa.string()),
                     *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), per_doc], names)

    names = ["doc_id", "source", *COUNTS, "lines"]
    schema = ("doc_id long, source string, " + ", ".join(f"{c} long" for c in COUNTS)
              + ", lines array<struct<line:long, words:long>>")
    return docs.mapInArrow(run, schema)


def _common(rows: DataFrame, max_docs: int, max_percent: int) -> DataFrame:
    """The common lines of each row of ``rows`` (row, source, lines): row, line, words."""
    host = F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).alias("host")
    found = rows.select("row", host, F.explode("lines").alias("x")).select(
        "row", "host", F.xxhash64("host", "x.line").alias("key"), "x.line", "x.words")
    # Few lines pass the first limit, and the hosts' sizes are a small table of their own.
    hosts = stored(rows.groupBy(host).agg(F.count("*").alias("docs")), "host-sizes")
    often = found.groupBy("key").agg(F.count("*").alias("n"), F.min("host").alias("host")).filter(F.col("n") > max_docs)
    common = stored(often.join(hosts, "host").filter(100 * F.col("n") > max_percent * F.col("docs")).select("key"), "common-lines")
    return found.join(common, "key").select("row", "line", "words")


def judge(docs: DataFrame, max_docs: int = 5, min_kept: float = 0.5, min_words: int = 10,
          max_repeat_percent: int = 20, max_percent: int = 5) -> DataFrame:
    """Counts and verdicts for every row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, the counts, base_failed, lost_words (words in lines found in more
    than ``max_percent`` percent of the source's documents, and in more than ``max_docs``) and
    kept: not base_failed and at least ``min_kept`` of the words left. A null or empty text has
    zero words and fails the base rules. Documents of unknown source form one host. Null ids
    and repeated rows are judged like any other row.
    """
    base = stored(_counted(docs.select("doc_id", "source", "text")).withColumn("row", F.monotonically_increasing_id()), "line-counts")
    lost = _common(base, max_docs, max_percent).groupBy("row").agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (base.drop("lines").join(lost, "row", "left").drop("row")
            .withColumn("lost_words", F.coalesce("lost", F.lit(0))).drop("lost")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("lost_words") >= min_kept * F.col("n_words"))))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, common: pa.Array) -> pa.Array:
    """The texts without their lines whose hashes are in ``common``."""
    out = texts.to_pylist()
    for i, gone in enumerate(common.to_pylist()):
        if gone:
            each, gone = out[i].split("\n"), set(gone)
            words = W.split(pa.array(each), lower=True)
            keys = W.stretch_hashes(W.word_hashes(words), words.doc_start[:-1], words.doc_start[1:]).view(np.int64)
            out[i] = "\n".join(t for t, k, n in zip(each, keys.tolist(), words.count) if not n or k not in gone)
    return pa.array(out, pa.string())


def without_common_lines(docs: DataFrame, max_docs: int = 5, max_percent: int = 5) -> DataFrame:
    """``docs`` (with source and text) without the lines that ``judge`` counts as lost.

    All rows and columns stay, rejected documents too. Other lines, blank ones among them,
    keep every character; a text of common lines only becomes empty.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "line-texts")
    found = stored(_counted(rows.select("row", "doc.source", "doc.text")).select(
        F.col("doc_id").alias("row"), "source", "lines"), "text-lines")
    common = _common(found, max_docs, max_percent).groupBy("row").agg(F.collect_list("line").alias("common"))
    text = _without(F.col("doc")["text"], "common").alias("text")
    return rows.join(common, "row", "left").select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
