"""Mixing sources to target weights.

The words of a source, in a shuffled document order, form one long stream that is
cut into blocks of equal word counts. A low-discrepancy schedule (multiples of the
golden ratio, taken modulo one and mapped through the cumulative weights) says
which source fills each slot of the mix, so any stretch of the mix holds the
sources in nearly their final proportions. The n-th slot of a source takes its
n-th block, starting over when the stream is used up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.columns import beside
from landfall.llm.storage import stored
from landfall.llm.words import WORD

GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
SLOTS_A_CHUNK = 1 << 16
DOCS_A_BUCKET = 10_000


def water_fill(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is reshared."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def schedule(spark: SparkSession, slots: list[int]) -> DataFrame:
    """Low-discrepancy order of the sources' slots: (slot, source_no, nth).

    ``slots[i]`` is how many slots source i needs; ``nth`` counts a source's slots
    from 0. Slots come in chunks: each chunk's counts per source are summed up
    first, so that chunks can number their slots independently.
    """
    total = sum(slots)
    # Where the last sources need no slots, their bounds lie at the very end.
    bounds = np.array([min(int(x * 2**64 // total), 2**64 - 1) for x in np.cumsum(slots, dtype=object)[:-1]], dtype=np.uint64)
    need = np.array(slots, dtype=np.int64)

    def sources_of(chunk: int) -> np.ndarray:
        i = np.arange(chunk * SLOTS_A_CHUNK, min(total, (chunk + 1) * SLOTS_A_CHUNK), dtype=np.uint64)
        return np.searchsorted(bounds, i * GOLDEN, side="right")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk in b.column(0).to_pylist():
                n = np.bincount(sources_of(chunk), minlength=len(need))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(n), pa.int64()), pa.array(np.arange(len(n)), pa.int32()), pa.array(n, pa.int64())],
                    ["chunk", "source_no", "n"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk, before in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                source = sources_of(chunk)
                order = np.argsort(source, kind="stable")
                n = np.bincount(source, minlength=len(need))
                nth = np.empty(len(source), dtype=np.int64)
                nth[order] = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
                start = np.zeros(len(need), dtype=np.int64)
                for x in before:
                    start[x["source_no"]] = x["before"]
                nth += start[source]
                keep = nth < need[source]
                slot = np.arange(len(source), dtype=np.int64) + chunk * SLOTS_A_CHUNK
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot[keep]), pa.array(source[keep].astype(np.int32)), pa.array(nth[keep])],
                    ["slot", "source_no", "nth"])

    chunks = spark.range(-(-total // SLOTS_A_CHUNK))
    count = chunks.mapInArrow(counts, "chunk long, source_no int, n long")
    w = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = count.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    starts = before.groupBy("chunk").agg(F.collect_list(F.struct("source_no", "before")).alias("before"))
    main = starts.mapInArrow(numbered, "slot long, source_no int, nth long")
    # A source can come up a few times less often than it needs; its last slots follow at the end.
    got = count.groupBy("source_no").agg(F.sum("n").alias("got"))
    needs = spark.createDataFrame([(i, n) for i, n in enumerate(slots)], "source_no int, need long")
    late = (needs.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).filter("got < need")
            .select((F.lit(total) + F.col("source_no")).alias("slot"), "source_no",
                    F.explode(F.sequence("got", F.col("need") - 1)).alias("nth")))
    return main.unionByName(late)


def mix(docs: DataFrame, size, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: int = 2, block: int = 256) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (columns doc_id, source, text) by target weights.

    ``size`` is the column expression that counts a document's words. Sources in
    code-point order, null last, get ``weights`` in turn and share ``share`` times
    all words; no source is used more than ``most`` times.

    Returns (documents, pieces). documents: doc_id, version (the text's hash), source_no,
    size, start (place in the source's stream), source_size, target. pieces: one row for each
    part of a document that the mix takes: slot, source_no, doc_id, version, start, size,
    from_word, to_word, pass. Documents without words have no pieces, nor do sources without words; null
    ids and repeated rows are documents of their own. An empty table gives no rows.

    Sources are settings of the mix, so their sizes and targets fit on the driver.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", F.hash("text").alias("version"), "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")), "mix-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    by_source.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    sizes = [r["size"] for r in by_source]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    names = spark.createDataFrame(
        [(r["source"], i, s, t) for i, (r, s, t) in enumerate(zip(by_source, sizes, targets))],
        "source string, source_no int, source_size long, target double")
    numbered = sized.join(F.broadcast(names), sized["source"].eqNullSafe(names["source"])).drop("source")

    # Running word counts in shuffled order: bucket totals first, then within each bucket.
    buckets = max(1, sum(r["docs"] for r in by_source) // DOCS_A_BUCKET)
    h = F.xxhash64("doc_id")
    shuffled = numbered.withColumns({"h": h, "bucket": F.pmod(F.shiftright(h, 20), F.lit(buckets))})
    w = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (shuffled.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("base", F.coalesce(F.sum("words").over(w), F.lit(0))).drop("words"))
    inner = Window.partitionBy("source_no", "bucket").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        shuffled.withColumn("before", F.coalesce(F.sum("size").over(inner), F.lit(0)))
        .join(totals, ["source_no", "bucket"])
        .select("doc_id", "version", "source_no", "size", (F.col("base") + F.col("before")).alias("start"), "source_size", "target"),
        "mix-documents")

    # Words taken in each pass over a source's stream, and the blocks that hold them.
    limits = [[min(max(round(t) - p * s, 0), s) for p in range(most)] for s, t in zip(sizes, targets)]
    slots = [sum(-(-x // block) for x in by_pass) for by_pass in limits]
    empty = "slot long, source_no int, doc_id long, version int, start long, size long, from_word long, to_word long, pass int"
    if not sum(slots):
        return placed, spark.createDataFrame([], empty)
    passes = spark.createDataFrame(
        [(i, p, sum(-(-x // block) for x in row[:p]), x) for i, row in enumerate(limits) for p, x in enumerate(row) if x],
        "source_no int, pass int, first_nth long, words long")
    taken = (schedule(spark, slots).join(F.broadcast(passes), "source_no")
             .filter(F.col("nth").between(F.col("first_nth"), F.col("first_nth") + F.ceil(F.col("words") / block) - 1))
             .select("slot", "source_no", "pass", "words", (F.col("nth") - F.col("first_nth")).alias("block")))
    parts = placed.filter("size > 0").select(
        "doc_id", "version", "source_no", "start", "size",
        F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))).alias("block"))
    low = F.greatest(F.col("block") * block, "start")
    high = F.least((F.col("block") + 1) * block, F.col("start") + F.col("size"), "words")
    pieces = parts.join(taken, ["source_no", "block"]).select(
        "slot", "source_no", "doc_id", "version", "start", "size", (low - F.col("start")).alias("from_word"),
        (high - F.col("start")).alias("to_word"), "pass").filter("from_word < to_word")
    return placed, pieces


def mixed(docs: DataFrame, size, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row per document and pass.

    Rows are sorted by the first slot that each document fills, so any stretch of them holds
    the sources in nearly their final proportions.

    A document taken twice comes twice. Where a source's share ends within a document, only
    the words up to there remain, joined by single spaces. Documents without words are left out.
    """
    return beside(docs, ("doc_id", "text", "source"), lambda own: _mixed(own, size, **settings))


def _mixed(docs: DataFrame, size, **settings) -> DataFrame:
    _, pieces = mix(docs, size, **settings)
    parts = pieces.groupBy("source_no", "start", "doc_id", "version", "size", "pass").agg(
        F.min("from_word").alias("_from"), F.max("to_word").alias("_to"), F.min("slot").alias("_slot")).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("size").alias("_size"), "_from", "_to",
        "_slot", F.col("start").alias("_start"))
    once = docs.withColumn("_text_hash", F.hash("text")).dropDuplicates(["doc_id", "_text_hash"])
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    part = F.array_join(F.slice(words, F.col("_from").cast("int") + 1, (F.col("_to") - F.col("_from")).cast("int")), " ")
    whole = (F.col("_from") == 0) & (F.col("_to") == F.col("_size"))
    found = once.join(parts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_version")))
    return found.orderBy("_slot", "_start").withColumn(
        "text", F.when(whole, F.col("text")).otherwise(part)).select(*docs.columns)
