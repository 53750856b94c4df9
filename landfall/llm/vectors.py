"""Exact top-k inner-product search with a vector-approximation file.

The file holds one byte a component: the cell that the component lies in. Scanning it bounds
every score from both sides. Exact vectors are then read in the order of their upper bounds,
until no unread vector can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.storage import filesystem, new_folder, stored

CANDIDATES_AT_ONCE = 32_768
QUERIES_AT_ONCE = 64
ROWS_PER_TASK = 1 << 20
CELLS = "row long, vec_id long, dims int, shift int, cells binary"
BOUNDS = "query long, row long, upper double"
LARGEST = float((1 << 63) - 1024)  # the largest double that fits a long


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _groups(values: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the places that hold it."""
    values = values.to_numpy(zero_copy_only=False)
    for v in np.unique(values).tolist():
        yield v, np.flatnonzero(values == v)


def to_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of whole numbers, the bits that its cells leave out and one signed byte a component."""
    _, bits = np.frexp(np.abs(vectors).max(axis=1))  # every component is below 2**bits
    shift = np.maximum(bits - 7, 0)
    return shift.astype(np.int32), np.floor(np.ldexp(vectors, -shift[:, None])).astype(np.int8)


def score_bounds(queries: np.ndarray, shift: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any vector of whole numbers in the cells."""
    low = queries @ np.ldexp(cells.astype(np.float64), shift[:, None]).T
    spread = np.ldexp(1.0, shift) - 1
    return (low + np.minimum(queries, 0).sum(axis=1, keepdims=True) * spread,
            low + np.maximum(queries, 0).sum(axis=1, keepdims=True) * spread)


def _approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for d, at in _groups(b.column("dims")):
            piece = b.take(pa.array(at))
            shift, cells = to_cells(_matrix(piece.column("v")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("vec_id"), piece.column("dims"), pa.array(shift), pa.array([c.tobytes() for c in cells], pa.binary())],
                ["row", "vec_id", "dims", "shift", "cells"])


def _scan(query_folder: str, k: int):
    """Rows whose upper bound reaches the k-th best lower bound among the rows scanned together."""

    def against_queries(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        fs, folder = filesystem(query_folder)
        queries = ds.dataset(folder, filesystem=fs, format="parquet")
        for d, at in _groups(rows.column("dims").combine_chunks()):
            piece = rows.take(pa.array(at))
            row, ids = piece.column("row").to_numpy(), piece.column("vec_id").to_numpy()
            cells = np.frombuffer(b"".join(piece.column("cells").to_pylist()), dtype=np.int8).reshape(-1, d)
            for q in queries.to_batches(columns=["row", "vec_id", "v"], filter=ds.field("dims") == d, batch_size=QUERIES_AT_ONCE):
                if not q.num_rows:
                    continue
                lower, upper = score_bounds(_matrix(q.column("v")), piece.column("shift").to_numpy(), cells)
                own = q.column("vec_id").to_numpy()[:, None] == ids
                lower[own] = -np.inf
                kth = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(lower), -np.inf)
                found, place = np.nonzero((upper >= kth[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q.column("row").to_numpy()[found]), pa.array(row[place]), pa.array(upper[found, place])], ["query", "row", "upper"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for b in batches:
            held.append(b)
            n += b.num_rows
            if n >= CANDIDATES_AT_ONCE:
                yield from against_queries(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield from against_queries(pa.Table.from_batches(held))

    return run


def _exact(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Scores of (query, row) pairs from the exact vectors."""
    products = F.zip_with("q", "v", lambda a, b: a * b)
    return (pairs.join(vectors.select("row", "vec_id", "v"), "row")
            .join(queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query")
            .select("query", "query_id", "vec_id", F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("score")))


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Exact k best scores of each query against every other row of ``vectors`` (vec_id, embedding).

    Components become floor(scale * x); the score is their integer inner product. Returns
    query_id, rank, vec_id, score; ties go to the smaller vec_id. Vectors that are null, empty or
    hold null or non-finite components take no part, nor do null ids. Only vectors of
    equal length are compared. Rows that share an id are all candidates but for that id's queries;
    of equal queries of one id, one is answered. Scores beyond a long become its largest or smallest value.

    Tasks scan the approximations of many candidates at once against the stored queries, block by block.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    sound = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = stored(vectors.filter(F.coalesce(sound, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"),
        F.size("embedding").alias("dims"), is_query.alias("is_query")), "vectors")

    query_folder = new_folder(spark, "queries")
    rows.filter("is_query").dropDuplicates(["vec_id", "v"]).select("row", "vec_id", "v", "dims").write.parquet(query_folder)
    queries = spark.read.schema("row long, vec_id long, v array<double>, dims int").parquet(query_folder)

    # Equal vectors score alike, so only those with the k + 1 smallest ids can matter: one may be the query's own.
    copies = Window.partitionBy("v").orderBy("vec_id")
    repeats = Window.partitionBy("v", "vec_id").orderBy("row")
    distinct = (rows.select("row", "vec_id", "v", "dims").withColumn("nth", F.dense_rank().over(copies)).filter(F.col("nth") <= k + 1)
                .withColumn("nth", F.row_number().over(repeats)).filter(F.col("nth") <= k).drop("nth"))
    approximation = stored(distinct.mapInArrow(_approximate, CELLS), "approximation")

    tasks = max(spark.sparkContext.defaultParallelism, -(-approximation.count() // ROWS_PER_TASK))
    bounds = stored(approximation.repartition(tasks).mapInArrow(_scan(query_folder, k), BOUNDS), "bounds")

    # First the 2k rows with the best bounds. Their k-th best score tells which others must be read.
    by_bound = Window.partitionBy("query").orderBy(F.desc("upper"), "row")
    first = stored(bounds.withColumn("place", F.row_number().over(by_bound)).filter(F.col("place") <= 2 * k), "first")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    read = stored(_exact(first.select("query", "row"), queries, rows), "read")
    sure = read.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") == k).select("query", "score")
    last = first.filter(F.col("place") == 2 * k).select("query", F.col("upper").alias("last_upper"), F.col("row").alias("last_row"))
    unread = (F.col("upper") < F.col("last_upper")) | ((F.col("upper") == F.col("last_upper")) & (F.col("row") > F.col("last_row")))
    rest = bounds.join(last.join(sure, "query"), "query").filter(unread & (F.col("upper") >= F.col("score"))).select("query", "row")

    ranked = read.unionByName(_exact(rest, queries, rows)).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    score = F.greatest(F.least("score", F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
    return stored(ranked.select("query_id", "rank", "vec_id", score.alias("score")), "nearest")
