"""Ordered scans within a key that do not put a whole key into one task.

A running value over a key's rows in arrival order (a sequence number, the last
record of each side) is an associative prefix scan. Each key is cut into chunks
of consecutive rows: a chunk shares the leading order columns (landing time, side,
file) and a block of line numbers. A partial aggregation reduces every chunk to
one summary row, a window scans only those summaries per key, and the result is
joined back to the rows by chunk. A key holding a third of all rows is thus spread
over many tasks; the only per-key work is on one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.operators.sizing import broadcast_if_small
from landfall.operators.staging import materialized

# Lines per block of one file within a key: bounds the rows one task sorts for
# numbering inside a chunk.
LINE_BLOCK = 100_000


def sequence_within_key(
    df: DataFrame,
    key: str,
    prefix: list[str],
    line_col: str = "line_no",
    block: int = LINE_BLOCK,
) -> DataFrame:
    """Number rows 1, 2, ... per ``key`` in the order (``prefix``..., ``line_col``).

    Adds ``seq`` (BIGINT) and ``next_prefix``: a struct of the ``prefix`` values of
    the next row of the same key, null for the last row. The input is read twice
    (chunk counts, then the rows), so it is materialized once first.
    """
    d = materialized(df).withColumn("_blk", F.floor(F.col(line_col) / F.lit(block)))
    chunk_cols = [key, *prefix, "_blk"]
    order = [*prefix, "_blk"]
    w = Window.partitionBy(key).orderBy(*order)
    chunks = d.groupBy(*chunk_cols).agg(F.count(F.lit(1)).alias("_n")).select(
        *chunk_cols,
        "_n",
        F.coalesce(
            F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lead(F.struct(*prefix)).over(w).alias("_next_chunk"),
    )
    within = Window.partitionBy(*chunk_cols).orderBy(line_col)
    numbered = d.join(chunks, chunk_cols).withColumn("_pos", F.row_number().over(within))
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_pos")).cast("long").alias("seq"),
        F.when(F.col("_pos") < F.col("_n"), F.struct(*prefix))
        .otherwise(F.col("_next_chunk"))
        .alias("next_prefix"),
    )


def number_runs(df: DataFrame, key: str, chunk: str | None = None) -> DataFrame:
    """Number the rows of each ``key`` 1, 2, ... as ``number``, without moving or sorting them.

    Every task holds a key's rows in runs: the rows of one ``chunk`` stand one after the other in one task,
    and a key's chunks follow each other by value. Without ``chunk``, the part that a task
    holds of a key is its chunk. Counting the chunks is enough to know where each begins. Rows without a key
    get no number. The rows are stored once.
    """
    part = chunk or "_task"
    # A task writes one file, in which rows keep their order.
    own = [] if chunk else [F.col("_metadata.file_name").alias(part)]
    placed = materialized(df).select("*", F.col("_metadata.row_index").alias("_row"), *own)
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.filter(F.col(key).isNotNull()).groupBy(key, part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        key, part, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(broadcast_if_small(chunks), [key, part], "left").select(
        *df.columns, (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("number"))
