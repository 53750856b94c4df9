"""Size-checked broadcasts and shuffles.

A side is broadcast only when its row count has been measured and is below a
bound; otherwise the join stays a shuffle join (where adaptive execution may still
pick a broadcast from measured shuffle sizes).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small side (one row per landed file, nations) is broadcast
# to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Rows that a task sorts in memory, after a shuffle.
ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Only ``max_rows + 1`` result rows are counted; the side itself is still
    computed once for the measurement, so this suits aggregates of a few columns.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has ``rows`` rows, shuffled by ``keys`` into parts that a task can hold, if one task can't hold it all.

    Adaptive execution doesn't divide the partitions of a window or a sort. It merges small ones by their
    compressed size, which says little about the memory that their rows take; parts of a given number stay apart.
    """
    parts = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys) if parts > 1 else df
