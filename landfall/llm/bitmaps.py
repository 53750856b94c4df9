"""Fixed-size bitmaps of 64-bit hashes, to leave out rows that cannot matter.

A bitmap's size does not depend on the data, so it can be sent to every task. It never
misses a hash that it was built from; others it lets through now and then, the more the
fuller it is. Steps behind it must therefore be exact by themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB
PAGE = 4096  # bytes of one page of Spark's bitmap functions


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of hashes, put together from pages built by the executors."""
    value = F.pmod(F.col(column), F.lit(BITS)) + 1  # Spark numbers pages from 1 for positive values
    pages = hashes.groupBy(F.bitmap_bucket_number(value).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    out = np.zeros(BITS // 8, dtype=np.uint8)
    for r in pages.toLocalIterator():
        out[(r["page"] - 1) * PAGE:r["page"] * PAGE] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bitmap."""
    at = hashes.view(np.int64) & (BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
