"""Columns that an operation carries along without looking at them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside(docs: DataFrame, own: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs``, with all columns but ``own`` packed into one, so that no name can clash.

    The columns come back as they were; ``work`` may change those in ``own``.
    """
    names = docs.columns
    others = F.struct(*(F.col(f"`{c}`") for c in names if c not in own)) if set(names) - set(own) else F.lit(None)
    done = work(docs.select(*(c for c in names if c in own), others.alias("_others")))
    return done.select(*(F.col(c) if c in own else F.col("_others").getField(c).alias(c) for c in names))
