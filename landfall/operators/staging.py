"""Writing an intermediate result once, for steps that read it twice, and running such steps together."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from landfall.session import checkpoint_root


def materialized(df: DataFrame) -> DataFrame:
    """``df`` stored once as a compressed table and read back.

    For a result that a plan reads twice (a summary and a join back to the rows),
    this runs its upstream work (parsing, classification, joins) once instead of
    twice, and cuts the lineage so a lost executor re-reads rows instead of
    recomputing them. Spark's own checkpoints hold whole rows uncompressed; columns that
    repeat, such as file paths, take next to nothing in a Parquet table.
    """
    return as_table(df)


def as_table(df: DataFrame) -> DataFrame:
    """``df`` stored as a Parquet table under the checkpoint folder and read back.

    A join to an aggregate reuses the aggregate's partitioning, which keeps Spark from
    splitting a hot key's partition. A stored table has no partitioning to reuse, and its
    measured size lets Spark broadcast it where it is small.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored as a table until the block ends, for jobs that run on and on."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def together(*steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time, and wait for all of them.

    Small Spark jobs leave most cores idle; one after the other, they would take most of a micro-batch's time.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(step)) for step in steps]
    for step in started:
        step.result()
