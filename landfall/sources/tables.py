"""Loading the job's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy access to ``<root>/<name>.parquet`` tables.

    Reading is lazy, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return spread(self.spark.read.parquet(self.path(name)))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer partitions.

    A Parquet file is split by row groups, so a small table written as one row
    group is read by one task and every per-line expression after it runs on one
    core. A round-robin repartition then costs one cheap shuffle; a large input
    already has at least as many partitions as cores and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
