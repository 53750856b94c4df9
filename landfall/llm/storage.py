"""Intermediate tables and binary files in the session's shared folder.

Executors come and go, so whatever a later step needs again is written to the
folder named by ``spark.checkpoint.dir`` and read from there. Nothing is removed
here: results are lazy and may be read later. The folder's owner clears it.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from landfall.session import checkpoint_root


def share_package(spark: SparkSession) -> SparkSession:
    """Let Python workers find this package where the driver found it.

    Clusters that install the package on every machine, or ship it with ``--py-files``,
    don't need this; it does no harm there.
    """
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))
    return spark


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read columns they need instead of computing the rows again,
    and a lost executor costs a re-read only.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), path
    if not rest.startswith("//"):
        path = f"{scheme}://{rest}"
    return pafs.FileSystem.from_uri(path)


def write_once(folder: str, name: str, data: bytes) -> str:
    """Write a file under a temporary name, then rename it; returns its path.

    A repeated or speculative task writes the same bytes under the same final
    name, so whichever attempt ends last leaves a whole file.
    """
    fs, base = filesystem(folder)
    fs.create_dir(base, recursive=True)
    draft = f"{base}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(draft, compression=None) as out:
        out.write(data)
    fs.move(draft, f"{base}/{name}")
    return f"{folder}/{name}"


def read_range(path: str, start: int, length: int) -> bytes:
    """``length`` bytes of a file from byte ``start``."""
    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as source:
        return source.read_at(length, start)
