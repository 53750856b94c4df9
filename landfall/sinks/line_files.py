"""Text files written from rows of lines, one for each file that the lines came from."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row

from landfall.sources.folder import filesystem


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``line`` of all rows with one ``file_path`` to that path below ``folder``, in ``line_no`` order.

    A file is streamed to a draft beside it and appears by a rename, so a lost or repeated task leaves
    whole files only.
    """
    open_filesystem = filesystem

    def write(rows: Iterable[Row]) -> None:
        fs, base = open_filesystem(folder)
        for path, members in groupby(rows, key=lambda r: r["file_path"]):
            place, name = posixpath.split(f"{base}/{path.lstrip('/')}")
            fs.create_dir(place, recursive=True)
            draft = f"{place}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(draft, compression=None) as out:
                for r in members:
                    out.write(r["line"].encode() + b"\n")
            fs.move(draft, f"{place}/{name}")

    lines.select("file_path", "line_no", "line").repartition("file_path").sortWithinPartitions("file_path", "line_no").foreachPartition(write)
