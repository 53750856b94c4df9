"""Token ids of a corpus as compressed binary files, in ascending document order.

File layout: blocks, one after another, then the file's frequency table. A block holds
whole documents: rANS-coded ids followed by the compressed list of its documents'
ids and lengths. The manifest, one row per block, is the checkpoint list: where each
block lies, how many ids come before it, and its checksum. Blocks are decoded
independently. Only files in the manifest count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm import rans
from landfall.llm.storage import new_folder, read_range, stored, write_once
from landfall.llm.tokens import Encoder

FILE_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 19
MANIFEST = ("part long, file_no int, block_no int, path string, at long, coded long, listed long, "
            "table_at long, table_size long, tokens long, checksum long")


def _pack_documents(doc_ids: list, lengths: np.ndarray) -> bytes:
    ids = np.array([0 if i is None else i for i in doc_ids], dtype="<i8")
    null = np.array([i is None for i in doc_ids], dtype="<i8")
    return zlib.compress(np.concatenate([np.diff(ids, prepend=0), null, lengths.astype("<i8")]).tobytes(), 1)


def _unpack_documents(data: bytes) -> tuple[list, np.ndarray]:
    steps, null, lengths = np.split(np.frombuffer(zlib.decompress(data), dtype="<i8"), 3)
    return [None if n else i for i, n in zip(np.cumsum(steps).tolist(), null)], lengths


def file_bytes(documents: list[tuple[list, np.ndarray, np.ndarray]]) -> tuple[bytes, list[dict]]:
    """A file's content and its manifest rows, from groups (doc_ids, lengths, ids)."""
    table = rans.Frequencies.of(np.concatenate([d[2] for d in documents]))
    content, rows, at = [], [], 0
    for no, (doc_ids, lengths, ids) in enumerate(documents):
        coded, listed = rans.encode(ids, table), _pack_documents(doc_ids, lengths)
        rows.append({"block_no": no, "at": at, "coded": len(coded), "listed": len(listed), "tokens": len(ids),
                     "checksum": zlib.crc32(listed, zlib.crc32(coded))})
        content += [coded, listed]
        at += len(coded) + len(listed)
    content.append(table.to_bytes())
    return b"".join(content), [r | {"table_at": at, "table_size": len(content[-1])} for r in rows]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), close each with ``end_id``, write files, return the manifest.

    Documents are range-partitioned by id, so parts and files follow ascending ids (null
    first). A null or empty text is the end id alone; rows that share an id stand next
    to each other. ``before`` in the manifest counts the ids in all earlier blocks.
    """
    encoder = Encoder(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file_no = TaskContext.get().partitionId(), 0
        blocks: list[tuple[list, np.ndarray, np.ndarray]] = []
        names: list = []
        held: list[np.ndarray] = []

        def close_block() -> None:
            if held:
                blocks.append((names[:], np.array([len(a) for a in held]), np.concatenate(held)))
                names.clear()
                held.clear()

        def close_file() -> pa.RecordBatch:
            nonlocal file_no
            content, rows = file_bytes(blocks)
            path = write_once(folder, f"tokens-{part:07d}-{file_no:05d}.rans", content)
            rows = [r | {"part": part, "file_no": file_no, "path": path} for r in rows]
            blocks.clear()
            file_no += 1
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for doc_ids, ids, ends in encoder.batches(batch.column(0), batch.column(1), end_id):
                for doc_id, own in zip(doc_ids.to_pylist(), np.split(ids, ends[:-1])):
                    names.append(doc_id)
                    held.append(own)
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    close_block()
                if sum(len(b[2]) for b in blocks) >= FILE_TOKENS:
                    yield close_file()
        close_block()
        if blocks:
            yield close_file()

    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[t])
                        for n, t in (c.split() for c in MANIFEST.split(", "))])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    # Totals of parts first: one row per task, then running sums within each part.
    parts = manifest.groupBy("part").agg(F.sum("tokens").alias("n")).withColumn(
        "base", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("part").orderBy("file_no", "block_no").rowsBetween(Window.unboundedPreceding, -1)
    return (manifest.withColumn("earlier", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .join(parts.select("part", "base"), "part")
            .withColumn("before", F.col("base") + F.col("earlier")).drop("earlier", "base"))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Decode all blocks of a manifest: doc_id, start, n_tokens, ids (little-endian 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if last != row["path"]:
                    last = row["path"]
                    table = rans.Frequencies.from_bytes(read_range(last, row["table_at"], row["table_size"]))
                    slots = table.slots()
                data = read_range(last, row["at"], row["coded"] + row["listed"])
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"damaged block {row['block_no']} of {last}")
                ids = rans.decode(data[:row["coded"]], row["tokens"], table, slots)
                doc_ids, lengths = _unpack_documents(data[row["coded"]:])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ends - lengths + row["before"]), pa.array(lengths),
                     pa.array([i.astype("<u4").tobytes() for i in np.split(ids, ends[:-1])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(1, min(manifest.count(), 4 * manifest.sparkSession.sparkContext.defaultParallelism))
    return manifest.repartition(tasks, "path").sortWithinPartitions("path", "block_no").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def token_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` to a new folder of token files and read them back."""
    return read_tokens(write_tokens(docs, tokenizer, new_folder(docs.sparkSession, "tokens")))
