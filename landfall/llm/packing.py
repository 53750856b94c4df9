"""Cost-balanced packing of documents into training sequences.

A sequence's cost is estimated as a linear part (tokens) plus a quadratic part
(attention within each document piece). Documents, longest first, go to the
sequence of lowest cost that still has room; a document that does not fit is cut
and its rest goes on to the next such sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from landfall.llm.tokens import Encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def room(total: int, capacity: int) -> list[int]:
    """Sequence lengths that hold ``total`` tokens with no padding: full ones, then powers of two."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(lengths: list[int], capacity: int = 2048, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """Place documents: rows (document, start, length, sequence, offset).

    Whole sequences are cut from documents longer than ``capacity`` first. A piece
    of n tokens costs n + quadratic * n * n.
    """
    out, rests, sequence = [], [], 0
    for i, n in enumerate(lengths):
        whole = n - n % capacity
        for at in range(0, whole, capacity):
            out.append((i, at, capacity, sequence, 0))
            sequence += 1
        if n > whole:
            rests.append((n - whole, -i, whole))
    sizes = room(sum(r[0] for r in rests), capacity)
    # Small sequences start with the cost of the room they lack, so they fill last.
    heap = [((capacity - s) * (1 + quadratic * capacity), j, 0) for j, s in enumerate(sizes)]
    heapq.heapify(heap)
    for n, minus_i, at in sorted(rests, reverse=True):
        while n:
            cost, j, used = heap[0]
            part = min(n, sizes[j] - used)
            out.append((-minus_i, at, part, sequence + j, used))
            n, at, used = n - part, at + part, used + part
            if used < sizes[j]:
                heapq.heapreplace(heap, (cost + part + quadratic * part * part, j, used))
            else:
                heapq.heappop(heap)
    return out


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, group_tokens: int = 1 << 20) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and pack all tokens.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id,
    offset, ids (little-endian 32-bit). Every token is in exactly one piece. Each
    task packs groups of about ``group_tokens`` tokens on its own, so nothing is
    shuffled; a group ends in at most log2(capacity) sequences that are shorter than
    ``capacity``, each a power of two. A null or empty text is the end id alone; null
    ids and repeated rows are packed like any other row.
    """
    encoder = Encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        ids_of, arrays, total = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal base, ids_of, arrays, total
            lengths = [len(a) for a in arrays]
            rows = pack(lengths, capacity)
            doc, start, length, seq, offset = (np.array(c, dtype=np.int64) for c in zip(*rows))
            batch = pa.RecordBatch.from_arrays(
                [pa.array([ids_of[i] for i in doc], pa.int64()), pa.array(start), pa.array(length),
                 pa.array(np.array(lengths, dtype=np.int64)[doc]), pa.array(seq + base), pa.array(offset),
                 pa.array([arrays[i][s:s + n].tobytes() for i, s, n in zip(doc, start, length)], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            base += int(seq.max()) + 1
            ids_of, arrays, total = [], [], 0
            return batch

        for batch in batches:
            for doc_ids, ids, ends in encoder.batches(batch.column(0), batch.column(1), end_id):
                ids_of += doc_ids.to_pylist()
                arrays += np.split(ids, ends[:-1])
                total += len(ids)
                if total >= group_tokens:
                    yield flush()
        if arrays:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
