"""Words of whole texts as hashed arrays, a batch of documents at a time.

A word is a run of bytes other than the six ASCII white-space characters
(U+0009 to U+000D and U+0020). Words never cross documents. Everything here is
vectorized over an Arrow array of texts, so cost per word does not depend on how
the words are spread over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each stretch ``values[start:end]``, in time independent of its length.

    Prefix sums of a polynomial are shifted back to the stretch's start, so equal
    stretches hash alike wherever they stand. ``which`` picks one of two
    independent hashes.
    """
    base = _BASES[which]
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, and where each document's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc_start: np.ndarray  # one more entry than documents

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.doc_start)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text array; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    data, offsets = buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside & ~before
    begins[firsts] = inside[firsts]
    start = np.flatnonzero(begins)
    after = np.empty(len(data), dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:] & ~begins[1:]
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words, which: int = 0, at_once: int = 1 << 17) -> np.ndarray:
    """A 64-bit hash of every word's bytes; ``which`` picks one of two independent ones."""
    values = np.random.default_rng(which + 1).integers(1, 1 << 63, 256, dtype=np.uint64)
    out = np.empty(len(words.start), dtype=np.uint64)
    for i in range(0, len(out), at_once):
        start, end = words.start[i:i + at_once], words.end[i:i + at_once]
        out[i:i + at_once] = stretch_hashes(values[words.data[start[0]:end[-1]]], start - start[0], end - start[0], which)
    return out


def slices(batch: pa.RecordBatch, text: int, at_once: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``at_once`` bytes of its ``text`` column, whole rows each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes.astype(np.int64) + 16), 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + at_once)))
        yield batch.slice(at, upto - at)
        at = upto
