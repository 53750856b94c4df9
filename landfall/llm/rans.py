"""Static range asymmetric numeral system (rANS) for arrays of token ids.

Symbols are dealt round-robin to interleaved lanes, each with its own 64-bit state,
so both directions work on whole lanes at a time. A frequency table is shared by all
blocks of a file; a block can be decoded on its own from its final lane states.
"""

from __future__ import annotations

import zlib

import numpy as np

BITS = 20  # frequencies sum to 2**BITS
LANES = 1024
LOW = np.uint64(1 << 31)


class Frequencies:
    """Symbol frequencies scaled to 2**BITS, each symbol present at least once."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray):
        self.symbols, self.freqs = symbols.astype(np.uint32), freqs.astype(np.uint32)
        self.starts = np.cumsum(self.freqs, dtype=np.uint64) - self.freqs

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        symbols, counts = np.unique(ids, return_counts=True)
        if len(symbols) > 1 << (BITS - 1):
            raise ValueError(f"more than {1 << (BITS - 1)} different ids in one file")
        if not len(symbols):
            return cls(symbols, counts)
        spare = (1 << BITS) - len(symbols)
        freqs = 1 + np.floor(counts / counts.sum() * spare).astype(np.int64)
        freqs[np.argmax(counts)] += (1 << BITS) - freqs.sum()
        return cls(symbols, freqs)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.symbols, prepend=np.uint32(0)), self.freqs]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        steps, freqs = np.split(np.frombuffer(zlib.decompress(data), dtype="<u4"), 2)
        return cls(np.cumsum(steps, dtype=np.uint32), freqs)

    def slots(self) -> np.ndarray:
        """For each of the 2**BITS slots, the index of its symbol."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.freqs)


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """One block: lane states, then 32-bit words in the order the decoder reads them."""
    index = np.searchsorted(table.symbols, ids)
    freq, start = table.freqs[index].astype(np.uint64), table.starts[index]
    state = np.full(LANES, LOW, dtype=np.uint64)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
        f, s = freq[at:at + LANES], start[at:at + LANES]
        x = state[:len(f)]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[:len(f)] = (whole << np.uint64(BITS)) + (x - whole * f) + s
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode(data: bytes, n: int, table: Frequencies, slots: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; ``slots`` is ``table.slots()``."""
    state = np.frombuffer(data, dtype="<u8", count=LANES).copy()
    words, read = np.frombuffer(data, dtype="<u4", offset=8 * LANES), 0
    freqs, starts = table.freqs.astype(np.uint64), table.starts
    out = np.empty(n, dtype=np.uint32)
    for at in range(0, n, LANES):
        x = state[:min(LANES, n - at)]
        slot = x & np.uint64((1 << BITS) - 1)
        index = slots[slot]
        out[at:at + LANES] = index
        x = freqs[index] * (x >> np.uint64(BITS)) + slot - starts[index]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << np.uint64(32) | words[read:read + len(short)]
        read += len(short)
        state[:len(x)] = x
    if read != len(words) or (state != LOW).any():
        raise ValueError("block does not end where its states say")
    return table.symbols[out]
