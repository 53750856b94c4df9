"""Spelling variants: words one edit apart, each led to the far more frequent word it stands for.

1. Words of all texts are counted.
2. Their hashes go into Bloom filters, one for each word length, with all bits of a word in one
   64-bit block. Their size is bounded, so every task gets them. Crowded filters let more edits
   through and change no result.
3. For every word, tasks hash each deletion of a letter and each replacement by a later letter of
   the alphabet, and probe the filter of the resulting length. Insertions and other replacements
   are the same pairs seen from the other word.
4. Edits that pass are joined with the words themselves, which leaves out false ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored
from landfall.llm.words import mix, powers

LETTERS = r"a-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
BITS_A_WORD = 20
MOST_BLOCKS = 1 << 22  # 32 MB of filters
LONGEST = 64  # words of this many letters or more share a filter
PLACES_AT_ONCE = 1 << 18


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) of all texts with their number ``n``.

    Words of fewer letters or occurrences are left out. Null texts hold no words.
    """
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"([{LETTERS}]{{{least_letters},}}+)"))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= least_count)


@dataclass
class Letters:
    """Code points of a batch of words in one array, with each word's place and hash."""

    code: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        size = np.array([len(w) for w in words], dtype=np.int64)
        code = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        return cls(code, np.cumsum(size) - size, size)

    def __post_init__(self):
        self.word = np.repeat(np.arange(len(self.size)), self.size)
        self.at = np.arange(len(self.code)) - self.start[self.word]
        self.value = _value(self.code)
        self.power = powers(BASE, int(self.size.max(initial=1)))[self.at]
        self.before = np.append(np.uint64(0), np.cumsum(self.value * self.power))

    def hashes(self) -> np.ndarray:
        return self.before[self.start + self.size] - self.before[self.start]


def _value(code: np.ndarray) -> np.ndarray:
    return mix(code.astype(np.uint64) + np.uint64(BASE))


@dataclass
class Filters:
    """Blocked Bloom filters of words, one for each word length, one after the other."""

    first: np.ndarray  # first block of each length's filter
    size: np.ndarray  # its number of blocks, a power of two; 0: no such words
    blocks: np.ndarray

    @classmethod
    def sized(cls, counts: dict[int, int]) -> Filters:
        """Empty filters for ``counts`` words of each length."""
        size = np.zeros(LONGEST + 2, dtype=np.int64)
        share = min(1.0, MOST_BLOCKS / 2 / max(1.0, sum(counts.values()) * BITS_A_WORD / 64))
        for length, n in counts.items():
            size[length] = 1 << int(np.ceil(np.log2(max(1, n * share * BITS_A_WORD / 64))))
        return cls(np.cumsum(size) - size, size, np.zeros(0, dtype=np.uint64))

    def places(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's block and the bits it sets there."""
        key, length = mix(hashes), np.minimum(length, LONGEST)
        block = self.first[length] + (key.view(np.int64) & (self.size[length] - 1))
        bits = np.zeros(len(key), dtype=np.uint64)
        for shift in (40, 46, 52, 58):
            bits |= np.uint64(1) << ((key >> np.uint64(shift)) & np.uint64(63))
        return block, bits

    def hold(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Places of the words that may be in the filters."""
        known = np.flatnonzero(self.size[np.minimum(length, LONGEST)] > 0)
        block, bits = self.places(hashes[known], length[known])
        return known[self.blocks[block] & bits == bits]


def _filled(words: DataFrame) -> tuple[Filters, np.ndarray]:
    """Filters of all words, and the letters that occur in them."""
    length = F.least(F.char_length("word"), F.lit(LONGEST))
    counts = {r["length"]: r["n"] for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    empty = Filters.sized(counts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            letters = Letters.of(b.column(0).to_pylist())
            block, bits = empty.places(letters.hashes(), letters.size)
            # Letters travel as negative blocks: there are few, and one pass finds both.
            code = np.unique(letters.code).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(block, -code)), pa.array(np.append(bits.view(np.int64), code * 0))], ["block", "bits"])

    found = words.select("word").mapInArrow(rows, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    block, bits = found.column("block").to_numpy(), found.column("bits").to_numpy().view(np.uint64)
    empty.blocks = np.zeros(int(empty.size.sum()), dtype=np.uint64)
    empty.blocks[block[block >= 0]] = bits[block >= 0]
    return empty, np.sort(-block[block < 0])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each once: word, n, other, other_n.

    ``words`` holds distinct words and their counts ``n``.
    """
    filters, alphabet = _filled(words)
    shared = words.sparkSession.sparkContext.broadcast(filters)
    values = _value(alphabet)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for b in batches:
            texts, n = b.column(0).to_pylist(), b.column(1)
            every = Letters.of(texts)
            whole = every.hashes()
            for low in range(0, len(every.code), PLACES_AT_ONCE):
                part = slice(low, low + PLACES_AT_ONCE)
                word, at, code, power = every.word[part], every.at[part], every.code[part], every.power[part]
                size, value = every.size[word], every.value[part]
                edits = []
                # Of equal neighbouring letters, only the last is deleted: the others give the same word.
                next_code = np.append(every.code, 0)[low + 1:low + 1 + len(code)]
                cut = np.flatnonzero((next_code != code) | (at == size - 1))
                left = every.before[low + cut] - every.before[every.start[word[cut]]]
                right = (whole[word[cut]] - left - value[cut] * power[cut]) * BASE_INVERSE
                edits += [(cut[i], "") for i in known.hold(left + right, size[cut] - 1).tolist()]
                for c, v in zip(alphabet.tolist(), values):
                    put = np.flatnonzero(code < c)
                    hashes = whole[word[put]] + (v - value[put]) * power[put]
                    edits += [(put[i], chr(c)) for i in known.hold(hashes, size[put]).tolist()]
                if edits:
                    of = [int(word[j]) for j, _ in edits]
                    other = [texts[w][:at[j]] + new + texts[w][at[j] + 1:] for w, (j, new) in zip(of, edits)]
                    yield pa.RecordBatch.from_arrays(
                        [b.column(0).take(pa.array(of)), n.take(pa.array(of)), pa.array(other, pa.string())], ["word", "n", "other"])

    maybe = words.select("word", "n").mapInArrow(probe, "word string, n long, other string")
    return maybe.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of ``words`` (word, n) with the form it stands for.

    Two words are near if one inserted, deleted or replaced code point turns one into the other.
    Returns word, form, root, n, n_near, form_n. form: the near word of largest n, ties to the
    smallest in code-point order, if its n is at least ``ratio`` times the word's own; else
    null. root: the end of the chain of forms, the word itself if it has none. n_near: how many near
    words there are. form_n: the form's n. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    words = stored(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    both = F.explode(F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("n"), "word").alias("near"))))
    best = pairs.select(both.alias("p")).select("p.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    led = -F.col("near.n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("near.word")).alias("form"), F.when(led, -F.col("near.n")).alias("form_n")), "word-forms")

    # Every round doubles the steps taken; counts grow by ``ratio`` with each step, so rounds are few.
    ends = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if ends.filter("next IS NOT NULL").isEmpty():
            break
        ends = ends.drop("next")
    return formed.join(ends.drop("next"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
