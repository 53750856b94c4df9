"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of labelled text. A new text is parsed greedily into
the longest phrases that occur there; it is in the language that needs the fewest phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as W

UNDETERMINED = "und"
MOST_CELLS = 1 << 22  # 16 MB for each language
BLOCK = 512
SHORT = 50  # characters; the phrases of a shorter text say little about it
FULL = 4_096  # characters of a sample that holds most short phrases of its language


@cache
def _letters() -> np.ndarray:
    """0 for every letter, 1 for every other character."""
    return np.array([not chr(c).isalpha() for c in range(0x110000)], dtype=np.uint8)


@dataclass
class Automaton:
    """Transitions of a suffix automaton: each state's first arc by itself, all arcs by sorted key.

    Where the alphabet is small enough, a table of states and codes answers at once.

    Codes of characters: 0 if no sample holds them, 1 for anything that is no letter, then one for each letter.
    """

    symbol: np.ndarray
    target: np.ndarray
    branches: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    codes: int
    table: np.ndarray | None = None

    def __post_init__(self):
        if len(self.symbol) * self.codes <= MOST_CELLS:
            self.table = np.zeros(len(self.symbol) * self.codes, dtype=np.int32)
            own = self.keys >= 0
            self.table[(self.keys[own] >> 32) * self.codes + (self.keys[own] & 0xFFFFFFFF)] = self.targets[own]

    def next(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states that follow by ``code``; 0 where there is none."""
        if self.table is not None:
            return self.table[state * self.codes + code]
        new = np.where(self.symbol[state] == code, self.target[state], 0)
        open_ = np.flatnonzero((new == 0) & self.branches[state])
        key = state[open_] << 32 | code[open_]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        new[open_] = np.where(self.keys[at] == key, self.targets[at], 0)
        return new


def suffix_automaton(codes: np.ndarray, alphabet: int) -> Automaton:
    """An automaton that accepts every substring of ``codes``, which are below ``alphabet``."""
    step, link, longest = [{}], [-1], [0]
    end = 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        longest.append(longest[end] + 1)
        at, end = end, new
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at < 0:
            continue
        other = step[at][c]
        if longest[other] != longest[at] + 1:
            copy = len(step)
            step.append(dict(step[other]))
            link.append(link[other])
            longest.append(longest[at] + 1)
            link[other] = copy
            while at >= 0 and step[at].get(c) == other:
                step[at][c] = copy
                at = link[at]
            other = copy
        link[new] = other
    arcs = sorted((state << 32 | c, to) for state, by in enumerate(step) for c, to in by.items())
    keys, targets = (np.array(x, dtype=np.int64) for x in zip(*arcs)) if arcs else (np.full(1, -1), np.zeros(1, dtype=np.int64))
    first = [next(iter(by.items()), (-1, 0)) for by in step]
    symbol, target = (np.array(x, dtype=np.int64) for x in zip(*first))
    return Automaton(symbol, target, np.array([len(by) > 1 for by in step]), keys, targets, alphabet)


@lru_cache(maxsize=1)
def _languages(samples: tuple[tuple[str, str], ...]) -> Languages:
    return Languages(dict(samples))


class Languages:
    """Suffix automata of several languages over one shared alphabet.

    Only the samples travel to the tasks; a Python worker builds the automata once.
    """

    def __reduce__(self):
        return _languages, (self.samples,)

    def __init__(self, samples: dict[str, str]):
        self.samples = tuple(sorted(samples.items()))
        self.names = sorted(samples)
        self.letters = sorted({c for t in samples.values() for c in t.lower() if c.isalpha()})
        self._codes: np.ndarray | None = None
        self.tables = [suffix_automaton(self.code(samples[n])[0], len(self.letters) + 2) for n in self.names]

    def code(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of a text with runs of non-letters as one, and which characters are letters."""
        if self._codes is None:
            self._codes = _letters().astype(np.int32)
            for i, c in enumerate(self.letters):
                self._codes[[ord(c), *(ord(u) for u in (c.upper(),) if len(u) == 1)]] = i + 2
        codes = self._codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        keep = np.ones(len(codes), dtype=bool)
        keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
        return codes[keep], codes != 1

    def phrases(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases (language x block) of the greedy parse of each block; blocks by falling length."""
        out = np.zeros((len(self.tables), len(starts)), dtype=np.int64)
        alive = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")
        state = np.zeros(out.shape, dtype=np.int64)
        for i, n in enumerate(alive):
            c = codes[starts[:n] + i].astype(np.int64)
            for k, table in enumerate(self.tables):
                new = table.next(state[k, :n], c)
                stuck = np.flatnonzero(new == 0)
                out[k, stuck] += state[k, stuck] > 0
                new[stuck] = table.next(np.zeros(len(stuck), dtype=np.int64), c[stuck])
                # A character that the sample lacks is a phrase by itself.
                out[k, stuck] += new[stuck] == 0
                state[k, :n] = new
        return out + (state > 0)

    def well_known(self) -> list[str]:
        """Languages whose samples are long enough to tell that a text is not in them."""
        return [name for name, sample in self.samples if len(sample) >= FULL]

    def predict(self, texts: list[str]) -> list[tuple[str, float, float]]:
        """(language, score, breaks) of each text.

        The score is the runner-up's share of extra phrases. Breaks are the places per character
        where one phrase ends and the next begins, 0 for texts of less than ``SHORT`` characters.
        """
        coded = [self.code(t) for t in texts]
        codes = np.concatenate([c for c, _ in coded]) if coded else np.empty(0, dtype=np.int32)
        sizes = np.array([len(c) for c, _ in coded], dtype=np.int64)
        blocks = -(-sizes // BLOCK)
        doc = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = (np.cumsum(sizes) - sizes)[doc] + nth * BLOCK
        lengths = np.minimum(BLOCK, sizes[doc] - nth * BLOCK)
        order = np.argsort(-lengths, kind="stable")
        found = self.phrases(codes, starts[order], lengths[order])
        total = np.array([np.bincount(doc[order], row, len(texts)) for row in found]).reshape(len(self.names), len(texts))
        ranked = np.sort(total, axis=0)
        second = ranked[1] if len(self.names) > 1 else 2 * ranked[0]
        score = (second - ranked[0]) / np.maximum(second, 1)
        breaks = np.where(sizes < SHORT, 0, (ranked[0] - blocks) / np.maximum(sizes, 1))
        return [(self.names[k], float(s), float(b)) if letters.any() else (UNDETERMINED, 0.0, 0.0)
                for k, s, b, (_, letters) in zip(total.argmin(axis=0), score, breaks, coded)]


def _sound(samples: dict[str, list[str]], most_breaks: float, sure: float) -> dict[str, list[str]]:
    """The samples without pieces that their language's other half speaks against."""
    halves = [Languages({k: "\n".join(v[i::2]) for k, v in samples.items() if v[i::2]}) for i in (1, 0)]
    known = set(halves[0].well_known()) & set(halves[1].well_known())
    out = {}
    for name, pieces in samples.items():
        judged = [halves[i % 2].predict([p])[0] for i, p in enumerate(pieces)] if name in known else []
        wrong = {i for i, (found, score, breaks) in enumerate(judged)
                 if len(pieces[i]) >= SHORT and found in known and (breaks > most_breaks or found != name and score >= sure)}
        out[name] = [p for i, p in enumerate(pieces) if i not in wrong] or pieces
    return out


def learn(docs: DataFrame, use: Column, chars: int = 16_384, pieces: int = 64,
          most_breaks: float | None = None, sure: float = 1.0) -> Languages | None:
    """Automata from a bounded sample of the labelled rows of ``docs`` for which ``use`` holds.

    Per language the sample is ``pieces`` documents picked by hash, ``chars / pieces``
    characters from each; more labelled text changes which documents are picked, not
    the size. None if no row has both a label and letters. With ``most_breaks``, pieces with more
    breaks than that, or in another language with a score of ``sure``, are left out (see ``predict``).
    """
    size = max(1, chars // pieces)
    labelled = docs.filter(use & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.xxhash64("doc_id", "text").alias("h"), F.substring("text", 1, size).alias("piece"))
    bucket = F.pmod(F.shiftright("h", 8), F.lit(pieces))
    picked = labelled.groupBy("lang", bucket.alias("bucket")).agg(F.min(F.struct("h", "piece")).alias("x"))
    samples: dict[str, list[str]] = {}
    for r in picked.select("lang", "bucket", "x.piece").orderBy("lang", "bucket").collect():
        samples.setdefault(r["lang"], []).append(r["piece"])
    if samples and most_breaks is not None:
        samples = _sound(samples, most_breaks, sure)
    return Languages({k: "\n".join(v) for k, v in samples.items()}) if samples else None


def identify(docs: DataFrame, languages: Languages | None, also: tuple[str, ...] = ()) -> DataFrame:
    """``docs``' doc_id (and columns ``also``) with lang_pred, score and breaks (see ``predict``).

    Only the text is looked at, all of it. A null text or one without letters is
    undetermined with score 0, as is any text when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # size set by the sample
    chosen = docs.select(*dict.fromkeys(["doc_id", *also, "text"]))
    place = chosen.columns.index("text")
    kept = [i for i, c in enumerate(chosen.columns) if c != "text" or "text" in also]
    names = [*(chosen.columns[i] for i in kept), "lang_pred", "score", "breaks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in batches:
            for piece in W.slices(b, place):
                texts = [t or "" for t in piece.column(place).to_pylist()]
                found = model.predict(texts) if model else [(UNDETERMINED, 0.0, 0.0)] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(i) for i in kept), pa.array([f[0] for f in found], pa.string()),
                     *(pa.array([f[i] for f in found], pa.float64()) for i in (1, 2))],
                    names)

    schema = chosen.select(*names[:-3]).withColumns({"lang_pred": F.lit("x"), "score": F.lit(0.0), "breaks": F.lit(0.0)}).schema
    return chosen.mapInArrow(run, schema)
