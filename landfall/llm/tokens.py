"""Encoding whole texts with a tokenizer file, a batch at a time.

Natural text repeats its words, so the words of a batch are reduced to distinct
ones first; only those not met before go through the tokenizer. Texts are cut
before a space that is followed by other text. No tokenizer rule of the supported
kinds looks across such a cut, so the pieces' ids joined equal the whole text's.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 4 << 20
WORDS_KEPT = 500_000
MARK = "\x01"
# A space within a run of white space: such texts are encoded whole.
RUN = r"[\s\x0b\x{85}\p{Z}] ([\s\x0b\x{85}\p{Z}]|$)"


class _Words:
    """Ids of the words met so far, as one long array; when it is full, words met once are forgotten."""

    def __init__(self, definition: str, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = keeps_space
        # What tells a word's first id when many words are encoded as one text: the space
        # that each word starts with, or a control character set between the words.
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if keeps_space:
            self.opens[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
        else:
            self.opens[self.whole([MARK])[0]] = True
        self.number: dict[str, int] = {}
        self.ids = np.empty(1 << 20, dtype=np.uint32)
        self.start = np.zeros(WORDS_KEPT + 2, dtype=np.int64)
        self.uses = np.zeros(len(self.start), dtype=np.int64)

    def forget(self) -> None:
        """Keep words used more than once since the last time, at most half as many as there is room for."""
        uses = self.uses[:len(self.number)]
        kept = np.flatnonzero(uses > 1)
        kept = np.sort(kept[np.argsort(-uses[kept], kind="stable")[:WORDS_KEPT // 2]])
        words = list(self.number)
        self.number = {words[i]: n for n, i in enumerate(kept.tolist())}
        first, size = self.start[kept], self.start[kept + 1] - self.start[kept]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        self.ids[:total] = self.ids[np.repeat(first - ends + size, size) + np.arange(total)]
        self.start[1:len(kept) + 1] = ends
        self.uses[:] = 0
        self.uses[:len(kept)] = 1

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words that hold no white space but a leading space."""
        parts = [words[i:i + 256] for i in range(0, len(words), 256)]
        texts = ["".join(p) if self.keeps_space else f"{MARK} " + f" {MARK} ".join(p) for p in parts]
        ids = np.concatenate([np.array(i, dtype=np.uint32) for i in self.whole(texts)])
        first = self.opens[ids]
        lengths = np.diff(np.append(np.flatnonzero(first), len(ids)))
        return (ids, lengths) if self.keeps_space else (ids[~first], lengths - 1)

    def add(self, new: list[str]) -> None:
        # Texts are split at spaces, so a word holds no space but the one it may start with.
        simple = [w for w in new if w.isprintable() and (w[:1] == " " and w != " " if self.keeps_space else w)]
        met = set(simple)
        other = [w for w in new if w not in met]
        for words, coded in ((simple, self.joined), (other, None)):
            if not words:
                continue
            if coded:
                ids, lengths = coded(words)
            else:
                each = self.whole(words)
                ids, lengths = np.array([x for e in each for x in e], dtype=np.uint32), np.array([len(e) for e in each])
            n, first = len(self.number), int(self.start[len(self.number)])
            ends = first + np.cumsum(lengths)
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[first:ends[-1]] = ids
            self.start[n + 1:n + 1 + len(words)] = ends
            self.number.update(zip(words, range(n, n + len(words))))

    def numbers(self, words: list[str]) -> np.ndarray:
        """The place of each word in the table of known words."""
        new = list(dict.fromkeys(filterfalse(self.number.__contains__, words)))
        if len(self.number) + len(new) > WORDS_KEPT:
            self.forget()
            new = list(dict.fromkeys(filterfalse(self.number.__contains__, words)))
            more = len(self.number) + len(new) + 1 - len(self.start)
            if more > 0:
                self.start, self.uses = np.pad(self.start, (0, more)), np.pad(self.uses, (0, more))
        if new:
            self.add(new)
        found = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        self.uses[found] += 1
        return found


# Python workers are reused, so the words met in one task serve the next.
_OPEN: dict[int, _Words] = {}


class Encoder:
    """A tokenizer that travels to the tasks as the text of its file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.definition = f.read()
        # Tokenizers that keep white space give a word's ids together with the space before it.
        self.keeps_space = json.loads(self.definition).get("normalizer") is None

    def words(self) -> _Words:
        key = hash(self.definition)
        if key not in _OPEN:
            _OPEN[key] = _Words(self.definition, self.keeps_space)
        return _OPEN[key]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and where each text ends."""
        known = self.words()
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = np.empty(0, dtype=np.int64)
        if self.keeps_space:
            odd = np.flatnonzero(pc.match_substring_regex(texts, RUN).to_numpy(zero_copy_only=False))
        plain = pc.if_else(pa.array(np.isin(np.arange(len(texts)), odd)), "", texts) if len(odd) else texts
        pieces = pc.split_pattern(plain, " ")
        bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        code, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.keeps_space:
            # The first piece of a text has no space before it.
            heads = [words[c] for c in code[bounds[:-1]]]
            number = known.numbers([" " + w for w in words] + heads)
            chosen = number[code]
            chosen[bounds[:-1]] = number[len(words):]
        else:
            chosen = known.numbers(words)[code]
        table, begin = known.ids, known.start[chosen]
        size = known.start[chosen + 1] - begin
        if len(odd):
            each = known.whole([texts[int(i)].as_py() for i in odd])
            lengths = np.array([len(e) for e in each])
            begin[bounds[odd]], size[bounds[odd]] = len(table) + np.cumsum(lengths) - lengths, lengths
            table = np.concatenate([table, np.array([x for e in each for x in e], dtype=np.uint32)])
        until = np.cumsum(size)
        ends = np.concatenate([[0], until])[bounds[1:]]
        ids = table[np.repeat(begin - until + size, size) + np.arange(int(until[-1]) if len(until) else 0)]
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)

    def batches(self, doc_ids: pa.Array, texts: pa.Array, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """(doc_ids, ids, ends) for slices of a few megabytes of text each."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES_AT_ONCE)))
            yield doc_ids.slice(at, upto - at), *self.encode(texts.slice(at, upto - at), end_id)
            at = upto
