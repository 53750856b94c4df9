"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character. A
Viterbi pass carries only the best score and its number of pieces, so no path is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
WORDS_KEPT = 500_000


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with scores from their ranks.

    Merge-based models rank pieces but give them no probability; by Zipf's law the piece
    of rank r has probability 1 / (r * ln(n)).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(p, -math.log((r + 1) * math.log(len(pieces)))) for r, p in enumerate(pieces)]


class PieceCounter:
    """Counts a word's pieces on its best path.

    Ties follow the usual unigram tokenizers: of equal scores the longer last piece wins,
    and neighbouring unknown characters are one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        n = len(word)
        best, pieces, strange = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        single = [False] * (n + 1)
        done = 0  # best[0..done] are final

        def close(upto: int) -> None:
            """Settle ends up to ``upto``, where a character may be unknown."""
            nonlocal done
            for end in range(done + 1, upto + 1):
                if not single[end] and best[end - 1] + self.unknown > best[end]:
                    best[end], strange[end] = best[end - 1] + self.unknown, True
                    pieces[end] = pieces[end - 1] + (not strange[end - 1])
            done = max(done, upto)

        # Matches come by end, the longest first, so a later one must be strictly better.
        for last, (size, score) in self.automaton.iter(word):
            if last > done:
                close(last)
            end = last + 1
            score += best[end - size]
            if score > best[end]:
                best[end], pieces[end] = score, pieces[end - size] + 1
            if size == 1:
                single[end] = True
        close(n)
        return pieces[n]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs`` (doc_id, text).

    Each word is counted with a space mark before it, as tokenizers that split on white space do.
    Words repeat, so a task counts each distinct word once. A null or empty text has 0
    tokens; null ids and repeated rows are counted like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # fixed by the model, not by the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(shared.value), {}
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            words = pc.split_pattern_regex(texts, r"[ \t-\r]+")
            at = words.offsets.to_numpy() - words.offsets[0].as_py()
            coded = words.flatten().dictionary_encode()
            if len(known) > WORDS_KEPT:
                known.clear()
            distinct = coded.dictionary.to_pylist()
            for w in distinct:
                if w not in known:
                    known[w] = counter.count(SPACE + w) if w else 0
            each = np.array([known[w] for w in distinct], dtype=np.int64)[coded.indices.to_numpy()]
            sums = np.concatenate([[0], np.cumsum(each)])[at].astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(np.diff(sums))], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
