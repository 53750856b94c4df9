"""Tokenization, token files, packing and token counts."""

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import packing, rans, token_counts, token_files, tokens
from landfall.llm.storage import new_folder, read_range
from landfall.llm.tokens import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", " a", "a ", "a  b", "x\n  y", "don't  it's", "\xa0 b", "a \x01 b\x01c", "İ ΣA", "one two\nthree. " * 50,
         "<|endoftext|> is plain text here", "an" * 3000]


def tokenizer(name):
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(os.path.join(FOLDER, name))
    out.encode_special_tokens = True
    return out


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    ids, ends = Encoder(os.path.join(FOLDER, name)).encode(pa.array(TEXTS), 7)
    want = [e.ids + [7] for e in tokenizer(name).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    assert [a.tolist() for a in np.split(ids, ends[:-1])] == want


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 40)
    monkeypatch.setattr(tokens, "_OPEN", {})
    encoder, plain = Encoder(os.path.join(FOLDER, "byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]
    for size in (5, 20, 30, 5, 100, 10, 10, 10):
        text = " ".join(rng.choices(words[:12], k=size) + rng.choices(words, k=size))
        ids, _ = encoder.encode(pa.array([text]), 7)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids + [7]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 70_000])
def test_coded_ids_come_back(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = rans.Frequencies.of(ids)
    again = rans.Frequencies.from_bytes(table.to_bytes())
    assert (rans.decode(rans.encode(ids, table), n, again, again.slots()) == ids).all()


def test_token_files_hold_documents_in_order(corpus):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = corpus([(9 - i, t, "en", "a") for i, t in enumerate(TEXTS[:10])] + [(None, "no id", None, None)])
    rows = token_files.token_round_trip(docs, path).collect()
    want = {9 - i: (t or "") for i, t in enumerate(TEXTS[:10])} | {None: "no id"}
    at = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = tokenizer("byte_bpe_50k.json").encode(want.pop(r["doc_id"]), add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    assert not want
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])] == [None, *range(10)]


def test_a_damaged_block_is_noticed(corpus):
    docs = corpus(["some words here", "and some more"])
    manifest = token_files.write_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), new_folder(docs.sparkSession, "t"))
    row = manifest.first()
    assert zlib.crc32(read_range(row["path"], row["at"], row["coded"] + row["listed"])) == row["checksum"]
    wrong = manifest.withColumn("checksum", manifest["checksum"] + 1)
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_tokens(wrong).collect()


def test_no_documents_give_no_tokens(corpus):
    assert token_files.token_round_trip(corpus([]), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert packing.packed(corpus([]), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


def test_packing_places_every_token_once():
    lengths = np.random.default_rng(1).integers(1, 700, 300).tolist() + [5000, 64, 1]
    rows = packing.pack(lengths, 256)
    taken = [np.zeros(n, dtype=int) for n in lengths]
    sequences = {}
    for doc, start, n, sequence, offset in rows:
        taken[doc][start:start + n] += 1
        sequences.setdefault(sequence, []).append((offset, n))
    assert all((t == 1).all() for t in taken)
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 256 and at & (at - 1) == 0  # full or a power of two: nothing to pad


def test_packing_balances_attention_cost():
    lengths = [1000] * 8 + [24] * 320
    cost = {}
    for _, _, n, sequence, _ in packing.pack(lengths, 2048):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 2048
    full = sorted(cost.values())[-7:]
    assert full[-1] < 1.5 * full[0]


def test_packed_pieces_join_to_whole_documents(corpus):
    rows = packing.packed(corpus(TEXTS), os.path.join(FOLDER, "word_bpe_49k.json"), capacity=64).collect()
    for i, text in enumerate(TEXTS):
        parts = sorted((r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows if r["doc_id"] == i)
        want = tokenizer("word_bpe_49k.json").encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, p in parts for x in p] == want


def test_piece_counts_equal_a_unigram_tokenizer(corpus):
    from tokenizers import Tokenizer, models

    vocabulary = token_counts.ranked_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    texts = ["The quick brown fox", "naïve ☃☃ snowmen ☃", "一二三 mixed", None, "", " \n", "aaaa" * 40]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(corpus(texts), vocabulary).collect()}
    assert got == {i: sum(len(whole.encode("▁" + w).ids) for w in (t or "").split()) for i, t in enumerate(texts)}


def test_equal_scores_prefer_the_longer_last_piece():
    from tokenizers import Tokenizer, models

    vocabulary = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("abc", -3.0), ("c", -1.0), ("bc", -2.0)]
    counter = token_counts.PieceCounter(vocabulary)
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    for word in ("abc", "abab", "cab", "xxab", "axxb", "bcabc"):
        assert counter.count(word) == len(whole.encode(word).ids)


def test_byte_level_files_keep_spaces():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        assert json.load(f)["normalizer"] is None
