"""Removal of earlier copies against a plain scan of all strings."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import suffixes


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_array_equals_a_plain_sort(letters):
    rng = random.Random(letters)
    for n in [*range(12), 100, 101, 102, 700]:
        s = np.array([rng.randint(1, letters) for _ in range(n)], dtype=np.int64)
        assert suffixes.suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def plain(rows, size):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - size + 1):
            key = t[at:at + size]
            first[key] = min(first.get(key, (i, at)), (i, at))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for at in range(len(t) - size + 1):
            if first[t[at:at + size]] < (i, at):
                gone[at:at + size] = True
        starts = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, len(t), int(gone.sum()), starts, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def rows():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefé \n", k=n))
    passages = [text(n) for n in (60, 99, 100, 130, 400)]
    out = [text(500)]
    for i in range(60):
        out.append(text(rng.randint(0, 90)).join(rng.choices(passages + [out[0][50:300]], k=3)) + text(5))
    out += [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, out[5], out[5], out[0] * 3]
    ids = rng.sample(range(1000), len(out))
    return [(i - 500, t) for i, t in zip(ids, out)]


@pytest.mark.parametrize(["at_once", "sorted_at_once"], [(suffixes.BYTES_AT_ONCE, suffixes.SORTED_AT_ONCE), (333, 1 << 20), (5000, 2000), (700, 1)])
def test_copies_equal_a_plain_scan(corpus, monkeypatch, at_once, sorted_at_once):
    monkeypatch.setattr(suffixes, "BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(suffixes, "SORTED_AT_ONCE", sorted_at_once)
    docs = corpus([(i, t, "en", "a") for i, t in rows()]).withColumn("_runs2", F.lit("mine"))
    out = suffixes.remove_copies(docs, 100)
    assert out.columns == [*docs.columns, "kept", "n_bytes", "n_removed", "spans"]
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], len(r["spans"]), bytes(r["kept"])) for r in out.collect())
    assert got == plain(rows(), 100)


def test_null_ids_and_repeated_rows(corpus):
    text = "".join(random.Random(1).choices("abcdef", k=150))
    docs = corpus([(None, text, "en", "a"), (3, text, "en", "a"), (3, text, "en", "a"), (7, text[:120], "en", "a")])
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in suffixes.remove_copies(docs).collect()) == [(0, 0), (3, 150), (3, 150), (7, 120)]
    twice = docs.filter("doc_id = 3")
    assert [r["n_removed"] for r in suffixes.remove_copies(twice).collect()] == [0, 0]
    assert suffixes.remove_copies(docs.limit(0)).count() == 0
