"""Repeated passages, near duplicates, quality rules and languages, against plain versions."""

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from landfall.llm import language, lines, similar, substrings
from landfall.llm.components import components
from landfall.llm.storage import share_package


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def copies(seed, n=60):
    """Made-up texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    passage = sentence(rng, 40)
    texts = [None, "", " \t\n", "word", "word", "Word", "two words", passage, passage]
    for _ in range(n):
        text = sentence(rng, rng.randint(5, 120))
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 3])):
            words = text.split(" ")
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 99))
            texts.append(rng.choice(["", "  "]) + rng.choice([" ", "\n"]).join(words))
        if rng.random() < 0.2:
            texts.append(sentence(rng, 5) + "\n" + passage + "\n" + text[:50])
    return texts


@pytest.mark.parametrize("size", [9, 35])
def test_repeated_windows_are_removed(corpus, size):
    texts = copies(size) + ["na " * 100]  # one text that repeats itself
    rows = {r["doc_id"]: r for r in substrings.remove_repeats(corpus(texts), size).collect()}
    for i, (text, kept) in enumerate(zip(texts, plain.kept_words(texts, size))):
        assert plain.words(rows[i]["text"]) == kept
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(plain.words(text)), len(plain.words(text)) - len(kept))
        if len(kept) == len(plain.words(text)):
            assert rows[i]["text"] == text and not rows[i]["factors"]


def test_other_columns_pass_through_removal(corpus):
    docs = corpus(["a b c"]).withColumns({"factors": F.lit("x"), "w": F.lit(1), "version": F.lit(2)})
    row = substrings.remove_repeats(docs, 9).first()
    assert (row["w"], row["version"], row["factors"]) == (1, 2, [])
    assert substrings.remove_repeats(corpus([]), 9).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_groups_equal_those_of_all_pairs(corpus, size, percent):
    texts = copies(100 * size)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(corpus(texts), size, percent).collect()}
    assert got == plain.groups(list(enumerate(texts)), size, percent)


def test_sets_differ_in_no_fewer_shingles_than_parity_bits():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.unique(np.append(shared[:n], rng.integers(0, 2**64, more, dtype=np.uint64))) for n, more in [(60, 0), (60, 0), (58, 3), (0, 0), (9, 400)]]
    doc = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    bits = np.stack(similar.parities(doc, np.concatenate(sets), len(sets)), axis=1).view(np.uint64)
    for x, a in zip(sets, bits):
        for y, b in zip(sets, bits):
            assert int(np.bitwise_count(a ^ b).sum()) <= len(np.setxor1d(x, y))


def test_a_large_group_of_near_copies_is_linked_as_by_all_pairs(corpus):
    rng = random.Random(5)
    base, texts = sentence(rng, 80).split(" "), []
    for _ in range(250):
        words = base[:]
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    got = {r["doc_id"]: r["component_id"] for r in similar.similar_groups(corpus(texts), 4, 85).collect()}
    assert got == {i: g for i, (_, g) in plain.groups(list(enumerate(texts)), 4, 85).items()}


def test_one_document_of_each_group_stays(corpus):
    base = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(4, base, "en", "a"), (3, base + " x", "en", "a"), (3, base + " x", "en", "a"), (8, None, "en", "a"), (9, "", None, None),
            (None, "nobody gave this text an id at all", "en", "a"), (None, base, "en", "a")]
    left = similar.one_of_each(corpus(rows), 5, 80).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in left) == [(False, 3), (False, 8), (False, 9), (True, 0)]
    assert similar.one_of_each(corpus([]), 5, 80).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | {90: 90, 100: 90}


def test_text_measures(corpus):
    texts = copies(3) + ["a b c d e\na b c d e\n\n a b c d e", "# $ % é ü\n\nx\nx\n x\n", "\n\n", "é" * 50]
    rows = {r["doc_id"]: r for r in lines.judge(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][c] for c in lines.COUNTS) == plain.measures(text)
        n, _, _, _, repeated = plain.measures(text)
        assert rows[i]["base_failed"] == (n < 10 or 100 * repeated > 20 * n)


def test_lines_common_on_a_host_count_against_its_documents(corpus):
    rng = random.Random(2)
    notice = "all rights reserved by the owners of this made up notice line"
    rows = [(i, sentence(rng, 30) + "\n" + notice, "en", "a") for i in range(12)]
    rows += [(20, "short text of ten words or more than ten words\n" + notice.upper(), "en", "a"), (21, notice + "\n" + notice[:20], "en", "b")]
    rows += [(30 + i, notice, "en", "a") for i in range(2)] + [(None, sentence(rng, 20), None, None)]
    got = {r["doc_id"]: (r["lost_words"], r["kept"]) for r in lines.judge(corpus(rows), max_docs=10).collect()}
    assert all(got[i] == (12, True) for i in range(12))
    assert got[20] == (12, False) and got[21] == (0, True) and got[30] == got[31] == (12, False) and got[None] == (0, True)


@pytest.mark.parametrize("times", [1, 4])
def test_a_common_line_is_found_on_small_and_large_hosts(corpus, times):
    rng = random.Random(6)
    notice = "this made up notice stands below many pages of one host and says nothing new"
    rare = "this made up remark stands below a few pages"
    texts = []
    for _ in range(times):
        texts += [sentence(rng, 30) for _ in range(85)] + [sentence(rng, 12) + "\n" + notice for _ in range(12)]
        texts += [sentence(rng, 5) + "\n" + rare for _ in range(3)]
    got = {r["doc_id"]: (r["lost_words"], r["kept"]) for r in lines.judge(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ((15, False) if notice in text else (0, True))


def test_common_lines_decide_on_a_whole_table(spark, data_root):
    docs = share_package(spark).read.parquet(f"{data_root}/sf0.1/documents.parquet")
    got = lines.judge(docs).filter("not base_failed")
    n, clean, rejected = got.agg(F.count("*"), F.count_if(F.expr("lost_words = 0 and kept")), F.count_if(~F.col("kept"))).first()
    assert 0 < rejected < n / 100
    assert clean > 0.8 * n


def test_common_lines_are_taken_out_of_texts(corpus):
    notice = "made up notice  of this host"
    own = [f"own line {i}\n\n  second\tline {i} " for i in range(8)]
    rows = [(i, f"{t}\n{notice}", "en", "a") for i, t in enumerate(own)]
    rows += [(8, f"{notice.upper()}\r\nlast\n made up notice of this host", "en", "a"), (9, notice, None, "a"), (9, notice, None, "b"),
             (None, None, None, "a"), (10, "", None, None), (11, "\n", None, "a")]
    docs = corpus(rows).withColumn("row", F.lit("mine"))
    got = lines.without_common_lines(docs)
    assert got.columns == docs.columns
    want = [*enumerate(own), (8, "last"), (9, ""), (9, notice), (None, None), (10, ""), (11, "\n")]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)
    assert lines.without_common_lines(corpus([])).count() == 0


def test_held_out_languages_are_found(corpus):
    rng = random.Random(4)
    letters = {"xx": "abcde", "yy": "cdefgh", "zz": "áéíou"}  # made-up languages
    rows = [(i, sentence(rng, 60, letters[k]), k if i % 2 else None, None) for i, k in enumerate(rng.choices(list(letters), k=90))]
    truth = {i: next(k for k, v in letters.items() if set(t) <= set(v + " ")) for i, t, _, _ in rows if len(set(t)) > 5}
    docs = corpus([*rows, (200, None, "xx", None), (201, "123 ... !", "xx", None), (None, "", None, None)])
    model = language.learn(docs, F.col("doc_id") < 45)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()}
    assert np.mean([got[i][0] == k for i, k in truth.items()]) > 0.95
    assert got[200] == got[201] == got[None] == ("und", 0.0)
    assert all(0 <= s <= 1 for _, s in got.values())


def test_every_letter_of_a_large_alphabet_counts():
    # Made up: two languages of 1,500 letters each, with the same letters in another order.
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 1500)]
    rng = random.Random(6)
    texts = {}
    for name in ("one", "two"):
        words = ["".join(rng.sample(letters, 3)) for _ in range(800)]
        texts[name] = lambda words=words: " ".join(rng.choices(words, k=400))
    known = language.Languages({name: text() * 3 for name, text in texts.items()})
    assert [known.predict([text()])[0][0] for text in texts.values() for _ in range(5)] == ["one"] * 5 + ["two"] * 5


def test_nothing_learned_leaves_texts_undetermined(corpus):
    docs = corpus([(1, "text", None, None)])
    assert language.identify(docs, language.learn(docs, F.lit(True))).first()["lang_pred"] == "und"


def test_phrases_are_longest_matches():
    model = language.Languages({"a": "abcabd", "b": "xyz"})
    text = "abdabcxab"

    def phrases(sample, rest):
        n = 0
        while rest:
            size = max([k for k in range(1, len(rest) + 1) if rest[:k] in sample], default=1)
            rest, n = rest[size:], n + 1
        return n

    codes, _ = model.code(text)
    found = model.phrases(codes, np.array([0]), np.array([len(codes)]))[:, 0].tolist()
    assert found == [phrases("abcabd", text), phrases("xyz", text)]
