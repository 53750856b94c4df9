"""Mixing, archives, vector search and the whole pipeline."""

import math
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import mixing, vectors, warc
from landfall.llm.storage import filesystem, new_folder, share_package
from landfall.llm.words import WORD


def n_words():
    return F.regexp_count("text", F.lit(WORD))


def test_excess_is_shared_again_by_weight():
    assert mixing.water_fill([100, 100, 100], [3, 1, 2], 300, 2) == [150, 50, 100]
    assert mixing.water_fill([10, 100, 100], [3, 1, 2], 315, 2) == [20, pytest.approx(295 / 3), pytest.approx(590 / 3)]
    assert mixing.water_fill([10, 10], [1, 1], 100, 2) == [20, 20]
    assert mixing.water_fill([0, 10], [1, 1], 15, 2) == [0, 15]


def test_schedule_numbers_each_sources_slots(spark):
    share_package(spark)
    slots = [70_000, 1, 0, 35_000, 12_345]
    rows = mixing.schedule(spark, slots).toPandas().sort_values("slot")
    for i, n in enumerate(slots):
        assert sorted(rows[rows.source_no == i].nth) == list(range(n))
    ends_empty = mixing.schedule(spark, [5, 3, 0]).toPandas()
    assert sorted(zip(ends_empty.source_no, ends_empty.nth)) == [(0, n) for n in range(5)] + [(1, n) for n in range(3)]
    half = rows.iloc[:len(rows) // 2].source_no.value_counts()
    assert abs(half[0] - 35_000) < 10 and abs(half[3] - 17_500) < 10


def test_sources_reach_their_targets(corpus):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(0, 40)), None, rng.choice([None, "a", "b", "é"])) for i in range(300)] + [(None, "x y", None, "a")] * 2
    docs, pieces = mixing.mix(corpus(rows), n_words(), block=8)
    docs, pieces = docs.collect(), pieces.collect()
    assert len(docs) == len(rows)
    taken, target, by_place = defaultdict(int), {}, {(d["source_no"], d["start"]): d for d in docs if d["size"]}
    each = defaultdict(int)
    for p in pieces:
        taken[p["source_no"]] += p["to_word"] - p["from_word"]
        each[p["source_no"], p["start"]] += p["to_word"] - p["from_word"]
    for d in docs:
        target[d["source_no"]] = d["target"]
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())
    assert all(n <= 2 * by_place[k]["size"] for k, n in each.items())


def test_mixed_documents_keep_their_columns(corpus):
    rows = [(i, f"text  number {i}\nof source", "en", "a" if i % 3 else "b") for i in range(30)]
    docs = corpus(rows).withColumn("start", F.lit("mine"))
    out = mixing.mixed(docs, n_words(), block=4)
    assert out.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    got = out.collect()
    assert sum(texts[r["doc_id"]] == r["text"] for r in got) >= len(got) - 3
    assert abs(sum(len(r["text"].split()) for r in got) - 1.5 * 150) <= 1
    assert mixing.mixed(corpus([]), n_words()).count() == 0
    assert mixing.mixed(corpus([None, ""]), n_words()).count() == 0


def test_mixed_documents_come_in_the_order_of_the_mix(corpus):
    rng = random.Random(8)
    docs = corpus([(i, " ".join("w" * rng.randint(1, 30)), "en", rng.choice("abc")) for i in range(200)])
    _, pieces = mixing.mix(docs, n_words(), block=8)
    first = {}
    for p in pieces.collect():
        key = p["doc_id"], p["pass"]
        first[key] = min(first.get(key, (math.inf,)), (p["slot"], p["start"]))
    got = [r["doc_id"] for r in mixing.mixed(docs, n_words(), block=8).collect()]
    assert got == [doc for doc, _ in sorted(first, key=first.get)]


@pytest.fixture
def pages(spark):
    share_package(spark)
    rows = [(5, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (9, None, "<p>é</p>"), (3, "http://a/3", None), (4, "x y", ""),
            (7, "http://a/7", "line\r\n\r\nWARC/1.1\r\n\r\n"), (None, "http://a/8", "no id")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_come_back(pages):
    got = {r["page_id"]: r for r in warc.archive_round_trip(pages).collect()}
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        2: (9, "response", None), 5: (9, "revisit", 2), 9: (9, "revisit", 2), 3: (0, "response", None), 4: (0, "revisit", 3),
        7: (20, "response", None), None: (5, "response", None)}
    assert got[3]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_records_of_a_long_archive_are_read_in_one_pass():
    # Made up: 64 times the records take about 64 times as long, not 4,096 times.
    payload = bytes(np.random.default_rng(1).integers(0, 256, 3000, dtype=np.uint8))
    one = b"".join(warc.record(i, "http://a/", payload, None) for i in range(100))

    def seconds(data):
        started = time.perf_counter()
        assert all(block == payload for _, block in warc.records(data))
        return time.perf_counter() - started

    assert seconds(64 * one) < 64 * 5 * max(seconds(one), 0.005)
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.records(one[:-5]))


def test_short_payloads_are_never_revisits_and_files_roll(pages):
    folder = new_folder(pages.sparkSession, "archives")
    manifest = warc.write_archives(pages, folder, revisit_bytes=5, file_bytes=1).collect()
    assert all(r["records"] == 1 for r in manifest) and len(manifest) == 7
    kinds = []
    for r in manifest:
        fs, path = filesystem(r["path"])
        with fs.open_input_file(path) as f:
            data = f.read()
        assert len(data) == r["bytes"]
        kinds += [h["WARC-Type"] for h, _ in warc.records(data)]
    assert sorted(kinds) == ["response"] * 5 + ["revisit"] * 2
    fs, base = filesystem(folder)
    assert not [n for n in os.listdir(base) if ".gz." in n]  # no drafts left


def test_nearest_vectors_equal_a_full_scan(spark):
    share_package(spark)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)] + [(400 + i, [0.5] * 8) for i in range(20)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [math.nan] * 8), (1004, [math.inf] * 8), (None, [1.0] * 8), (1010, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in vectors.search(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    want = []
    for q in range(0, 420, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want
    assert vectors.search(table.limit(0), F.lit(True)).count() == 0


def test_cells_bound_every_score():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(300, 16)) * np.exp(rng.uniform(0, 30, size=(300, 1))))
    rows[:3] = [[0] * 16, [-128] * 16, [127] * 16]
    queries = np.floor(rng.normal(size=(20, 16)) * 500)
    lower, upper = vectors.score_bounds(queries, *vectors.to_cells(rows))
    scores, slack = queries @ rows.T, 1e-12 * (np.abs(queries) @ np.abs(rows).T)
    assert (lower <= scores + slack).all() and (scores <= upper + slack).all()
    small = np.floor(rng.normal(size=(50, 16)) * 20)
    assert all((bound == queries @ small.T).all() for bound in vectors.score_bounds(queries, *vectors.to_cells(small)))


def test_repeated_vectors_and_ids_keep_their_ranks(spark):
    share_package(spark)
    rows = [(i % 40, [1.0, 0.5]) for i in range(60)] + [(100 + i, [0.5, 0.25 * (i % 3)]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in vectors.search(table, F.col("vec_id").isin(0, 5, 129), k=4).orderBy("query_id", "rank").collect()]
    want = []
    for q in (0, 5, 129):
        own = next(v for i, v in rows if i == q)
        scores = sorted((-int(sum(1024 * a * 1024 * b for a, b in zip(own, v))), i) for i, v in rows if i != q)[:4]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want


def test_noise_is_dropped_and_wrong_labels_are_mended(spark, data_root):
    docs = share_package(spark).read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    rng = random.Random(9)
    # Made up for the test: random letters, and a label that no document with this text has.
    noise = [(-i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), rng.choice(["en", None]), "a") for i in range(1, 21)]
    long = docs.filter("lang = 'de' and length(text) > 2000").orderBy("doc_id").limit(5)
    wrong = long.withColumns({"doc_id": F.col("doc_id") + 1_000_000, "lang": F.lit("en")})
    both = docs.unionByName(spark.createDataFrame(noise, docs.schema)).unionByName(wrong)
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_languages(spark, both, "").select("doc_id", "lang").collect()}
    clean = {r["doc_id"]: r["lang"] for r in docs.filter(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang").collect()}
    assert {i for i in got if i < 1_000_000} == set(clean)
    assert all(got[i] == lang for i, lang in clean.items() if lang)
    assert [lang for i, lang in got.items() if i >= 1_000_000] == ["de"] * 5


def test_pipeline_on_odd_rows(spark, corpus):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("etaoins", k=rng.randint(2, 7))) for _ in range(n))
    clean = [(i, text(40), "en", rng.choice("ab")) for i in range(30)]
    passage = text(60)
    rows = clean + [(100, None, "en", "a"), (101, "12 34", "en", None), (102, clean[3][1] + " more", None, "a"), clean[4],
                    (103, passage + " " + text(30), "en", "b"), (104, text(30) + "\n" + passage, "en", "b"), (None, text(30), None, None)]
    docs = corpus(rows).withColumns({"n_chars": F.char_length("text").cast("long"), "Score": F.lit("extra"), "k": F.lit(0), "_id": F.lit(1), "n_words": F.lit("mine"), "factors": F.col("doc_id")})
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "").cache()
        if name != "packing":
            assert out.columns == docs.columns
            assert all(r["n_words"] == "mine" and r["factors"] == r["doc_id"] and r["_id"] == 1 for r in out.collect())
        seen.append({r["doc_id"] for r in out.select("doc_id").collect()})
        empty = stage(spark, docs.limit(0), "")
        assert empty.count() == 0
        docs = out
    languages, near, cut, _, packed = seen
    everyone = {r[0] for r in rows}
    assert languages == everyone - {100, 101}
    assert near == languages - {102}
    assert cut == near
    assert packed <= near
