"""Winnowed fingerprints against a plain version over small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventhouse.llm import winnow


def hashes(spark, groups):
    df = spark.createDataFrame([(g,) for g in groups], "g array<string>")
    k = max(map(len, groups))
    h = df.select("g", F.transform("g", lambda w: F.xxhash64(w)).alias("h"))
    return {tuple(r.g): r.x for r in h.select("g", F.xxhash64(*(F.get("h", F.lit(i)) for i in range(k))).alias("x")).collect()}


def test_fingerprints_match_a_plain_version(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", " two words ", "a b c", "same " * 40, *(" \n".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(30)),
             "wörd " * 20000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, words int")
    got = {r.doc_id: [tuple(x) for x in r.fingerprint] for r in winnow.with_fingerprint(docs).collect()}
    grams = {i: [tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))] if w else [] for i, t in enumerate(texts) for w in [(t or "").split()]}
    by_gram = hashes(spark, [["x", "x", "x"], *map(list, {g for gs in grams.values() for g in gs})])
    for i, gs in grams.items():
        h = [by_gram[g] for g in gs]
        chosen = {}
        for start in range(max(1, len(h) - 3)) if h else []:
            window = range(start, min(start + 4, len(h)))
            best = min(window, key=lambda j: (h[j] >> 32, -j))
            chosen[best] = h[best]
        assert got[i] == [(v, p) for p, v in chosen.items()], texts[i] and texts[i][:50]


def test_a_shared_run_of_words_is_always_found(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    shared = [word() for _ in range(6)]
    rows = [(" ".join([word() for _ in range(rng.randint(0, 20))] + shared + [word() for _ in range(rng.randint(0, 20))]),) for _ in range(50)]
    found = winnow.with_fingerprint(spark.createDataFrame(rows, "text string")).select("fingerprint.hash").collect()
    assert all(set(a.hash) & set(b.hash) for a in found for b in found)


def test_likeness_and_digest(spark):
    rows = [("a b c d e f g", "a b c d e f g"), ("a b c d e f g", "q r s t"), ("", None), ("", "a")]
    df = winnow.with_fingerprint(winnow.with_fingerprint(spark.createDataFrame(rows, "x string, y string"), "x", "fx"), "y", "fy")
    got = df.select(winnow.likeness(F.col("fx"), F.col("fy")), winnow.digest(F.col("fx")) == winnow.digest(F.col("fy"))).collect()
    assert [tuple(r) for r in got] == [(1.0, True), (0.0, False), (1.0, True), (0.0, False)]
