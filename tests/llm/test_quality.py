"""The compression classifier on texts made up here: prose-like good ones and repetitive or noisy bad ones."""

from __future__ import annotations

import random

from eventhouse.llm import quality


def texts(rng, n):
    syllables = ["an", "the", "er", "tion", "ou", "st", "in", "re", "ha", "lo"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
        bad = i % 3 == 0
        yield i, " ".join(w + rng.choice(["###", "$$$", "!!"]) for w in words).upper() if bad else " ".join(words) + ".", int(not bad)


def test_held_out_texts_are_told_apart(spark):
    rows = list(texts(random.Random(0), 900))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    labels = docs.filter("doc_id < 600").select("doc_id", "quality")
    model = quality.fit(docs, labels)
    got = quality.with_score(docs.filter("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in got) > 0.97 * len(got)
    assert quality.fit(docs, labels) == model


def test_long_texts_are_judged_by_all_they_say(spark):
    # Made-up texts: the classifier sees short ones, then joins of hundreds of them.
    rows = list(texts(random.Random(1), 900))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    model = quality.fit(docs, docs.filter("doc_id < 600").select("doc_id", "quality"))
    good, bad = (" ".join(t for i, t, q in rows if i >= 600 and q == label) for label in (1, 0))
    mixed = [(0, good), (1, bad), (2, good[:5000] + bad), (3, bad[:5000] + good)]
    got = {r.n: r.score for r in quality.with_score(spark.createDataFrame(mixed, "n int, text string"), model).collect()}
    assert got[0] > 0.9 and got[3] > 0.9 and got[1] < 0.1 and got[2] < 0.1, got


def test_few_labels_and_odd_texts_still_give_scores(spark):
    odd = spark.createDataFrame([(1, None, 1, "x"), (1, None, 1, "x"), (2, "", 0, "x"), (3, "word " * 100_000, None, "x"), (None, "a", 1, "x")],
                                "doc_id long, text string, quality int, score string")
    for labelled in (odd, odd.limit(0), odd.filter("quality = 1")):
        got = quality.with_score(odd, quality.fit(odd, labelled)).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
