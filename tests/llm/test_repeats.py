"""Removal of repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from eventhouse.llm import repeats


def plain(rows, window):
    """(doc_id, n_words, n_removed, kept) by comparing all windows."""
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    first = {}
    for (i, _), ws in zip(rows, words):
        for s in range(len(ws) - window + 1) if i is not None else ():
            key = tuple(ws[s:s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), ws in zip(rows, words):
        gone = {s + j for s in range(len(ws) - window + 1) if i is not None and first[tuple(ws[s:s + window])] < i for j in range(window)}
        out.append((i, len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [50, 7])
def test_words_removed_match_brute_force(spark, window, monkeypatch):
    monkeypatch.setattr(repeats, "_BATCH_WORDS", 500)
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choices(["aa", "b", "é", "dd", "e\xa0e", "F", "f"] + [str(i) for i in range(200)], k=n))
    passages = [text(rng.randint(window - 2, 3 * window)) for _ in range(6)]
    rows = [(i, "\n".join([text(rng.randint(0, 60)), *rng.sample(passages, rng.randint(0, 2)), text(rng.randint(0, 60))])) for i in range(120)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (-5, rows[7][1]), (None, rows[3][1]), (202, None), (203, " "), (204, passages[0] * 2),
             (205, "same " * 400), (206, "same " * 300), (207, text(80_000))]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, place int")
    got = sorted((tuple(r) for r in repeats.without_repeats(docs, window).collect()), key=str)
    assert got == plain(rows, window)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_run_hashes_depend_on_their_words_alone():
    words = np.random.default_rng(0).integers(0, 1 << 60, 300).astype(np.uint64)
    for length in (1, 2, 3, 25, 50, 299, 300):
        every = repeats.run_hashes(words, length)
        assert len(every) == 301 - length
        assert all(repeats.run_hashes(words[i:i + length], length)[0] == every[i] for i in range(0, len(every), 13))


def test_copies_of_a_block_dont_fill_the_memory():
    n = 1 << 18
    same, places = np.full(n, 7, np.uint32).tobytes(), repeats._planes(np.arange(n))

    def rows():
        for doc in range(60):
            yield pa.RecordBatch.from_pydict({"bucket": [0], "kind": [0], "hashes": [same], "docs": [repeats._planes(np.full(n, doc))], "places": [places]})
        yield pa.RecordBatch.from_pydict({"bucket": [0], "kind": [1], "hashes": [same[:4]], "docs": [repeats._planes(np.array([3]))],
                                          "places": [repeats._planes(np.array([5]))]})

    tracemalloc.start()
    found = [r for batch in repeats._hits(rows()) for r in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"doc_id": 3, "place": 5}]
    assert peak < 150e6
