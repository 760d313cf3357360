"""The corpus pipeline over small made-up folders, with odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def folder_of(spark, scratch, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[3] != "junk"), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def made_up_documents():
    draw = random.Random(2)
    words = ["river", "stone", "lamp", "garden", "morning", "winter", "teacher", "market", "silver", "window", "letter", "bridge"]
    prose = lambda: " ".join(" ".join(draw.choices(words, k=draw.randint(5, 12))).capitalize() + "." for _ in range(draw.randint(5, 60)))
    rows = [(i, prose(), "en", draw.choice(["a", "a", "a", "b", "c"]), 1) for i in range(300)]
    rows += [(i, "".join(draw.choices("#$%|<>0123456789", k=400)), "en", "junk", 1) for i in range(300, 400)]
    rows += [(400 + i, rows[i][1], "en", "a", 1) for i in range(20)]  # copies under other ids
    rows += [rows[5], rows[6], (500, None, None, None, None), (501, "", "en", None, 0), (None, prose(), "en", "b", 1)]
    return rows


def test_stages_in_a_row(spark, scratch):
    folder = folder_of(spark, scratch, made_up_documents())
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near duplicates", "personal data", "source mix", "packing"]
    pieces = corpus_pipeline.run(spark, folder).collect()
    copies = Counter((r.doc_id, r.piece, r.sequence_id) for r in pieces)
    assert max(copies.values()) == 1  # a document taken more than once never meets itself
    assert max(Counter((r.doc_id, r.piece) for r in pieces).values()) > 1
    kept = {r.doc_id for r in pieces}
    assert not kept & set(range(400, 420)) and len(kept & set(range(300))) > 200 and len(kept & set(range(300, 400))) < 20
    tokens = Counter()
    for r in pieces:
        tokens[r.sequence_id] += r.length
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    assert max(tokens.values()) <= 1024


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)] * 2])
def test_tables_without_text(spark, scratch, rows):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, rows)).count() <= 6
