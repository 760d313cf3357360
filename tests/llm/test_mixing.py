"""Source mixing: targets against a plain version, quotas and amounts on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventhouse.llm import mixing


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 7, 20):
        sizes = {name: rng.choice([0, 5, 100, 4000, 90_000]) for name in ["é", "Z", "a", "", *map(str, range(n))][:n]} | {None: 50}
        got = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source]) for r in got) and len(got) == len(want)


def documents(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.choice([0, 3, 10, 50, 400]), rng.choice(["a", "a", "a", "b", "c", None]), i, "x") for i in range(600)]
    rows += [(None, "no id", "a", 1, "x"), (700, None, "b", 1, "x"), (701, "same", "b", 1, "x"), (701, "same", "b", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, shard string")


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = documents(spark)
    rows = mixing.mix(mixing.measured(docs, ["doc_id"]), shards=8).collect()
    again = mixing.mix(mixing.measured(docs.repartition(7), ["doc_id"]), shards=8).collect()
    assert Counter(rows) == Counter(again)
    assert Counter(r.document.doc_id for r in rows if (r.copy or 1) == 1) == Counter(r.doc_id for r in docs.collect())
    taken = Counter()
    for r in rows:
        assert (r.copy is None) == (r.shard is None) == (r.copies == 0) and r.copies <= 3
        taken[r.source] += r.size if r.copy else 0
    for source, target, size in {(r.source, r.target, r.source_size) for r in rows}:
        assert abs(taken[source] - target) <= 200  # half the longest text


def test_quotas_are_exact_and_blocks_disjoint(spark):
    sources = spark.createDataFrame([(0, 1000), (1, 37), (2, 0), (3, 1)], "number int, quota long")
    got = mixing._quotas(sources, 16, seed=3).collect()
    assert sorted((r.number, r.block) for r in got) == [(s, b) for s, q in ((0, 1000), (1, 37), (3, 1)) for b in range(q)]
    loads = Counter(r.shard for r in got)
    assert len(loads) == 16 and max(loads.values()) - min(loads.values()) <= 4
    spread = Counter(r.shard for r in got if r.number == 1)
    assert 6 <= len(spread) and max(spread.values()) <= 10


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark)
    out = mixing.mixed(docs, shards=4)
    assert out.schema == docs.schema
    rows = mixing.mix(mixing.measured(docs, ["doc_id"]), shards=4).filter(F.col("copy").isNotNull())
    assert out.count() == rows.count()
    assert mixing.mixed(docs.limit(0)).count() == 0
