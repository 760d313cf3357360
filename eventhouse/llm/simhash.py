"""Near-duplicate documents by SimHash fingerprints and the pigeonring filter.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

Candidates come from the pigeonring principle: cut the 64 bits into segments
on a ring. If two fingerprints differ in at most t bits over m segments, some
segment starts a chain whose first l segments together differ in at most
l * t / m bits, for every l. While l * t / m is below one, those segments are
equal, so each fingerprint is indexed once per starting segment by that equal
run, and fingerprints under one key are compared along the rest of the chain
before the full Hamming distance is taken.

Copies share a fingerprint and are one node. A key shared by many different
fingerprints (large families of near copies) is not compared pair by pair:
its fingerprints are grouped by the centres at half the distance around them,
which links the same pairs through groups that cannot outgrow a Hamming ball.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventhouse.operators.graph import connected_components
from eventhouse.session import checkpoint_root

BITS = 64
SEED = 42
# Bits of a block of hashes are summed in one byte each, so a block has at most 255 of them.
_BLOCK = 255


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned integer; zero for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.add.reduceat(bits, np.arange(0, n, _BLOCK), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def _fingerprint_of(text: str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a 64-bit integer) of every document; a null text has no words."""
    return docs.select("doc_id", _fingerprint_of("text", shingle_words).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ring(segments: int, max_bits: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    """Per starting segment: the mask of the run that must be equal, and (mask, budget) of each longer chain."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    single = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    equal, chains = [], []
    for start in range(segments):
        budgets = [(sum(single[(start + j) % segments] for j in range(length)), length * max_bits // segments)
                   for length in range(1, segments + 1)]
        equal.append(max(mask for mask, budget in budgets if budget == 0))
        chains.append([(_signed(mask), budget) for mask, budget in budgets if budget])
    return [_signed(m) for m in equal], chains


def _balls(max_bits: int) -> Column:
    """Centres around ``fingerprint``: those within half the distance count as near, others touch."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(_signed(sum(1 << b for b in bits)), size <= near)
             for size in range(far + 1) for bits in combinations(range(BITS), size)]
    table = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(is_near).alias("near")) for mask, is_near in flips))
    return F.explode(F.transform(table, lambda x: F.struct(
        F.col("fingerprint").bitwiseXOR(x["mask"]).alias("centre"), x["near"].alias("near"))))


def similar_fingerprints(nodes: DataFrame, max_bits: int = 2, segments: int = 7, dense: int = 64) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_bits`` bits.

    Keys held by up to ``dense`` fingerprints give every pair within the
    distance; above that, the pairs are linked through their common centres.
    ``segments`` must exceed ``max_bits``.
    """
    equal, chains = _ring(segments, max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("run"))
                     for i, m in enumerate(equal)))
    keyed = nodes.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    held = keyed.groupBy("start", "run").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > 1)
    keyed = keyed.join(held, ["start", "run"]).checkpoint()

    few = keyed.filter(F.col("held") <= dense)
    a, b = (few.select("start", "run", F.col("fingerprint").alias(x)) for x in "ab")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    on_budget = reduce(Column.__or__, ((F.col("start") == i) & reduce(Column.__and__, (
        F.bit_count(apart.bitwiseAND(F.lit(mask))) <= budget for mask, budget in chain), F.lit(True))
        for i, chain in enumerate(chains)))
    pairs = a.join(b, ["start", "run"]).filter((F.col("a") < F.col("b")) & on_budget
                                               & (F.bit_count(apart) <= max_bits)).select("a", "b")

    many = keyed.filter(F.col("held") > dense).select("fingerprint").distinct()
    balls = many.select("fingerprint", _balls(max_bits).alias("ball")).select("fingerprint", "ball.*")
    centres = balls.groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("b"),
                                          F.collect_list("fingerprint").alias("around"))
    through = centres.filter(F.col("b").isNotNull() & (F.size("around") > 1)).select(F.explode("around").alias("a"), "b")
    return pairs.union(through.filter(F.col("a") != F.col("b"))).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with their ``component``, which is unique where its smallest doc_id isn't."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    found = connected_components(similar_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(found, "fingerprint", "left") \
        .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    names = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return prints.join(nodes.join(names, "component"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of documents (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Documents
    without words have fingerprint zero and are linked like any other. Every
    row is judged by its own text, also where rows repeat a doc_id or have
    none; the component is null if no document in it has an id.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Documents with one row of each near-duplicate group left: one with its smallest doc_id.

    All columns stay. Rows that repeat a doc_id with different texts belong to
    the groups of their texts, each of which keeps a row; rows without a doc_id all stay.
    """
    own = next(name for name in (f"_fingerprint{'_' * i}" for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    groups = _grouped(docs, shingle_words, max_bits).filter(F.col("doc_id").isNotNull()) \
        .select("doc_id", "fingerprint", "component", "component_id").checkpoint()
    # Only rows with their group's smallest doc_id can stay, so only those can need telling apart.
    rows = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("first")) \
        .filter("first").select("doc_id", "rows").checkpoint()
    repeated = rows.filter(F.col("rows") > 1).select("doc_id")
    chosen = groups.join(repeated, "doc_id", "left_semi").filter(F.col("doc_id") == F.col("component_id")) \
        .groupBy("doc_id", "component").agg(F.min("fingerprint").alias(own)).drop("component")
    once = docs.join(rows.filter(F.col("rows") == 1), "doc_id", "left_semi")
    told_apart = docs.join(repeated, "doc_id", "left_semi").withColumn(own, _fingerprint_of("text", shingle_words)) \
        .join(chosen, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own])
    return once.select(docs.columns).union(told_apart.select(docs.columns)).union(docs.filter(F.col("doc_id").isNull()))
