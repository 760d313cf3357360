"""Spelling variants: words one edit apart, each led to its most frequent form.

The pairs come from composing finite-state machines: the acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.
The vocabulary is dealt into partitions in which the words differ only within
a window of places, and agree before and behind it, so that all of them reach
one state on the way in and share one way out. Each partition's middles have a
minimal acceptor of their own, and the composition enumerates its pairs from
the initial state. One edit lies in one of a word's windows, so no pair is
missed. Windows are halved until few words are left in each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventhouse.session import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["size", "first", "last", "before", "behind"]
_LONGEST_WINDOW = 64  # machines are built by recursion over a window's characters


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of letters in the texts, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")) \
        .select("doc_id", F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word"))


class Machines:
    """Minimal acceptors of sets of words, and the pairs of words that their compositions accept.

    A state is the tuple of its arcs: whether it accepts, then per character in
    order the state behind it and how many of the state's words come before.
    Equal states are one, whatever set they come from. Words are named by their
    place in the order of their set.
    """

    def __init__(self):
        self._number, self.accepts, self.arcs, self._same, self._near = {}, [], [], {}, {}

    def acceptor(self, words: list[str], depth: int = 0, low: int = 0, high: int | None = None) -> int:
        """The initial state of the acceptor of ``words``, which are distinct and sorted."""
        high = len(words) if high is None else high
        accepts = low < high and len(words[low]) == depth
        arcs, at = [], low + accepts
        while at < high:
            start, character = at, words[at][depth]
            while at < high and words[at][depth] == character:
                at += 1
            arcs.append((character, start - low, self.acceptor(words, depth + 1, start, at)))
        state = accepts, tuple(arcs)
        if state not in self._number:
            self._number[state] = len(self.arcs)
            self.accepts.append(accepts)
            self.arcs.append({character: (before, to) for character, before, to in arcs})
        return self._number[state]

    def same(self, a: int, b: int, but: str = "") -> list[tuple[int, int]]:
        """The words that both states accept, but those starting with the character ``but``."""
        if (a, b, but) not in self._same:
            found = [(0, 0)] if self.accepts[a] and self.accepts[b] else []
            for character in self.arcs[a].keys() & self.arcs[b].keys() - {but}:
                (x, to_a), (y, to_b) = self.arcs[a][character], self.arcs[b][character]
                found += [(x + i, y + j) for i, j in self.same(to_a, to_b)]
            self._same[a, b, but] = found
        return self._same[a, b, but]

    def near(self, state: int) -> list[tuple[int, int]]:
        """The pairs of the state's words that one edit turns into each other, each once."""
        if state not in self._near:
            found, arcs = [], list(self.arcs[state].items())
            for n, (character, (x, to)) in enumerate(arcs):
                found += [(x + i, x + j) for i, j in self.near(to)]
                for _, (y, other) in arcs[n + 1:]:  # replaced here
                    found += [(x + i, y + j) for i, j in self.same(to, other)]
                # Inserted here: of several places that give the same word, the last one.
                found += [(x + i, j) for i, j in self.same(to, state, character)]
            self._near[state] = found
        return self._near[state]


def _pairs_of_partition(size: int, first: int, last: int, words: list[tuple[str, str, int]]) -> Iterator[tuple[str, int, str, int]]:
    words.sort()
    machines = Machines()
    for i, j in machines.near(machines.acceptor([middle for middle, _, _ in words])):
        (x, a, n_a), (y, b, n_b) = words[i], words[j]
        shorter, longer = sorted((x, y), key=len)
        if len(shorter) > last - first:
            continue  # two longer words: their pair belongs to the partitions of their own length
        if last < size and longer[:-1] == shorter:
            continue  # the edit lies behind the window, where it is found again
        yield a, n_a, b, n_b


def _enumerate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of every partition in batches that are sorted by partition."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = []
    for (size, first, last, *_), part in groupby(rows, lambda row: row[:len(_KEY)]):
        part = [row[len(_KEY):] for row in part]
        if len(part) > 1:
            found += _pairs_of_partition(size, first, last, part)
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])
            found = []
    yield pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])


def _windows(rows: DataFrame, windows: Column) -> DataFrame:
    """A row for each of the windows (first, last) of words that count as ``size`` long, with what lies around them."""
    rows = rows.select("word", "n", "size", F.explode(windows).alias("w")).select("word", "n", "size", "w.*")
    behind = F.col("size") - F.col("last")
    return rows.withColumn("before", F.xxhash64(F.substring("word", F.lit(1), F.col("first")))) \
        .withColumn("behind", F.xxhash64(F.when(behind > 0, F.expr("right(word, size - last)")).otherwise("")))


def _halves(first: Column, last: Column) -> Column:
    middle = F.floor((first + last) / 2).cast("int")
    return F.array(F.struct(first.alias("first"), middle.alias("last")), F.struct(middle.alias("first"), last.alias("last")))


def near_words(vocabulary: DataFrame, most: int = 5_000) -> DataFrame:
    """(a, n_a, b, n_b) for every pair of distinct words (word, n) with exactly one character inserted, deleted or replaced.

    Partitions of more than ``most`` words are halved until their windows have one place.
    """
    length = F.length("word")
    # A word pairs with those as long as itself or longer, and with those one shorter.
    sizes = F.explode(F.filter(F.array(length, length - 1), lambda s: s > 0))
    rows = _windows(vocabulary.filter(length > 0).select("word", "n", sizes.alias("size")),
                    F.when(F.col("size") > 1, _halves(F.lit(0), F.col("size")))
                    .otherwise(F.array(F.struct(F.lit(0).alias("first"), F.col("size").alias("last")))))
    ready = []
    while True:
        held = rows.groupBy(_KEY).agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > 1)
        rows, _ = stage(rows.join(held, _KEY), vocabulary.sparkSession, "spelling")
        wide = F.col("last") - F.col("first")
        large = (wide > _LONGEST_WINDOW) | (F.col("held") > most) & (wide > 1)
        ready.append(rows.filter(~large).drop("held"))
        rows = rows.filter(large)
        if rows.isEmpty():
            break
        rows = _windows(rows, _halves(F.col("first"), F.col("last")))
    middle = F.expr("substring(word, first + 1, length(word) - first - (size - last))").alias("middle")
    parts = reduce(DataFrame.union, ready).select(*_KEY, middle, "word", "n")
    return parts.repartition(*_KEY).sortWithinPartitions(*_KEY).mapInPandas(_enumerate, "a string, n_a long, b string, n_b long")


def variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word's most frequent near word, and the last word that such steps lead to.

    ``words`` has a row per occurrence of a ``word``; further columns play no
    part, and null words don't count. Words of at least ``least_length`` code
    points with ``least_count`` occurrences are kept. Returns per word: its
    ``form``, the most frequent word one edit away (ties: the first in code
    point order) if that occurs ``ratio`` times as often or more, else null;
    ``root``, where following forms ends, which is the word itself without a
    form; its occurrences ``n``; ``n_near`` words one edit away; and the form's
    occurrences ``form_n``. An empty table gives an empty result.
    """
    spark = words.sparkSession
    vocabulary = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .filter((F.length("word") >= least_length) & (F.col("n") >= least_count))
    vocabulary, _ = stage(vocabulary, spark, "vocabulary")
    pairs = near_words(vocabulary)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = pairs.select(F.explode(both).alias("p")).groupBy("p.word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("p.near_n"), F.col("p.near"))).alias("best"))
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    led = F.col("near_n") >= ratio * F.col("n")
    found, _ = stage(found.select("word", F.when(led, F.col("near")).alias("form"), "n", "n_near", F.when(led, F.col("near_n")).alias("form_n")),
                     spark, "forms")

    # Every step leads to a word at least ``ratio`` times as frequent; each round doubles the steps taken.
    roots = found.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots, _ = stage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                         spark, "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
