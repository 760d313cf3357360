"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers encode every text. Where a token of each ends at the same byte,
the two are linked, and these places cut the text into groups of tokens that
cover the same bytes. How often a pair of ids is linked tells how good a link is.

The index is inverted. Documents are numbered in blocks, and each pair of ids
has compressed bitmaps of the documents of a block that hold it: one of all of
them, and one for each binary digit of how often they hold it beyond once. A
bitmap's documents count as often as its digit says, so a pair's documents and
links over the corpus are sums of bits; blocks share no document, so what an OR
of their bitmaps would hold is the sum too. The pairs' counts then go back to
the documents along the same bitmaps, one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.llm.tokens import encoder
from eventhouse.session import stage

_SLICE_BYTES = 4 << 20  # of text that is encoded together
_BLOCK_LINKS = 2_000_000
_BLOCK_DOCUMENTS = 1 << 15  # a slice more still fits: places within a block are unsigned 16-bit integers
_NONE = 0xFFFFFFFF  # no token's id
_SPACE = "▁"  # stands for a space in the pieces of a sentencepiece model

_DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
_BITMAP = [("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64()), ("first", pa.bool_()), ("held", pa.int64()),
           ("packed", pa.bool_()), ("documents", pa.binary())]
_ROWS = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("place", pa.int32()), *_DOCUMENT, *_BITMAP])


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) with a sentencepiece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._encoder, self._b = encoder(path_a), SentencePieceProcessor(model_file=path_b)
        vocabulary = Tokenizer.from_file(path_a).get_vocab()
        self._length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # byte-level tokens are written with one character for each byte
            self._length_a[i] = len(token)
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode()
                         for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._length_b = np.array([len(b) for b in self._bytes_b])
        self._written = [f"{i}{mark}" for i in range(max(len(self._length_a), len(self._length_b))) for mark in ",|;"]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Of each text (tokens of a, tokens of b, groups) and its groups as text; then all links ``a << 32 | b``."""
        spaced = pc.binary_join_element_wise("", texts, " ")
        ids_a, ends_a = self._encoder.encode(spaced)
        ids_b = self._b.encode(pc.fill_null(texts, "").to_pylist(), num_threads=1)  # the model puts the space there itself
        size_a = np.diff(ends_a)
        for i, (ids, text) in enumerate(zip(ids_b, spaced.to_pylist())):
            known = text not in (None, " ") and b"".join([self._bytes_b[t] for t in ids]) == text.encode() \
                and self._length_a[ids_a[ends_a[i]:ends_a[i + 1]]].sum() == len(text.encode())
            if not known:
                ids_a[ends_a[i]:ends_a[i + 1]] = _NONE
                ids_b[i], size_a[i] = [], 0
        ids_a = ids_a[ids_a != _NONE].astype(np.int64)
        size_b = np.array([len(ids) for ids in ids_b], np.int64)
        ids_b = np.fromiter(chain.from_iterable(ids_b), np.int64, size_b.sum())

        _, last_a, last_b = np.intersect1d(np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b]),
                                           assume_unique=True, return_indices=True)
        groups = np.diff(np.searchsorted(last_a, np.concatenate([[0], np.cumsum(size_a)])))
        # A group is written as its tokens of a, then those of b, each with the mark behind it.
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        in_group_a, in_group_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        written[np.arange(len(ids_a)) + np.repeat(last_b + 1 - in_group_b, in_group_a)] = ids_a * 3 + mark_a
        written[np.arange(len(ids_b)) + np.repeat(last_a + 1, in_group_b)] = ids_b * 3 + mark_b
        ends = np.concatenate([[0], np.cumsum(size_a + size_b)])
        as_text = ["".join(map(self._written.__getitem__, written[x:y].tolist()))[:-1] for x, y in zip(ends, ends[1:])]
        return np.stack([size_a, size_b, groups], axis=1), as_text, ids_a[last_a] << 32 | ids_b[last_b]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(path_a, path_b)


def bitmaps(places: np.ndarray, ends: np.ndarray, documents: int) -> tuple[pa.Array, pa.Array]:
    """(packed, bitmap) of each stretch of ``places`` up to its end: a bit per document, or 16 bits per place if that is less."""
    held = np.diff(ends, prepend=0)
    packed = held * 16 > documents
    short = np.repeat(~packed, held)
    rows = np.repeat(np.cumsum(packed) - 1, held)[~short]
    table = np.zeros((int(packed.sum()), documents), bool)
    table[rows, places[~short]] = True
    table = np.packbits(table, axis=1)
    sizes = np.where(packed, table.shape[1], held * 2)
    data, offsets = np.empty(sizes.sum(), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    is_packed = np.repeat(packed, sizes)
    data[is_packed], data[~is_packed] = table.ravel(), places[short].astype("<u2").view(np.uint8)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.array(packed), found.cast(pa.binary())


def _block_rows(block: int, sizes: list[np.ndarray], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a block, given the number of links of each of its documents, and the links."""
    if not sum(map(len, links)):
        return
    sizes = np.concatenate(sizes)
    documents = len(sizes)
    place = np.repeat(np.arange(documents), sizes)
    names, number = np.unique(np.concatenate(links), return_inverse=True)
    held, often = np.unique(number * documents + place, return_counts=True)
    number, place, more = held // documents, held % documents, often - 1
    planes = [(1, True, np.arange(len(held)))] + [(1 << d, False, np.flatnonzero(more >> d & 1)) for d in range(int(more.max()).bit_length())]
    planes = [plane for plane in planes if len(plane[2])]
    out = {name: [] for name, _ in _BITMAP}
    for times, first, rows in planes:
        of, starts = np.unique(number[rows], return_index=True)
        ends = np.append(starts[1:], len(rows))
        packed, found = bitmaps(place[rows], ends, documents)
        columns = (names[of] >> 32, names[of] & 0xFFFFFFFF, np.full(len(of), times), np.full(len(of), first), np.diff(ends, prepend=0), packed, found)
        for (name, kind), column in zip(_BITMAP, columns):
            out[name].append(column if isinstance(column, pa.Array) else pa.array(column, kind))
    out = {name: pa.concat_arrays(parts) for name, parts in out.items()}
    n = len(out["a"])
    out |= {"kind": pa.array(["pair"] * n), "block": pa.array(np.full(n, block))}
    yield pa.RecordBatch.from_arrays([out.get(f.name, pa.nulls(n, f.type)) for f in _ROWS], schema=_ROWS)


def _index(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """A row for every document, and the rows of the bitmaps of each block of them."""
    aligner = _aligner(path_a, path_b)
    block, sizes, links, documents = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        slices = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
        for part in np.split(np.arange(len(slices)), np.flatnonzero(np.diff(slices)) + 1):
            if not len(part):
                continue
            rows = batch.slice(part[0], len(part))
            found, groups, linked = aligner.align(rows.column(1))
            columns = ["document"] * len(rows), np.full(len(rows), block), documents + np.arange(len(rows)), rows.column(0), \
                *found.T, [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _ROWS)]
            columns += [pa.nulls(len(rows), f.type) for f in list(_ROWS)[len(columns):]]
            yield pa.RecordBatch.from_arrays(columns, schema=_ROWS)
            sizes.append(found[:, 2])
            links.append(linked)
            documents += len(rows)
            if sum(map(len, links)) >= _BLOCK_LINKS or documents >= _BLOCK_DOCUMENTS:
                yield from _block_rows(block, sizes, links)
                block, sizes, links, documents = block + 1, [], [], 0
    yield from _block_rows(block, sizes, links)
    pa.default_memory_pool().release_unused()  # the worker lives on, beside the next stage's data


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, n_documents, n_links, best) of every linked pair; ``best`` if no pair with the same b is linked more often."""
    counts = index.groupBy("a", "b").agg(F.sum(F.when(F.col("first"), F.col("held"))).alias("n_documents"),
                                         F.sum(F.col("times") * F.col("held")).alias("n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _scores(documents: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block's documents with what their pairs' counts add up to."""
    best, total = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
    places = documents["place"].to_numpy()
    order = np.empty(len(documents), np.int64)
    order[places] = np.arange(len(documents))
    for packed, rows in index.groupby("packed"):
        times = rows["times"].to_numpy()
        if packed:
            for bits, is_best, count in zip(rows["documents"], times * rows["best"], times * rows["n_links"]):
                held = order[np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=len(documents)))]
                best[held] += is_best
                total[held] += count
        else:
            held, size = order[np.frombuffer(b"".join(rows["documents"]), "<u2")], rows["held"].to_numpy()
            np.add.at(best, held, np.repeat(times * rows["best"].to_numpy(), size))
            np.add.at(total, held, np.repeat(times * rows["n_links"].to_numpy(), size))
    kept = documents[[name for name, _ in _DOCUMENT]].assign(n_links=documents["n_groups"], n_best=best, count_sum=total)
    return kept[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's tokens under both tokenizers, and how well they are linked.

    ``docs`` has doc_id and text; further columns play no part. ``path_a`` is a
    byte-level BPE tokenizer, which encodes the text behind a space, and
    ``path_b`` a sentencepiece model, which puts that space there itself.
    Returns one row per row of ``docs``: doc_id, the numbers of tokens n_a and
    n_b, n_groups, n_links, n_best (links whose pair is the most frequent of its
    b in the corpus, ties included), count_sum (the links' corpus-wide counts
    added up) and groups_sha256, the checksum of the groups as text, such as
    ``5,7|12;9|3,4``. A null or empty text, and one that a tokenizer can't give
    back byte by byte, has no tokens: zeros, and an empty checksum. Repeated
    rows and ids count like any others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text").mapInArrow(lambda batches: _index(batches, path_a, path_b), _ddl())
    rows, _ = stage(rows, spark, "alignment")
    index = rows.filter(F.col("kind") == "pair")
    counts = pair_counts(index)
    scored = index.select("block", *[name for name, _ in _BITMAP]).join(counts, ["a", "b"]) \
        .select(F.col("block").alias("of_block"), "times", "held", "packed", "documents", "n_links", "best")
    documents = rows.filter(F.col("kind") == "document").select("block", "place", *[name for name, _ in _DOCUMENT])
    return documents.groupBy("block").cogroup(scored.groupBy("of_block")).applyInPandas(
        _scores, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _ddl() -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in _ROWS)
