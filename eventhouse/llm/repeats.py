"""Removal of passages that repeat across documents, found by fixed-block anchors.

A passage counts from ``window`` words on. Every document is cut into blocks
of half a window that don't overlap; wherever a passage repeats, it covers a
whole block of each document that has it. All blocks are indexed, and every
run of as many words, at whatever place, is looked up. Around these anchors
hits are extended: all windows that contain one are compared as a whole, and
those that also start in a document with a smaller doc_id are removed.

Lookups are by hash. A look-up sends only a part of a block's hash, packed for
many runs together, since a wrong hit costs no more than a needless
comparison. Windows are compared by 64 bits of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.session import checkpoint_root

WINDOW_WORDS = 50
_BATCH_WORDS = 1 << 20


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes, by doubling; empty if there are fewer."""
    if len(words) < length:
        return words[:0]
    factor, whole, covered, part, size = np.uint64(0x9E3779B97F4A7C15), None, 0, words, 1
    join = lambda a, b: (a ^ (a >> np.uint64(29))) * factor + b
    while True:
        if length & size:
            tail = part[covered:]
            whole, covered = tail if whole is None else join(whole[:len(tail)], tail), covered + size
        if covered == length:
            return whole ^ (whole >> np.uint64(32))
        part, size = join(part[:-size], part[size:]), size * 2


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit integers byte by byte, all first bytes first: the upper ones hardly change and pack well."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every run of ``length`` words, packed by bucket: blocks (kind 0) and look-ups (kind 1)."""
    def send(hashes: list[np.ndarray], ids: list[int]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(h) for h in hashes])
        h, doc = np.concatenate(hashes), np.repeat(np.array(ids, np.int64), sizes)
        at = np.arange(len(h)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        bucket, rows = (h % np.uint64(buckets)).astype(np.int32), []
        h = (h >> np.uint64(32)).astype(np.uint32)
        for kind, chosen in enumerate((np.flatnonzero(at % length == 0), np.arange(len(h)))):
            order = chosen[np.argsort(bucket[chosen], kind="stable")]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows += [(b, kind, h[o].tobytes(), _planes(doc[o]), _planes(at[o]))
                     for b in np.flatnonzero(np.diff(cuts)).tolist() for o in [order[cuts[b]:cuts[b + 1]]]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                                             ["bucket", "kind", "hashes", "docs", "places"])

    hashes, ids, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = run_hashes(word_hashes(split_words(text.as_py())), length)
            if len(found):
                hashes.append(found)
                ids.append(doc_id)
                held += len(found)
            if held >= _BATCH_WORDS:
                yield from send(hashes, ids)
                hashes, ids, held = [], [], 0
    if hashes:
        yield from send(hashes, ids)


def _different(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different hash once, in order, with its smallest and its largest doc_id."""
    h, low, high = (np.concatenate(x) for x in zip(*blocks))
    known, group = np.unique(h, return_inverse=True)
    first, last = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
    np.minimum.at(first, group, low)
    np.maximum.at(last, group, high)
    return known, first, last


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place) of the runs that are a block of another document.

    Rows come by bucket, blocks first. The index holds each different block of
    one bucket; look-ups pass by it. A repeated window holds a whole block of
    either document, so the look-ups of both find it.
    """
    now, blocks, held, index = None, [], 0, None
    for batch in batches:
        for bucket, kind, *content in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now:
                now, blocks, held, index = bucket, [], 0, None
            h, doc = np.frombuffer(content[0], np.uint32), _from_planes(content[1])
            if kind == 0:
                blocks.append((h, doc, doc))
                held += len(h)
                if held > 2 * len(blocks[0][0]) + _BATCH_WORDS:  # copies go before they fill the memory
                    blocks = [_different(blocks)]
                    held = len(blocks[0][0])
                continue
            if index is None and not blocks:
                continue
            if index is None:
                index, blocks = _different(blocks), []
            known, first, last = index
            i = np.minimum(np.searchsorted(known, h), len(known) - 1)
            met = (known[i] == h) & ((first[i] != doc) | (last[i] != doc))
            if met.any():
                yield pa.RecordBatch.from_arrays([pa.array(doc[met], pa.int64()), pa.array(_from_planes(content[2])[met], pa.int64())],
                                                 ["doc_id", "place"])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` from one of the starts."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, total), -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of documents (doc_id, text), ``kept`` being the words left, joined by spaces.

    A word goes if a run of ``window`` words around it also starts in a
    document with a smaller doc_id; runs are judged on the texts as given. Rows
    that repeat a doc_id are the same document and don't remove each other's
    words. Rows without a doc_id keep all words and remove none. A null text
    has no words.
    """
    checkpoint_root(docs.sparkSession)
    block = window // 2
    docs = docs.select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = docs.filter(F.col("doc_id").isNotNull()) \
        .mapInArrow(lambda batches: _packed(batches, block, buckets), "bucket int, kind int, hashes binary, docs binary, places binary")
    anchors = parts.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind").mapInArrow(_hits, "doc_id long, place long") \
        .groupBy("doc_id").agg(F.collect_set("place").alias("anchors")).checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, anchors in zip(*(batch.column(i) for i in range(3))):
                if not anchors.is_valid:
                    continue
                found = run_hashes(word_hashes(split_words(text.as_py())), window)
                # A window contains an anchor if it starts up to window - block words before it.
                first = np.maximum(anchors.values.to_numpy() - (window - block), 0)
                near = np.flatnonzero(covered(first, window - block + 1, len(found) + window)[:len(found)])
                yield pa.RecordBatch.from_arrays([pa.array(found[near].view(np.int64)), pa.array(np.full(len(near), doc_id.as_py(), np.int64)),
                                                  pa.array(near)], ["hash", "doc_id", "place"])

    # Both joins below are outer ones on the same documents, so that Spark shuffles the texts once for both.
    runs = docs.join(anchors, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(windows, "hash long, doc_id long, place long")
    gone = runs.withColumn("first", F.min("doc_id").over(Window.partitionBy("hash"))).filter(F.col("first") < F.col("doc_id")) \
        .groupBy("doc_id").agg(F.collect_set("place").alias("starts"))

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept:string>")
    def keep(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, starts):
            words = split_words(text)
            out = covered(np.asarray(at, np.int64), window, len(words)) if at is not None else np.zeros(len(words), bool)
            rows.append((len(words), int(out.sum()), b" ".join(w for w, o in zip(words, out) if not o).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return docs.join(gone, "doc_id", "left").select("doc_id", keep("text", "starts").alias("k")).select("doc_id", "k.*")
