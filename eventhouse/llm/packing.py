"""Packing documents into training sequences by vector best-fit.

Documents are encoded and cut into pieces of at most a sequence's length; only
longer documents are cut. A sequence has three capacities: tokens, documents
and attention cost (the sum of squared piece lengths). Pieces are placed from
the longest down. Each goes to the open sequence that has room for it under
every capacity and fits best: by the smallest weighted norm of what would stay
free, or by the largest weighted dot product of the piece and what is free.
A piece that fits nowhere opens a sequence.

Pieces are dealt at random into groups of bounded size, which are packed
independently; a group wastes at most the room of its last few sequences.
Where a corpus repeats documents, the copies of a piece can be kept out of each
other's sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse.llm.tokens import ID, encode_documents

GROUP_DOCUMENTS, GROUP_BYTES = 10_000, 32 << 20  # of text at most in a group, on average
_BATCH_BYTES = 8 << 20


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document's ids with ``end_id`` after them.

    Pieces have ``length`` ids, but the first, which takes what is over. A null
    or empty text gives one piece with the end id alone. ``ids`` are bytes of
    little-endian unsigned 32-bit integers.
    """
    most, schema = length, "doc_id long, piece int, start long, length long, ids binary"
    types = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                       ("length", pa.int64()), ("ids", pa.binary())])
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
        for doc_id, ids in encode_documents(batches, tokenizer, end_id):
            total = len(ids) // ID.itemsize
            cuts = [0, *range((total - 1) % most + 1, total + 1, most)]
            rows += [(doc_id, i, a, b - a, ids[a * ID.itemsize:b * ID.itemsize]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            held += len(ids)
            if held >= _BATCH_BYTES:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm",
             copy_of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, for pieces of the given lengths.

    Pieces with the same number in ``copy_of`` are copies: they have equal
    lengths and go to different sequences.
    ``capacity`` and ``weights`` are those of tokens, documents and attention
    cost. Sequences with equal room are alike, so they are kept by their room
    and the choice is made among the different rooms.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule {rule!r}")
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    share = weights / capacity
    rooms = np.zeros((64, 3))  # of which the first ``n`` rows are in use
    ready: dict[tuple, list[int]] = defaultdict(list)
    row_of: dict[tuple, int] = {}
    n, opened = 0, 0
    copy_of = np.arange(len(lengths)) if copy_of is None else copy_of
    now, taken = None, set()  # the sequences that hold a copy of the piece at hand

    def with_room(room: tuple) -> int | None:
        """Where in the list of sequences with this room the last one without a copy stands."""
        return next((-1 - at for at, s in enumerate(reversed(ready[room])) if s not in taken), None)

    for i in np.lexsort((copy_of, -lengths)):
        if copy_of[i] != now:
            now, taken = copy_of[i], set()
        size = np.array([lengths[i], 1, lengths[i] ** 2], float)
        left = rooms[:n] - size
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            score = ((left[fits] * share) ** 2).sum(axis=1) if rule == "norm" \
                else -(rooms[fits] * size * share ** 2).sum(axis=1)
            best = [fits[np.argmin(score)]] if not taken else fits[np.argsort(score, kind="stable")]
            found = next(((row, at) for row in best if (at := with_room(tuple(rooms[row]))) is not None), None)
        else:
            found = None
        if found:
            room = rooms[found[0]].copy()
            key = tuple(room)
            place[i] = ready[key].pop(found[1])
            if not ready[key]:  # the last row takes the place of the used-up one
                row, n = row_of.pop(key), n - 1
                if row != n:
                    rooms[row] = rooms[n]
                    row_of[tuple(rooms[n])] = row
        else:
            room, place[i], opened = capacity.astype(float), opened, opened + 1
        taken.add(int(place[i]))
        offset[i] = capacity[0] - room[0]
        key = tuple(room - size)
        if key not in row_of and key[0] > 0 and key[1] > 0:
            if n == len(rooms):
                rooms = np.vstack([rooms, np.zeros_like(rooms)])
            rooms[n], row_of[key], n = key, n, n + 1
        if key in row_of:
            ready[key].append(place[i])
    return place, offset


def pack(pieces: DataFrame, groups: int, length: int = 1024, max_documents: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         rule: str = "norm", copies_apart: bool = False) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, packed in ``groups`` independent groups.

    By default the number of documents and the attention cost are those that
    the tokens allow, so only tokens decide how many sequences are needed.
    Pieces need ``doc_id``, ``piece``, ``start`` and ``length``, at most
    ``length`` each; further columns stay as they are, but earlier ones named
    ``sequence_id`` and ``offset`` are replaced. Rows that are equal in those
    four (and in ``ids_crc32``, if they have it) are copies; with
    ``copies_apart`` they never share a sequence, which may take a few more.
    An empty table gives an empty result.
    """
    capacity = np.array([length, max_documents or length, max_attention or length ** 2], float)
    if capacity[2] < length ** 2:
        raise ValueError("the attention capacity must hold a piece of full length")
    weight = np.array(weights)

    pieces = pieces.drop("sequence_id", "offset")
    group = "_group"
    while group in pieces.columns:
        group += "_"
    same = ["doc_id", "piece", "start", "length", *(["ids_crc32"] if "ids_crc32" in pieces.columns else [])]

    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        copy_of = pieces.groupby(same, dropna=False, sort=False).ngroup().to_numpy() if copies_apart else None
        place, offset = best_fit(pieces["length"].to_numpy(), capacity, weight, rule, copy_of)
        number = pieces.pop(group).iloc[0]
        return pieces.assign(sequence_id=(int(number) << 32) + place, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64("doc_id", "piece", "start", "length"), F.lit(groups)))
    return dealt.groupBy(group).applyInPandas(fill, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, with_ids: bool = True,
                     **packing) -> DataFrame:
    """Documents (doc_id, text) encoded, cut and packed: one row per piece with its place and checksum.

    ``ids_crc32`` is the checksum of the piece's ids; ``with_ids`` keeps the ids themselves.
    """
    pieces = cut_pieces(docs, tokenizer, length, end_id).withColumn("ids_crc32", F.crc32("ids"))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(-(-rows // GROUP_DOCUMENTS), -(-size // GROUP_BYTES), 1)
    return pack(pieces if with_ids else pieces.drop("ids"), groups, length, **packing)
