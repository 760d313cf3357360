"""Token ids of whole texts, by the tokenizers library.

A byte-level BPE tokenizer never joins a character with the white space that
follows it, so the ids of a text are those of its pieces "white space, then
other characters". Texts are cut there, each different piece of a batch is
encoded once, and the ids are put in the order of the texts again. A worker
keeps the pieces it has met, up to a number that bounds its memory.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Ids are stored and summed as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_TOGETHER = 10_000
_MARK = "\0"  # stands between pieces that are encoded together; no token but its own holds it


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from each start, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class Encoder:
    """Encodes texts with a tokenizer file, remembering the ids of up to ``remember`` pieces."""

    def __init__(self, path: str, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            content = f.read()
        splitter = json.loads(content).get("pre_tokenizer") or {}
        self._by_piece = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") \
            and not splitter.get("add_prefix_space") and not json.loads(content).get("normalizer")
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._mark = self._whole([_MARK])[0][0] if self._by_piece else None
        self._remember = remember
        self._known, self._ids, self._ends = pa.array([], pa.string()), np.zeros(0, ID), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, ID) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece ends, from 0."""
        # A mark behind white space or before an apostrophe would change how these are split.
        alone = [i for i, p in enumerate(pieces) if p[-1].isspace() or p[0] == "'" or _MARK in p]
        together = np.ones(len(pieces), bool)
        together[alone] = False
        joined = [p for p, t in zip(pieces, together) if t]
        # A few at a time, since the tokenizer holds far more per token than its id.
        groups = (_MARK.join(["", *joined[i:i + _TOGETHER]]) for i in range(0, len(joined), _TOGETHER))
        ids = np.concatenate([np.zeros(0, ID), *(self._whole([g])[0] for g in groups)])
        marks = np.flatnonzero(ids == self._mark)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[together] = np.diff(np.append(marks, len(ids))) - 1
        others = self._whole([pieces[i] for i in alone])
        sizes[alone] = [len(o) for o in others]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(ends[-1], ID)
        out[np.repeat(together, sizes)] = ids[ids != self._mark]
        for i, o in zip(alone, others):
            out[ends[i]:ends[i + 1]] = o
        return out, ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends, from 0. A null text has none."""
        if not self._by_piece:
            found = self._whole([t or "" for t in texts.to_pylist()])
            return np.concatenate([np.zeros(0, ID), *found]), np.cumsum([0, *map(len, found)])
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        start = offsets[0] if len(offsets) else 0
        text = np.frombuffer(data or b"", np.uint8)[start:offsets[-1]] if len(offsets) else np.zeros(0, np.uint8)
        offsets = offsets - start
        if not len(text):
            return np.zeros(0, ID), np.zeros(len(texts) + 1, np.int64)
        # Cut before a space or line break behind anything that surely isn't white space itself.
        cut = ((text == 0x20) | (text == 0x0A))
        cut[0] = False
        cut[1:] &= text[:-1] > 0x20
        cut[2:] &= ~((text[:-2] == 0xC2) & ((text[1:-1] == 0x85) | (text[1:-1] == 0xA0)))
        cut[3:] &= ~((text[:-3] >= 0xE1) & (text[:-3] <= 0xE3))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(text))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(text)).dictionary_encode()
        different = pieces.dictionary.cast(pa.string())

        at = pc.index_in(different, self._known)
        ids, ends = self._ids, self._ends
        if at.null_count:
            new = different.filter(at.is_null())
            new_ids, new_ends = self._learn(new.to_pylist())
            place = at.to_numpy(zero_copy_only=False)
            unknown = np.isnan(place)
            place[unknown] = len(self._known) + np.arange(len(new))
            ids, ends = np.concatenate([ids, new_ids]), np.concatenate([ends, ends[-1] + new_ends[1:]])
            if len(self._known) < self._remember:
                self._known, self._ids, self._ends = pa.concat_arrays([self._known, new]), ids, ends
            at = place.astype(np.int64)
        else:
            at = at.to_numpy()
        which = at[pieces.indices.to_numpy()]
        sizes = ends[which + 1] - ends[which]
        until = np.concatenate([[0], np.cumsum(sizes)])
        return _gather(ids, ends[which], sizes), until[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


def encode_documents(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids in bytes) of each document in batches of (doc_id, text), ``end_id`` last."""
    end = np.array([end_id], ID).tobytes()
    for batch in batches:
        # Slices of bounded text, so that what is held beside the batch is bounded too.
        slices = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
        for part in np.split(np.arange(len(slices)), np.flatnonzero(np.diff(slices)) + 1):
            if len(part):
                rows = batch.slice(part[0], len(part))
                ids, ends = encoder(path).encode(rows.column(1))
                for doc_id, a, b in zip(rows.column(0).to_pylist(), ends, ends[1:]):
                    yield doc_id, ids[a:b].tobytes() + end
    pa.default_memory_pool().release_unused()  # the worker lives on, beside the next stage's data
