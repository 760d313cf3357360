"""Token files: documents' ids in zstandard frames that can be read one by one.

A file is a run of zstandard frames, one per document, and a seek table at its
end, which holds every document's id, place, number of ids and checksum. The
table is a skippable frame, so a file is also a plain zstandard stream of all
its ids. Readers take the table and decompress only the frames they want.

Files are written by Spark's text writer, whose commits survive lost
executors and reach any storage that Spark writes to. It ends each record with
a line break; every record therefore ends in a skippable frame that counts
the break as its content.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.llm.tokens import ID, encode_documents

ENTRY = np.dtype([("named", "<u4"), ("crc32", "<u4"), ("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8"), ("ids", "<u8")])
_SKIPPED = "<II"  # magic number and size of a skippable frame
_SKIPPABLE = 0x184D2A50
_FOOTER = "<QI4s"  # entries, their checksum, mark; a line break follows
_MARK = b"TOKS"
_RECORD = 4 << 20
CHARS_PER_FILE = 24 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, level: int = 3) -> None:
    """Encode every document (doc_id, text) and write its ids, ``end_id`` last, in ascending doc_id order.

    Files hold about ``CHARS_PER_FILE`` characters of text. Documents without
    a doc_id come first; those with equal ids are ordered by text. A null text
    has the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=level).compress
        entries, parts, held, offset = [], [], 0, 0
        record = lambda content: pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["record"])
        for doc_id, ids in encode_documents(batches, tokenizer, end_id):
            frame = squeeze(ids)
            entries.append((doc_id is not None, zlib.crc32(ids), doc_id or 0, offset + held, len(frame), len(ids) // ID.itemsize))
            parts.append(frame)
            held += len(frame)
            if held >= _RECORD:
                yield record(b"".join([*parts, struct.pack(_SKIPPED, _SKIPPABLE, 1)]))
                offset, held, parts = offset + held + struct.calcsize(_SKIPPED) + 1, 0, []
        table = np.array(entries, ENTRY).tobytes()
        tail = table + struct.pack(_FOOTER, len(entries), zlib.crc32(table), _MARK)
        yield record(b"".join([*parts, struct.pack(_SKIPPED, _SKIPPABLE, len(tail) + 1), tail]))

    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(chars // CHARS_PER_FILE + 1, "doc_id") \
        .sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(path)


def seek_table(content: bytes) -> np.ndarray:
    """The entries of a token file, checked."""
    end = len(content) - 1 - struct.calcsize(_FOOTER)
    entries, crc, mark = struct.unpack(_FOOTER, content[end:-1])
    table = content[end - entries * ENTRY.itemsize:end]
    if mark != _MARK or zlib.crc32(table) != crc:
        raise ValueError("not a token file, or its seek table is damaged")
    return np.frombuffer(table, ENTRY)


def read_token_files(spark, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files, of all documents or of those asked for.

    ``start`` counts the ids of all documents before this one over all files.
    Only the frames of documents asked for are decompressed; a frame that
    doesn't match its checksum raises ValueError.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    types = pa.schema([("file", pa.int64()), ("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [int(seek_table(c.as_py())["ids"].sum()) for c in batch.column(1)], pa.int64())], ["file", "total"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                table = seek_table(content)
                before = np.cumsum(table["ids"]) - table["ids"]
                chosen = np.arange(len(table)) if wanted is None else np.flatnonzero((table["named"] == 1) & np.isin(table["doc_id"], wanted))
                rows, held = [], 0
                for i in chosen:
                    e = table[i]
                    ids = expand(content[int(e["offset"]):int(e["offset"] + e["size"])])
                    if zlib.crc32(ids) != e["crc32"]:
                        raise ValueError(f"damaged frame of document {e['doc_id']}")
                    rows.append((number, int(e["doc_id"]) if e["named"] else None, int(before[i]), len(ids) // ID.itemsize, ids))
                    held += len(ids)
                    if held >= _RECORD or i == chosen[-1]:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                        rows, held = [], 0

    # Files are numbered by Spark in the order of their partitions.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path) \
        .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
    sums = files.mapInArrow(totals, "file long, total long") \
        .select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("earlier"))
    rows = files.mapInArrow(decode, "file long, doc_id long, before long, n_tokens long, ids binary")
    # One row per file, fewer than the file listing that Spark's driver holds already.
    return rows.join(F.broadcast(sums), "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")
