"""Token ids, packed sequences and token files, against the plain tokenizer and round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventhouse.llm import packing, tokenfiles, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts; the last ones repeat rows or have no id.
ROWS = [(5, "Some words, some more."), (2, None), (9, ""), (3, "long text " * 9000), (1, "ß 漢字\n\n\t x"), (4, "a b c"), (4, "a b c"),
        (None, "no id"), (-7, "<|endoftext|> isn't special")]


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(TOKENIZER)
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \0\n\t\r\x0b\x1c\x1f\x85\xa0 　'st.,!aB9é漢​_-<|>"), max_size=40) | st.none(), max_size=4))
def test_pieces_encode_like_the_whole_text(plain, texts):
    ids, ends = tokens.encoder(TOKENIZER).encode(pa.array(["x", *texts], pa.string()).slice(1))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [plain(t) for t in texts]


def test_a_full_memory_changes_nothing(plain):
    encoder = tokens.Encoder(TOKENIZER, remember=3)
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(["one two three", "four, five 'six\0 seven ", None]))
        assert ids.tolist() == plain("one two three") + plain("four, five 'six\0 seven ") and ends[-1] == ends[-2] == len(ids)


def documents(spark):
    return spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, piece int, ids string")


def test_every_token_is_packed_once_and_sequences_are_full(spark, plain):
    got = packing.packed_sequences(documents(spark), TOKENIZER).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault((r.doc_id, r.length if r.doc_id == 4 else 0), []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in ROWS:
        rows = sorted((r for r in got if r.doc_id == i), key=lambda r: (r.piece, r.start))
        ids = plain(text) + [2]
        copies = sum(x == i for x, _ in ROWS)
        assert [t for r in rows[::copies] for t in np.frombuffer(r.ids, tokens.ID)] == ids
        assert all(r.length == 1024 for r in rows if r.piece) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    for rows in by_sequence.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert len(by_sequence) == -(-sum(r.length for r in got) // 1024)
    assert packing.packed_sequences(documents(spark).limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 300, 3000)
    capacity = np.array([1000, 8, 200_000], float)
    place, offset = packing.best_fit(lengths, capacity, np.array([1, 0.5, 0.5]), rule)
    load = np.array([np.bincount(place, w) for w in (lengths, np.ones(3000), lengths ** 2)]).T
    assert (load <= capacity).all()
    for s in range(place.max() + 1):
        i = np.flatnonzero(place == s)
        i = i[np.argsort(offset[i])]
        assert offset[i].tolist() == [0, *np.cumsum(lengths[i])[:-1]]
    assert len(load) <= 1.3 * np.ceil((np.array([lengths.sum(), 3000, (lengths ** 2).sum()]) / capacity).max())


def test_best_fit_places_like_a_search_over_all_sequences():
    lengths = np.random.default_rng(5).integers(1, 900, 400)
    place, _ = packing.best_fit(lengths, np.array([1024, 1024, 1024 ** 2], float), np.array([1.0, 0, 0]))
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(1024 - n)
    assert place.max() + 1 == len(free)


def test_token_files_round_trip(spark, plain, scratch, monkeypatch):
    monkeypatch.setattr(tokenfiles, "CHARS_PER_FILE", 30_000)
    tokenfiles.write_token_files(documents(spark), f"{scratch}/tokens", TOKENIZER)
    got = tokenfiles.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    want = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in want]
    start = 0
    for r, (_, text) in zip(got, want):
        assert (r.start, np.frombuffer(r.ids, tokens.ID).tolist()) == (start, plain(text) + [2])
        start += r.n_tokens
    some = tokenfiles.read_token_files(spark, f"{scratch}/tokens", [4, 9, 1000]).collect()
    assert sorted((r.doc_id, r.start) for r in some) == sorted((r.doc_id, r.start) for r in got if r.doc_id in (4, 9))
    # A file is a plain zstandard stream of all its ids.
    files = sorted(f for f in os.listdir(f"{scratch}/tokens") if f.startswith("part-"))
    assert len(files) > 1
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f"{scratch}/tokens/{f}", "rb"), read_across_frames=True).read()
                     for f in files)
    assert whole == b"".join(r.ids for r in got)


def test_damage_is_found(spark, scratch):
    tokenfiles.write_token_files(documents(spark), f"{scratch}/tokens", TOKENIZER)
    file = next(f for f in os.listdir(f"{scratch}/tokens") if f.startswith("part-"))
    content = bytearray(open(f"{scratch}/tokens/{file}", "rb").read())
    content[-30] ^= 1
    with pytest.raises(ValueError):
        tokenfiles.seek_table(bytes(content))


def test_empty_table_gives_no_rows(spark, scratch):
    tokenfiles.write_token_files(documents(spark).limit(0), f"{scratch}/tokens", TOKENIZER)
    assert tokenfiles.read_token_files(spark, f"{scratch}/tokens").count() == 0


def test_copies_of_a_piece_can_be_kept_apart(spark):
    rng = np.random.default_rng(8)
    lengths, copy_of = np.repeat(rng.integers(1, 300, 400), 3), np.repeat(np.arange(400), 3)
    place, _ = packing.best_fit(lengths, np.array([1024, 1024, 1024 ** 2], float), np.array([1, 0.01, 0.01]), copy_of=copy_of)
    assert len(set(zip(copy_of, place))) == 1200
    assert place.max() + 1 <= 1.02 * -(-lengths.sum() // 1024)
    rows = [(1, 0, 0, 10, "x", 5)] * 4 + [(2, 0, 0, 10, "y", 6)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, _group string, sequence_id int")
    found = packing.pack(pieces, 1, copies_apart=True).collect()
    assert len({r.sequence_id for r in found}) == 4 and sorted(r._group for r in found) == ["x"] * 4 + ["y"]
