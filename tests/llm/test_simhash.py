"""SimHash near-dedup against brute force over small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from eventhouse.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], ids: list, max_bits: int) -> list:
    left, out = set(range(len(prints))), [None] * len(prints)
    while left:
        todo = [left.pop()]
        group = list(todo)
        while todo:
            i = todo.pop()
            near = [j for j in left if bin(prints[i] ^ prints[j]).count("1") <= max_bits]
            left.difference_update(near)
            todo += near
            group += near
        smallest = min((ids[i] for i in group if ids[i] is not None), default=None)
        for i in group:
            out[i] = smallest
    return out


def test_fingerprint_follows_the_majority_of_shingles():
    for text in [None, "", " \n\t", "One", "one TWO", "a b c d e\x0bf\x85g", "É è A b c", "x " * 700, "ß" * 5000]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits,dense", [(2, 64), (2, 2), (1, 2), (3, 2), (0, 2)])
def test_links_connect_what_brute_force_connects(spark, max_bits, dense):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 1 << 63, (1 << 64) - 1}
    for centre in list(prints)[:8]:
        for _ in range(12):  # chains and families around a centre
            for _ in range(rng.randint(1, 3)):
                centre ^= 1 << rng.randrange(64)
            prints.add(centre)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.similar_fingerprints(nodes, max_bits, dense=dense)
    for a, b in links.collect():
        assert bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits
    found = dict(map(tuple, simhash.connected_components(links).collect()))
    want = plain_components(prints, signed, max_bits)
    assert [found.get(p, p) for p in signed] == want


def test_odd_rows_have_a_defined_component(spark):
    rows = [(3, "a b c d"), (1, "A B c D"), (None, "a b c d"), (5, None), (4, "  "), (None, "only here"), (7, "x"), (7, "x"),
            (8, "word " * 3000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, fingerprint string")
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t in rows]
    want = plain_components(prints, [i for i, _ in rows], 2)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    assert got == sorted(zip([i for i, _ in rows], signed, want), key=str)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted(
        [(1, "A B c D"), (-1, "a b c d"), (4, "  "), (-1, "only here"), (7, "x"), (8, "word " * 3000)])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_a_row_where_ids_repeat(spark):
    a, b, c = "red green blue", "one two three four", "x y z"
    rows = [(5, a), (7, a), (5, b), (3, b), (9, a), (9, c), (9, c), (2, "u v w"), (2, "k l m")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(2, "k l m"), (2, "u v w"), (3, b), (5, a), (9, c)]
