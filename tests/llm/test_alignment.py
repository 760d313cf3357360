"""Token alignment compared with one that looks at every pair of token ends."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventhouse.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# made-up texts: control strings, odd white space, characters of several bytes, and one that the second model writes like a space
TEXTS = ["The cat sat on the mat. The cat sat.", "The cat sat on the mat. The cat sat.", "", None, "x", " ", "  two  spaces \n\tand lines\r\n", "été déjà vu 漢字 🙂🙂",
         "<s> not a </s> mark <|endoftext|>", "under▁line", "a b　c", "the " * 3000, "\0", "antidisestablishmentarianism " * 40]


def plain(texts):
    tokens_a, tokens_b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokens_a.encode_special_tokens = True
    found = []
    for text in texts:
        a, b, whole = [], [], (" " + (text or "")).encode()
        if text:
            encoded = tokens_a.encode(" " + text, add_special_tokens=False)
            sizes = [len(tokens_a.id_to_token(i)) for i in encoded.ids]
            a = list(zip(np.cumsum(sizes).tolist(), encoded.ids))
            parts = [bytes([int(p[3:5], 16)]) if tokens_b.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in ((i, tokens_b.id_to_piece(i)) for i in tokens_b.encode(text))]
            b = list(zip(np.cumsum(list(map(len, parts))).tolist(), tokens_b.encode(text)))
            if b"".join(parts) != whole:
                a, b = [], []
        ends = sorted({e for e, _ in a} & {e for e, _ in b})
        groups = [",".join(str(i) for e, i in a if lo < e <= hi) + "|" + ",".join(str(i) for e, i in b if lo < e <= hi)
                  for lo, hi in zip([0, *ends], ends)]
        links = [(dict(a)[e], dict(b)[e]) for e in ends]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(link for *_, links, _ in found for link in links)
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(n_a, n_b, n, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, n, links, digest in found]


def test_equals_a_plain_alignment(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "The cat", 7), (3, "The cat", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found = alignment.aligned(docs, A, B).collect()
    want = [(i, *r) for (i, _, _), r in zip(rows, plain([t for _, t, _ in rows]))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert alignment.aligned(docs.limit(0), A, B).collect() == []


def test_bitmaps_are_packed_only_where_that_is_shorter():
    places = np.array([3, 700, *range(0, 1000, 2)])
    packed, found = alignment.bitmaps(places, np.array([2, 502]), 1000)
    assert packed.to_pylist() == [False, True]
    first, second = found.to_pylist()
    assert np.frombuffer(first, "<u2").tolist() == [3, 700] and len(second) == 125
    assert np.flatnonzero(np.unpackbits(np.frombuffer(second, np.uint8), count=1000)).tolist() == list(range(0, 1000, 2))
