"""Text quality by compression: which labelled text does a document resemble?

A zstandard dictionary is built from text labelled good and one from text
labelled bad. A document that compresses better with the first is more like
good text; the difference of its two compressed sizes over its own size, put
through a logistic curve fitted on other labelled documents, is its score.
Each few KB of a text are compressed on their own: in a longer stretch, the
text before serves as the dictionary and the labelled text no longer counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BYTES = 1000
STRETCH_BYTES = 4000  # compressed on its own


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries (of bad and of good text), and the logistic curve of the size difference."""
    bad: bytes
    good: bytes
    slope: float
    intercept: float
    level: int = 3


def _dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, chunks).as_bytes()
    except zstandard.ZstdError:  # too few chunks to choose from: they are the dictionary themselves
        return b"".join(chunks)[-size:]


def differences(texts: Iterator[str | None], model: QualityModel) -> list[float]:
    """How many bytes the good dictionary saves over the bad one, per byte of each text; 0 for an empty one."""
    options = dict(level=model.level, write_content_size=False, write_checksum=False, write_dict_id=False)
    sizes = []
    for content in (model.bad, model.good):
        words = zstandard.ZstdCompressionDict(content) if content else None
        if words:
            words.precompute_compress(level=model.level)
        sizes.append(zstandard.ZstdCompressor(dict_data=words, **options).compress)
    bad, good = sizes

    def saved(b: bytes) -> int:
        stretches = (b[i:i + STRETCH_BYTES] for i in range(0, len(b), STRETCH_BYTES))
        return sum(len(bad(s)) - len(good(s)) for s in stretches)

    encoded = ((t or "").encode("utf-8", "surrogatepass") for t in texts)
    return [saved(b) / len(b) if b else 0.0 for b in encoded]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with targets drawn in a little as Platt scaling does."""
    ones, zeros = y.sum(), (1 - y).sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    inputs, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        w = w + np.linalg.solve(curve, inputs.T @ (target - p) - 1e-6 * w)
    return float(w[0]), float(w[1])


def _share(draw: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1."""
    return F.shiftrightunsigned(draw, 11) / float(1 << 53)


def fit(docs: DataFrame, labels: DataFrame, dictionary_bytes: int = 112_640, chunks: int = 4000, sample_rows: int = 50_000) -> QualityModel:
    """Fit on documents (doc_id, text) and labels (doc_id, quality), where quality is 1 for good and 0 for bad text.

    The sample is bounded: about ``sample_rows`` labels drawn by hash. Half of
    their documents give ``chunks`` pieces of 1000 bytes per label, from
    anywhere in the texts, for the dictionaries; the other half fits the
    curve. Rows without a label take no part. Without any labels every score
    is one half.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = _share(F.xxhash64(F.lit("sample"), "doc_id")) < sample_rows / max(1, labels.count())
    # The sample is small enough to send everywhere, whatever the number of labels.
    rows = docs.select("doc_id", "text").join(F.broadcast(labels.filter(drawn)), "doc_id")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        return pd.Series([[b[i:i + CHUNK_BYTES] for i in range(0, len(b), CHUNK_BYTES)] for b in encoded])

    # Each sample is drawn by hash at the rate that its size asks for, so only the sample leaves the tasks.
    totals = rows.filter(half == 0).groupBy("quality").agg(F.sum(F.ceil(F.octet_length("text") / CHUNK_BYTES)).alias("pieces")).collect()
    rate = F.create_map(*(F.lit(x) for r in totals for x in (r.quality, 2.0 * chunks / max(1, r.pieces or 0)))) if totals else F.create_map(F.lit(0), F.lit(0.0))
    draw = F.xxhash64("doc_id", "at")
    pieces = rows.filter(half == 0).select("quality", F.posexplode(cut("text")).alias("at", "piece"), "doc_id") \
        .filter(_share(draw) < rate[F.col("quality")])
    order = Window.partitionBy("quality").orderBy(draw, "piece")
    chosen = pieces.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= chunks).orderBy("quality", "n").collect()
    bad, good = (_dictionary([bytes(r.piece) for r in chosen if r.quality == q], dictionary_bytes) for q in (0, 1))
    model = QualityModel(bad, good, 0.0, 0.0)

    @F.pandas_udf("double")
    def difference(texts: pd.Series) -> pd.Series:
        return pd.Series(differences(texts, model), dtype=float)

    seen = rows.filter(half == 1).select(difference("text").alias("x"), "quality").orderBy("x", "quality").collect()
    slope, intercept = _logistic(np.array([r.x for r in seen]), np.array([r.quality for r in seen], float)) if seen else (0.0, 0.0)
    return QualityModel(bad, good, slope, intercept)


def with_score(docs: DataFrame, model: QualityModel, to: str = "score") -> DataFrame:
    """``docs`` with the score of each whole ``text`` in column ``to``: from 0 to 1, higher for better text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array(differences(texts, model), float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -500, 500))))

    return docs.withColumn(to, score("text"))
