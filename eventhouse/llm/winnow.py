"""Document fingerprints by winnowing, in built-in column functions.

Every run of ``k`` words is hashed from the hashes of its words. Of each
``window`` consecutive hashes the smallest is chosen, the rightmost of equal
ones, and kept with its position. Two texts that share ``window + k - 1``
words in a row therefore share a chosen hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_LOW = (1 << 32) - 1


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint", k: int = 3, window: int = 4) -> DataFrame:
    """``docs`` with an array column ``to`` of (hash, position), in the order of the text.

    Words are runs of characters other than ASCII white space. A text of fewer
    than ``k`` words has the hash of all its words; a null text or one without
    words has an empty fingerprint. Positions count words from 0.
    """
    words, grams, lows = (f"{to}_{x}" for x in ("words", "grams", "lows"))  # dropped at the end
    trimmed = F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACE))
    out = docs.withColumn(words, F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, f"[{_SPACE}]+"), lambda w: F.xxhash64(w))))
    at = lambda array, i, step: F.get(F.col(array), i + step) if step else F.get(F.col(array), i)
    starts = F.slice(F.col(words), 1, F.greatest(F.size(words) - k + 1, F.lit(1)))
    out = out.withColumn(grams, F.transform(starts, lambda w, i: F.xxhash64(w, *(at(words, i, j) for j in range(1, k)))))
    # The upper half of the hash orders the run; the lower half prefers the rightmost.
    order = lambda h, i: h.bitwiseAND(F.lit(~_LOW)).bitwiseOR(F.lit(_LOW) - i)
    out = out.withColumn(lows, F.transform(F.col(grams), order))
    full = F.slice(F.col(lows), 1, F.greatest(F.size(lows) - window + 1, F.lit(1)))
    chosen = F.array_distinct(F.transform(full, lambda h, i: F.least(h, *(at(lows, i, j) for j in range(1, window)))
                                          if window > 1 else h))
    position = lambda low: (F.lit(_LOW) - low.bitwiseAND(F.lit(_LOW))).cast("int")
    out = out.withColumn(to, F.transform(chosen, lambda low: F.struct(
        F.get(F.col(grams), position(low)).alias("hash"), position(low).alias("position"))))
    return out.drop(words, grams, lows)


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; two empty ones are alike."""
    a, b = a["hash"], b["hash"]
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def digest(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits; equal fingerprints have equal digests."""
    return F.lpad(F.lower(F.hex(F.xxhash64(fingerprint))), 16, "0")
