"""Brands whose names are nearly the same.

Two names may differ in one edit for every five characters of the longer one.
A name that takes d edits to become another keeps, of any d + 1 pieces it is
cut into, at least one piece unchanged, and moved by d characters at most. So
the shorter name's pieces are looked up among the stretches of the longer one
at those places, and only the pairs found are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse.functions.text import trimmed

CHARACTERS_PER_EDIT = 5


def brand_lines(lines: DataFrame) -> DataFrame:
    """(brand_key, lines) of every brand, trimmed and lower-cased."""
    return lines.filter(F.col("brand").isNotNull()).groupBy(F.lower(trimmed(F.col("brand"))).alias("brand_key")) \
        .agg(F.count(F.lit(1)).alias("lines"))


def near_names(names: DataFrame, key: str) -> DataFrame:
    """(a, b, edits) for all pairs of distinct names with at most one edit per five characters of the longer; a < b.

    The longer name's length fixes the edits d, so a name is indexed once for
    each longer length it can meet, cut into d + 1 pieces of about equal length.
    """
    sized = names.select(F.col(key).alias("name"), F.length(key).alias("size"))
    # size <= longer, and longer - size <= longer div 5
    cut = sized.filter("size > 0").selectExpr("name", "size", f"explode(sequence(size, size * {CHARACTERS_PER_EDIT} div {CHARACTERS_PER_EDIT - 1} + 1)) AS longer") \
        .selectExpr("name", "size", "longer", f"longer div {CHARACTERS_PER_EDIT} AS most").filter("most > 0 AND longer - size <= most") \
        .selectExpr("name", "longer", "size", "most", "explode(sequence(0, most)) AS piece") \
        .selectExpr("name", "longer", "piece", "size * piece div (most + 1) AS start", "size * (piece + 1) div (most + 1) AS end", "most", "size") \
        .selectExpr("name AS shorter", "longer", "size", "piece", "substring(name, start + 1, end - start) AS part")
    # The same pieces, at every place they can have moved to in a name of the longer length.
    looked = sized.selectExpr("name", "size AS longer", f"size div {CHARACTERS_PER_EDIT} AS most").filter("most > 0") \
        .selectExpr("name", "longer", "most", "explode(sequence(longer - most, longer)) AS size") \
        .selectExpr("*", "explode(sequence(0, most)) AS piece") \
        .selectExpr("*", "size * piece div (most + 1) AS start", "size * (piece + 1) div (most + 1) AS end") \
        .selectExpr("*", "explode(sequence(greatest(0, start - most), least(longer - (end - start), start + most))) AS at") \
        .selectExpr("name", "longer", "size", "piece", "substring(name, at + 1, end - start) AS part").distinct()
    pairs = cut.join(looked, ["longer", "size", "piece", "part"]).filter(F.col("shorter") != F.col("name")) \
        .select(F.least("shorter", "name").alias("a"), F.greatest("shorter", "name").alias("b")).distinct()
    longest = F.greatest(F.length("a"), F.length("b"))
    return pairs.withColumn("edits", F.levenshtein("a", "b")).filter(F.col("edits") * CHARACTERS_PER_EDIT <= longest)


def brand_misspellings(lines: DataFrame) -> DataFrame:
    """Pairs of brand keys that are nearly the same, with their edits and catalogue lines."""
    brands = brand_lines(lines)
    count = lambda side: brands.select(F.col("brand_key").alias(f"brand_{side}"), F.col("lines").alias(f"lines_{side}"))
    pairs = near_names(brands, "brand_key").select(F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "edits")
    return pairs.join(count("a"), "brand_a").join(count("b"), "brand_b").select("brand_a", "brand_b", "edits", "lines_a", "lines_b")
