"""Product dimension from catalogue files: current rows, version history, conflicts, brand spellings.

Catalogue files are applied in landing order (the file's landed_at, then
line_no). The current row per product is a ``max_by`` aggregate, which Spark
combines partially in every task, so a product repeated across many lines
never gathers its lines in one place. The version history orders a
product's states by file; a product has at most one state per catalogue
file, so those windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.functions.rules import INTEGER_PATTERN
from eventhouse.functions.text import trimmed

ATTRS = ["category_id", "category_code", "brand"]


def usable_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Catalogue lines with a 64-bit integer product_id and text fields of at most 255 characters,
    with their file's landed_at."""
    pid = F.when(F.col("product_id").rlike(INTEGER_PATTERN), F.col("product_id").try_cast("bigint"))
    short = [F.coalesce(F.length(c) <= 255, F.lit(True)) for c in ATTRS]
    ok = pid.isNotNull()
    for s in short:
        ok = ok & s
    landed = files.select("file_name", "landed_at")
    return lines.filter(ok).select(pid.alias("product_id"), *ATTRS, "file_name", "line_no") \
        .join(landed, "file_name")


def latest_lines(usable: DataFrame) -> DataFrame:
    """The usable line of each product that landed last."""
    row = F.struct(*[c for c in usable.columns if c != "product_id"])
    return usable.groupBy("product_id").agg(F.max_by(row, F.struct("landed_at", "file_name", "line_no")).alias("r")) \
        .select("product_id", "r.*")


def current_products(latest: DataFrame) -> DataFrame:
    """Products with their attributes and the file and line these come from."""
    return latest.select("product_id", *ATTRS, F.col("file_name").alias("source_file"),
                         F.col("line_no").cast("bigint").alias("source_line"))


def upsert_catalog(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One current row per product_id: the last line in landing order wins whole, NULLs included."""
    return current_products(latest_lines(usable_lines(lines, files)))


def catalog_states(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each product's attributes after each file that names it: the file's last line for the product."""
    return usable_lines(lines, files).groupBy("product_id", "file_name", "landed_at").agg(
        F.max_by(F.struct(*ATTRS), F.col("line_no")).alias("s")).select("product_id", "s.*", "landed_at", "file_name")


def versions(states: DataFrame) -> DataFrame:
    """Validity intervals of each product's attributes, one row per version, with the file that began it."""
    w = Window.partitionBy("product_id").orderBy("landed_at", "file_name")
    now, before = F.struct(*ATTRS), F.lag(F.struct(*ATTRS)).over(w)
    changed = states.withColumn("_changed", before.isNull() | ~now.eqNullSafe(before)).filter("_changed")
    return changed.select("product_id", *ATTRS, F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(w).alias("valid_to"), "file_name") \
        .withColumn("is_current", F.col("valid_to").isNull())


def catalog_scd2_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Validity intervals of each product's attributes, one row per version."""
    return versions(catalog_states(lines, files)).drop("file_name")


def complete_products(usable: DataFrame) -> DataFrame:
    """One record per product, with gaps of its newest line filled from its earlier ones, and then from its category.

    A value that is NULL or only white space is missing. The category code is
    the last one beside the product's category id (compared without leading
    zeros), or, where the product has no code there, the one that most products
    of the category have; ``code_source`` tells which.
    """
    place = F.struct("landed_at", "file_name", "line_no")
    there = lambda c: F.length(F.regexp_replace(c, r"(?U)\s+", "")) > 0
    last = lambda c: F.max_by(c, F.when(there(c), place))
    number = lambda c: F.regexp_replace(c, "^0+(?=.)", "")
    lines = usable.withColumn("_category", F.when(there("category_id"), number("category_id")))
    # Per product and category the last code, so that a product's lines are aggregated before they meet.
    codes = lines.groupBy("product_id", "_category").agg(
        last("brand").alias("brand"), F.max(F.when(there("brand"), place)).alias("brand_at"),
        last("category_id").alias("category_id"), F.max(F.when(there("category_id"), place)).alias("category_at"),
        last("category_code").alias("code"), F.max(F.when(there("category_code"), place)).alias("code_at"))
    own = codes.groupBy("product_id").agg(
        F.max_by("brand", "brand_at").alias("brand"), F.max_by(F.struct("category_id", "_category", "code"), "category_at").alias("c"),
        F.max_by("code", "code_at").alias("any_code"))
    own = own.select("product_id", "c.category_id", "c._category", "brand",
                     F.when(F.col("c.category_id").isNull(), F.col("any_code")).otherwise(F.col("c.code")).alias("own_code"))
    usual = own.filter(F.col("own_code").isNotNull() & F.col("_category").isNotNull()).groupBy("_category", "own_code") \
        .agg((-F.count(F.lit(1))).alias("n")).groupBy("_category").agg(F.min(F.struct("n", "own_code")).alias("u")) \
        .select("_category", F.col("u.own_code").alias("usual_code"))
    return own.join(usual, "_category", "left").select(
        "product_id", "category_id", F.coalesce("own_code", "usual_code").alias("category_code"), "brand",
        F.when(F.col("own_code").isNotNull(), "product").when(F.col("usual_code").isNotNull(), "category").alias("code_source"))


def catalog_key_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids (as written) whose catalogue lines carry two or more distinct attribute triples."""
    keyed = lines.filter(F.col("product_id").isNotNull())
    per = keyed.groupBy("product_id").agg(
        F.countDistinct(F.struct(*ATTRS)).alias("versions"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"))
    return per.filter(F.col("versions") >= 2)


def brand_spelling_variants(lines: DataFrame) -> DataFrame:
    """Brand keys (trimmed, lower-cased) with two or more raw spellings."""
    b = lines.filter(F.col("brand").isNotNull()).select("brand", F.lower(trimmed(F.col("brand"))).alias("brand_key"))
    per = b.groupBy("brand_key").agg(F.array_sort(F.collect_set("brand")).alias("spellings"),
                                     F.count(F.lit(1)).alias("lines"))
    return per.filter(F.size("spellings") >= 2)
