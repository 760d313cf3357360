"""Mixing sources to target weights, in built-in column functions.

Each source gets a target number of words. Its documents lie on a line in an
order drawn by hash, and the mix takes the line as often as the target asks:
whole rounds, then documents up to where the target is reached. The line is
cut into blocks of about equal size. How many blocks of each source an output
shard gets is drawn by a splitting tree: each node halves its shards and draws
the left half's blocks without replacement (a multivariate hypergeometric
draw), so quotas stay exact at every node. A shard takes its number of the
source's blocks, no two shards the same ones, and shuffles their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.session import checkpoint_root

WEIGHTS = (5, 2, 1)
_SPACE = " \t\n\x0b\f\r"
_DRAWS = 1 << 52  # so that draws are exact as doubles
_COARSE = 1 << 40
BLOCKS_PER_SHARD = 64
SHARD_BYTES = 64 << 20
MOST_SHARDS = 1 << 16  # the splitting tree's root deals out the blocks of all of them, one by one


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{_SPACE}]+"))).cast("long")


def measured(docs: DataFrame, keep: list[str], seed: int = 0) -> DataFrame:
    """(document, source, size, draw): the columns to ``keep`` in one, the size in words and a place on the line."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return docs.select(F.struct(*keep).alias("document"), "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """(source, number, source_size, target) for sources (source, source_size).

    Sources in code point order, null last, have the ``weights`` in turn and
    share the sum of all sizes. A target stops at ``most`` times its source's
    size; what is over is shared among the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights)))).cast("double")
    shares = sources.withColumns({"number": number, "weight": weight, "cap": F.col("source_size") * float(most)})
    # In order of how soon they are full: what is left for a source and all after it, by weight.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everyone = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everyone) - F.sum("cap").over(order) + F.col("cap")
    behind = F.sum("weight").over(everyone) - F.sum("weight").over(order) + F.col("weight")
    shares = shares.withColumn("level", left / behind)
    target = F.least("cap", F.max("level").over(everyone) * F.col("weight"))
    return shares.select("source", "number", F.col("source_size"), target.alias("target"))


def _amounts(docs: DataFrame, weights: tuple[int, ...], most: int, top_ups: int = 3) -> DataFrame:
    """Per source, the whole rounds to take, and of the last round the draws up to ``cut`` and those in ``more``."""
    lines = docs.groupBy("source", "draw").agg(F.sum("size").alias("size")).checkpoint()
    sources = targets(lines.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("rounds", rounds.cast("int")) \
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")).checkpoint()
    lines = lines.join(sources.select(F.col("source").alias("s"), "number", "rest"), F.col("source").eqNullSafe(F.col("s"))) \
        .select("number", "draw", "size", "rest", F.floor(F.col("draw") / _COARSE).alias("stretch"))
    # The stretch of the line in which the target is reached, then the document.
    along = Window.partitionBy("number").orderBy("stretch")
    edge = lines.groupBy("number", "stretch", "rest").agg(F.sum("size").alias("length")) \
        .withColumn("before", F.sum("length").over(along) - F.col("length")) \
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("length"))) \
        .select("number", "stretch", "before")
    inside = lines.join(edge, ["number", "stretch"]).withColumn(
        "until", F.col("before") + F.sum("size").over(Window.partitionBy("number").orderBy("draw")))
    fits = F.col("until") <= F.col("rest")
    reached = inside.groupBy("number").agg(
        F.coalesce(F.max(F.when(fits, F.col("draw"))), F.min("stretch") * _COARSE - 1).alias("cut"),
        (F.min("rest") - F.coalesce(F.max(F.when(fits, F.col("until"))), F.min("before"))).alias("short"))
    sources = sources.join(reached, "number", "left").withColumns(
        {"cut": F.coalesce("cut", F.lit(-1)), "short": F.coalesce("short", F.lit(0.0)), "more": F.array().cast("array<bigint>")})
    # Documents further down the line fill what is still missing, each the nearest to it in size.
    for _ in range(top_ups):
        sources = sources.checkpoint()
        wanted = sources.filter(F.col("short") > 0).select("number", "cut", "short", "more")
        gap = F.abs(F.col("size") - F.col("short"))
        free = (F.col("draw") > F.col("cut")) & ~F.array_contains("more", F.col("draw"))
        best = lines.join(wanted, "number").filter(free & (gap < F.col("short"))) \
            .groupBy("number").agg(F.min(F.struct(gap.alias("gap"), "draw", "size")).alias("best"))
        sources = sources.join(best, "number", "left").withColumns({
            "more": F.when(F.col("best").isNull(), F.col("more")).otherwise(F.array_append("more", F.col("best.draw"))),
            "short": F.col("short") - F.coalesce("best.size", F.lit(0))}).drop("best")
    return sources.checkpoint()


def _quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(number, block, shard): which shard takes each block of each source."""
    nodes = sources.agg(F.sort_array(F.collect_list(F.struct("number", "quota"))).alias("quotas")).select(F.lit(1).alias("node"), "quotas")
    draw = f"shiftrightunsigned(xxhash64({seed}, node, s.number, j), 12) / {float(_DRAWS)}D"
    # For each source in turn, each of its blocks goes left with the chance of the places left there.
    split = f"""aggregate(quotas,
        array(named_struct('took', 0L, 'places', aggregate(quotas, 0L, (a, s) -> a + s.quota) div 2,
                           'blocks', aggregate(quotas, 0L, (a, s) -> a + s.quota))),
        (done, s) -> concat(done, array(aggregate(if(s.quota > 0, sequence(1L, s.quota), cast(array() as array<bigint>)),
            named_struct('took', 0L, 'places', element_at(done, -1).places, 'blocks', element_at(done, -1).blocks),
            (now, j) -> if({draw} * now.blocks < now.places,
                named_struct('took', now.took + 1L, 'places', now.places - 1L, 'blocks', now.blocks - 1L),
                named_struct('took', now.took, 'places', now.places, 'blocks', now.blocks - 1L))))))"""
    half = lambda quota: f"transform(quotas, (s, i) -> named_struct('number', s.number, 'quota', {quota}))"
    for _ in range(shards.bit_length() - 1):
        nodes = nodes.withColumn("left", F.expr(split)).select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.expr(half("left[i + 1].took")).alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.expr(half("s.quota - left[i + 1].took")).alias("quotas")))).alias("n")).select("n.*")
    leaves = nodes.select((F.col("node") - shards).alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    until = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    return leaves.withColumn("until", until).filter(F.col("quota") > 0) \
        .select("number", "shard", F.explode(F.sequence(F.col("until") - F.col("quota"), F.col("until") - 1)).alias("block"))


def mix(docs: DataFrame, shards: int = 64, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 0) -> DataFrame:
    """The mix of ``measured`` documents: a row for each time one is taken, and one for each not taken.

    Adds source_size and target of the source, ``copies`` (how often the
    document is taken, at most ``most``), ``copy`` from 1, and its ``shard``
    and ``place`` there; these three are null if it isn't taken. ``shards`` is
    a power of two. Results depend on the rows and the seed alone. Rows equal
    in doc_id and text are taken together; documents without words count as
    size 0. An empty table gives an empty mix.
    """
    if shards & (shards - 1) or shards < 1:
        raise ValueError("shards must be a power of two")
    checkpoint_root(docs.sparkSession)
    sources = _amounts(docs, weights, most)
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    blocks = F.ceil(F.col("source_size") * shards * BLOCKS_PER_SHARD / F.greatest(everything, F.lit(1)))
    reached = F.floor((F.col("cut") + 1) / _DRAWS * F.col("blocks")) + 1
    sources = sources.withColumn("blocks", F.greatest(blocks, F.lit(1))) \
        .withColumn("quota", F.col("rounds") * F.col("blocks") + F.when((F.col("cut") >= 0) | (F.size("more") > 0),
                                                                       F.least(reached, "blocks")).otherwise(0)).checkpoint()
    named = sources.withColumnRenamed("source", "s")
    last = (F.col("draw") <= F.col("cut")) | F.array_contains("more", F.col("draw"))
    taken = docs.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s") \
        .withColumn("copies", F.least(F.col("rounds") + F.when(last, 1).otherwise(0), F.lit(most)))
    taken = taken.withColumn("copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))).otherwise(F.array(F.lit(None).cast("int")))))
    block = (F.col("copy") - 1) * F.col("blocks") + F.floor(F.col("draw") / _DRAWS * F.col("blocks"))
    taken = taken.withColumn("block", F.when(F.col("copy").isNotNull(), F.least(block, F.col("quota") - 1)))
    return taken.join(_quotas(sources, shards, seed).checkpoint(), ["number", "block"], "left") \
        .select("document", "source", "size", "source_size", "target", "copies", "copy", "shard",
                F.when(F.col("copy").isNotNull(), F.xxhash64(F.lit(seed), "draw", "copy")).alias("place"))


def mixed(docs: DataFrame, shards: int | None = None, **options) -> DataFrame:
    """The documents of the mix with all their columns, as often as it takes them, shard by shard in shuffled order.

    By default shards hold about ``SHARD_BYTES`` of text, but there are 64 of them at least.
    """
    if shards is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = min(max(64, 1 << (size // SHARD_BYTES).bit_length()), MOST_SHARDS)
    return mix(measured(docs, docs.columns), shards, **options).filter(F.col("copy").isNotNull()) \
        .repartition(shards, "shard").sortWithinPartitions("shard", "place").select("document.*")
