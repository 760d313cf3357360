"""Basket and browsing-graph jobs: product pairs, itemsets, transitions, PageRank, components.

Pair counts are exact. Products seen in fewer baskets than the minimum
support are pruned first (a pair is never more frequent than its rarer
product), then baskets are self-joined on the session id with product_a <
product_b and counted with partial aggregation. The pair set of one basket
is bounded by its size, which for the longest crawler sessions is a few
hundred products.

Iterative jobs (PageRank, connected components) cut their lineage with
``checkpoint()`` into the shared checkpoint folder every few rounds, so a
lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.functions.text import norm_type
from eventhouse.operators.sessions import sessions_only, viewed_products
from eventhouse.session import checkpoint_root

CHECKPOINT_EVERY = 5


def purchase_baskets(events: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) of purchases in real sessions."""
    s = sessions_only(events)
    return s.filter((F.col("kind") == "purchase") & F.col("product_id").isNotNull()) \
        .select("user_session", "product_id").distinct()


def view_baskets(events: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) of views in real sessions."""
    return viewed_products(events).select("user_session", "product_id").distinct()


def write_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed into the shared folder, for sets read by several branches."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def pair_counts(baskets: DataFrame, min_support: int, written: bool = False) -> DataFrame:
    """Unordered product pairs (product_a < product_b) in at least ``min_support`` baskets.

    The baskets feed both the pruning count and the self-join, so they are
    written once unless the caller already did (``written``).
    """
    if not written:
        baskets = write_once(baskets)
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= min_support).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("user_session", F.col("product_id").alias("product_a"))
    b = kept.select("user_session", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "user_session").filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support")) \
        .filter(F.col("support") >= min_support)


def co_view_pairs(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Product pairs viewed together in at least ``min_sessions`` sessions."""
    return pair_counts(view_baskets(events), min_sessions).withColumnRenamed("support", "sessions")


def frequently_bought_together(events: DataFrame, min_support: int = 2) -> DataFrame:
    """Purchase pairs with support and confidence in both directions."""
    baskets = write_once(purchase_baskets(events))
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pair_counts(baskets, min_support, written=True)
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    j = pairs.join(na, "product_a").join(nb, "product_b")
    return j.select("product_a", "product_b", "support",
                    (F.col("support") / F.col("n_a")).cast("double").alias("confidence_ab"),
                    (F.col("support") / F.col("n_b")).cast("double").alias("confidence_ba"))


def frequent_itemsets(events: DataFrame, min_support: int = 3) -> DataFrame:
    """All product sets contained in at least ``min_support`` purchase baskets (parallel FP-Growth)."""
    from pyspark.ml.fpm import FPGrowth

    baskets = purchase_baskets(events).groupBy("user_session").agg(F.collect_set("product_id").alias("items"))
    n = baskets.count()
    if n == 0:
        return events.sparkSession.createDataFrame([], "items array<bigint>, size int, support bigint")
    # FP-Growth keeps sets with freq >= ceil(minSupport * n); half a basket below the
    # threshold keeps the comparison exact under floating point.
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("support"))


def product_transitions(events: DataFrame) -> DataFrame:
    """Next-product counts and probabilities between consecutive viewed products of a session."""
    v = viewed_products(events)
    w = Window.partitionBy("user_session").orderBy("event_time", "product_id")
    steps = v.select(F.lag("product_id").over(w).alias("from_product"), F.col("product_id").alias("to_product"))
    steps = steps.filter(F.col("from_product").isNotNull() & (F.col("from_product") != F.col("to_product")))
    counts = steps.groupBy("from_product", "to_product").agg(F.count(F.lit(1)).alias("transitions"))
    out = counts.groupBy("from_product").agg(F.sum("transitions").alias("out"))
    return counts.join(out, "from_product").select(
        "from_product", "to_product", "transitions",
        (F.col("transitions") / F.col("out")).cast("double").alias("probability"))


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank over weighted edges (from_product, to_product, probability); dangling rank spread evenly.

    Each round is one join of edges with ranks and one grouped sum. Ranks are
    kept in memory between rounds and checkpointed every few rounds; the
    dangling mass is one scalar per round.
    """
    from pyspark import StorageLevel

    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col("from_product").alias("src"), F.col("to_product").alias("dst"),
                     F.col("probability").alias("p")).checkpoint()
    has_out = e.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct() \
        .join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_id bigint, rank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    for i in range(iterations):
        dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = e.join(ranks.select(F.col("node").alias("src"), "rank"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = nodes.join(contrib, "node", "left").select(
            "node", "has_out",
            (F.lit((1 - damping) / n) + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        new.count()  # computed while the old ranks are still there
        ranks.unpersist()
        ranks = new
    return ranks.select(F.col("node").alias("product_id"), "rank")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b): the smallest node it reaches.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which turn every component into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size. Each step is
    one grouped minimum and one join; links are written to the shared
    checkpoint folder after each round. Links with a null end or from a node
    to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")) \
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    before = None
    while before != (state := stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()):
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        centre = both.groupBy("node").agg(F.min("other").alias("centre")) \
            .select("node", F.least("node", "centre").alias("centre"))
        large = both.filter(F.col("other") > F.col("node")).join(centre, "node") \
            .select(F.col("other").alias("node"), F.col("centre").alias("other")).distinct()
        centre = large.groupBy("node").agg(F.min("other").alias("centre"))
        moved = large.join(centre, "node").filter(F.col("other") != F.col("centre")).select("other", "centre")
        stars = moved.union(centre).toDF("high", "low").distinct().checkpoint()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .union(stars.select("low", "low").distinct())


def product_components(events: DataFrame) -> DataFrame:
    """Connected components of products linked by shared purchase baskets, labelled by their smallest id.

    Every product of a basket is linked to the basket's smallest one, so no
    product pairs are formed.
    """
    baskets = write_once(purchase_baskets(events))
    first = baskets.groupBy("user_session").agg(F.min("product_id").alias("b"))
    links = baskets.join(first, "user_session").select(F.col("product_id").alias("a"), "b")
    found = connected_components(links).withColumnRenamed("node", "product_id")
    labels = baskets.select("product_id").distinct().join(found, "product_id", "left") \
        .select("product_id", F.coalesce("component", "product_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("product_id", "component", "component_size")


# Shoppers who viewed more distinct products than this are handled through signatures.
HEAVY_VIEWER_PRODUCTS = 1000


def heavy_candidates(products: DataFrame, k: int) -> DataFrame:
    """For each signature ``sig_a``, the products ``b`` that can rank in the top ``k`` by shared heavy viewers alone.

    ``products`` has product_id, its viewers ``n`` and its signature ``sig``. For a product a, such a b
    ranks by heavy / sqrt(n_b), where ``heavy`` counts the viewers both signatures hold. That order is the same for
    all products of a signature, so each signature has one list of ``k + 1`` (one more in case it holds a itself).
    Equal quotients of different numbers are all kept, since rounding may order them either way.
    """
    signed = products.filter(F.col("sig").isNotNull())
    heads = signed.withColumn("pos", F.row_number().over(Window.partitionBy("sig").orderBy("n", "product_id"))) \
        .filter(F.col("pos") <= k + 1).select(F.col("sig").alias("tau"), F.col("product_id").alias("b"), F.col("n").alias("n_b"))
    users = signed.select("sig").distinct().select("sig", F.explode("sig").alias("u"))
    overlaps = users.select(F.col("sig").alias("sig_a"), "u").join(users.select(F.col("sig").alias("tau"), "u"), "u") \
        .groupBy("sig_a", "tau").agg(F.count(F.lit(1)).cast("int").alias("heavy"))
    alike = Window.partitionBy("sig_a", "heavy", "n_b").orderBy("b")
    best = Window.partitionBy("sig_a").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = overlaps.join(heads, "tau").withColumn("pos", F.row_number().over(alike)).filter(F.col("pos") <= k + 1) \
        .withColumn("score", F.col("heavy") / F.sqrt("n_b")).withColumn("least", F.nth_value("score", k + 1).over(best))
    return found.filter(F.col("least").isNull() | (F.col("score") >= F.col("least") * (1 - 1e-9))).select("sig_a", "b", "n_b", "heavy")


def similar_products(events: DataFrame, k: int = 10, heavy_above: int = HEAVY_VIEWER_PRODUCTS) -> DataFrame:
    """The ``k`` products most similar to each product by shared viewers (cosine over viewer sets).

    similarity(a, b) = common viewers / sqrt(viewers(a) * viewers(b)). Exact, without
    forming every pair of a heavy viewer (a crawler viewing most products):

    * light viewers (at most ``heavy_above`` distinct products) give their pairs
      through a self-join on the viewer, bounded per viewer;
    * each product's heavy viewers form its signature; heavy common viewers of
      a and b are the overlap of their signatures;
    * products that share only heavy viewers with a come from the short list of
      its signature (:func:`heavy_candidates`).

    Each pair carries its viewer counts and overlap from the start, so that one
    exchange adds up its light viewers and one more ranks each product's pairs.
    """
    kind = norm_type(F.col("event_type"))
    # The distinct (viewer, product) set feeds every branch below; it is written
    # once to the checkpoint folder instead of being recomputed per branch.
    v = write_once(events.filter(F.col("product_id").isNotNull() & F.col("user_id").isNotNull() & (kind == "view"))
                   .select("user_id", "product_id").distinct())
    breadth = v.groupBy("user_id").agg((F.count(F.lit(1)) > heavy_above).alias("heavy"))
    tagged = v.join(breadth, "user_id")
    products = write_once(tagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set(F.when(F.col("heavy"), F.col("user_id")))).alias("sig"))
        .withColumn("sig", F.when(F.size("sig") > 0, F.col("sig"))))

    light = tagged.filter(~F.col("heavy")).join(products, "product_id")
    side = lambda x: light.select("user_id", *[F.col(c).alias(f"{name}{x}") for c, name in (("product_id", ""), ("n", "n_"), ("sig", "sig_"))])
    pair = ["a", "b", "n_a", "n_b", "heavy"]
    shared = F.coalesce(F.size(F.array_intersect("sig_a", "sig_b")), F.lit(0))
    light_pairs = side("a").join(side("b"), "user_id").filter(F.col("a") < F.col("b")) \
        .select("a", "b", "n_a", "n_b", F.when(F.col("sig_a").isNotNull() & F.col("sig_b").isNotNull(), shared).otherwise(0).alias("heavy"),
                F.lit(1).alias("light"))
    a, b = F.struct(F.col("product_id").alias("p"), "n"), F.struct(F.col("b").alias("p"), F.col("n_b").alias("n"))
    heavy_pairs = products.join(heavy_candidates(products, k), F.col("sig") == F.col("sig_a")).filter(F.col("product_id") != F.col("b")) \
        .select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y"), "heavy") \
        .select(F.col("x.p").alias("a"), F.col("y.p").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"), "heavy", F.lit(0).alias("light"))

    common = F.col("heavy") + F.col("light")
    scored = light_pairs.union(heavy_pairs).groupBy(*pair).agg(F.sum("light").alias("light")) \
        .select("a", "b", common.cast("bigint").alias("common_users"), (common / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity"))
    ends = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("neighbour")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("neighbour")))
    w = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.asc("neighbour"))
    return scored.select(F.inline(ends), "similarity", "common_users").withColumn("rank", F.row_number().over(w)) \
        .filter(F.col("rank") <= k).select("product_id", F.col("rank").cast("int"), "neighbour", "similarity", "common_users")
