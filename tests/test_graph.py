"""Basket pairs, itemsets, components and PageRank against brute force on baskets built here."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import numpy as np

from eventhouse.operators import graph
from eventhouse.schemas import EVENTS_TS

T0 = dt.datetime(2023, 1, 1, 10, 0, 0)

# Made-up sessions: product lists per session, for purchases or views.
BASKETS = {
    "s1": [1, 2, 3], "s2": [1, 2], "s3": [1, 2, 3, 4], "s4": [2, 3], "s5": [5], "s6": [6, 7],
    "s7": [7, 8], "s8": [1, 3], "s9": [2, 3, 4], "s10": [9],
}


def events(spark, kind):
    rows = []
    for s, products in BASKETS.items():
        for i, p in enumerate(products):
            rows.append((T0 + dt.timedelta(seconds=i), kind, p, Decimal("1.00"), Decimal(1), s.ljust(36)))
            rows.append((T0 + dt.timedelta(seconds=i), kind, p, Decimal("1.00"), Decimal(1), s.ljust(36)))
    rows.append((T0, kind, 1, None, None, " " * 36))  # a blank session, ignored
    rows.append((T0, kind, None, None, None, "s1".ljust(36)))  # a NULL product, ignored
    return spark.createDataFrame(rows, EVENTS_TS).distinct()


def brute_pairs(min_support):
    c = Counter(p for b in BASKETS.values() for p in itertools.combinations(sorted(set(b)), 2))
    return {k: v for k, v in c.items() if v >= min_support}


def test_pairs_and_confidence(spark):
    got = {(r.product_a, r.product_b): r for r in graph.frequently_bought_together(events(spark, "purchase"), 2).collect()}
    want = brute_pairs(2)
    assert {k: r.support for k, r in got.items()} == want
    n = Counter(p for b in BASKETS.values() for p in set(b))
    for (a, b), r in got.items():
        assert abs(r.confidence_ab - want[(a, b)] / n[a]) < 1e-12
        assert abs(r.confidence_ba - want[(a, b)] / n[b]) < 1e-12
    views = {(r.product_a, r.product_b): r.sessions for r in graph.co_view_pairs(events(spark, " View"), 3).collect()}
    assert views == brute_pairs(3)


def test_frequent_itemsets_match_brute_force(spark):
    got = {tuple(r.items): (r.size, r.support) for r in graph.frequent_itemsets(events(spark, "purchase"), 2).collect()}
    sets = [set(b) for b in BASKETS.values()]
    items = sorted(set().union(*sets))
    want = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            s = sum(1 for b in sets if set(combo) <= b)
            if s >= 2:
                want[combo] = (k, s)
    assert got == want


def test_components_match_union_find(spark):
    got = {r.product_id: (r.component, r.component_size) for r in graph.product_components(events(spark, "purchase")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for b in BASKETS.values():
        for p in b:
            union(b[0], p)
    comps = Counter(find(p) for p in parent)
    assert got == {p: (find(p), comps[find(p)]) for p in parent}


def test_pagerank_matches_power_iteration(spark):
    # A made-up browsing graph with a dangling product (4).
    edges = [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (3, 1, 0.7), (3, 4, 0.3), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "from_product long, to_product long, probability double")
    got = {r.product_id: r.rank for r in graph.pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, p in edges:
        m[idx[b], idx[a]] = p
    dangling = np.array([0 if any(a == x for a, _, _ in edges) else 1 for x in nodes])
    r = np.full(n, 1 / n)
    for _ in range(20):
        r = 0.15 / n + 0.85 * (m @ r + (r @ dangling) / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-12


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(400, 401), (5, 5), (None, 7)], "a int, b int")
    got = dict(map(tuple, graph.connected_components(links).collect()))
    assert got == {i: 0 for i in range(301)} | {400: 400, 401: 400}


def test_similar_products_with_many_heavy_viewers(spark):
    # Made-up views: 12 crawlers that each see half of the products, and shoppers who see a few.
    rng = np.random.default_rng(5)
    seen = {(u, int(p)) for u in range(12) for p in rng.choice(60, 30, replace=False)}
    seen |= {(100 + u, int(p)) for u in range(25) for p in rng.choice(60, 3, replace=False)}
    views = spark.createDataFrame([(T0, "view", p, None, Decimal(u), None) for u, p in seen], EVENTS_TS)
    want = sorted(map(tuple, graph.similar_products(views, 4, heavy_above=1000).collect()))
    assert sorted(map(tuple, graph.similar_products(views, 4, heavy_above=5).collect())) == want

    users = {p: {u for u, q in seen if q == p} for _, p in seen}
    for a in users:
        by_hand = sorted((-len(users[a] & users[b]) / np.sqrt(len(users[a]) * len(users[b])), b) for b in users if b != a and users[a] & users[b])
        assert [(r[1], r[2]) for r in want if r[0] == a] == [(i + 1, b) for i, (_, b) in enumerate(by_hand[:4])]


def test_a_signature_has_a_short_list_of_candidates(spark):
    # Made-up signatures: every non-empty set of six heavy viewers, held by three products each.
    sets = [[u for u in range(6) if i >> u & 1] for i in range(1, 64)]
    products = spark.createDataFrame([(3 * i + j, 50 + 3 * i + j, s) for i, s in enumerate(sets) for j in range(3)],
                                     "product_id long, n long, sig array<int>")
    per = graph.heavy_candidates(products, 4).groupBy("sig_a").count().collect()
    assert len(per) == 63 and max(r["count"] for r in per) <= 8
