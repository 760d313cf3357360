"""Nearly equal names against a comparison of all pairs, and gaps in product records, on made-up names."""

from __future__ import annotations

import datetime as dt
import random

from eventhouse.operators.catalog import complete_products
from eventhouse.operators.misspellings import brand_misspellings, near_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_brute_force(spark):
    draw = random.Random(6)
    names = {"".join(draw.choices("abé ", k=draw.randint(0, 14))) for _ in range(60)}
    for name in list(names):  # made-up misspellings of each
        for _ in range(3):
            typo = list(name)
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(typo))
                typo[at:at + draw.randint(0, 1)] = draw.choices("abé", k=draw.randint(0, 1))
            names.add("".join(typo))
    want = sorted((a, b, distance(a, b)) for a in names for b in names if a < b and 5 * distance(a, b) <= max(len(a), len(b)))
    found = near_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert sorted(map(tuple, found)) == want and len(want) > 50


def test_misspelt_brands_count_their_lines(spark):
    lines = spark.createDataFrame([("Samsung",), (" samsung",), ("samsnug",), ("sansung",), ("sony",), ("soni",), (None,)], "brand string")
    assert [tuple(r) for r in brand_misspellings(lines).collect()] == [("samsung", "sansung", 1, 2, 1)]
    assert brand_misspellings(lines.limit(0)).count() == 0


def test_records_are_filled_from_older_lines_then_from_the_category(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    rows = [(1, "07", "a.b", "x", "f1", 2, day(1)), (1, "7", None, " ", "f2", 2, day(2)),  # code and brand from the older line
            (2, "007", None, None, "f1", 3, day(1)), (3, "7", "a.c", None, "f1", 4, day(1)), (4, "7", "a.b", "y", "f1", 5, day(1)),
            (5, None, "z", None, "f1", 6, day(1)), (6, "8", "old", None, "f1", 7, day(1)), (6, "9", "", None, "f2", 7, day(2))]
    found = complete_products(spark.createDataFrame(rows, "product_id long, category_id string, category_code string, brand string, "
                                                          "file_name string, line_no long, landed_at timestamp")).collect()
    assert {r.product_id: tuple(r)[1:] for r in found} == {
        1: ("7", "a.b", "x", "product"), 2: ("007", "a.b", None, "category"), 3: ("7", "a.c", None, "product"), 4: ("7", "a.b", "y", "product"),
        5: (None, "z", None, "product"), 6: ("9", None, None, None)}
