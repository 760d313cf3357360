"""The hand-written golden case: CSV files through scan, conform, dedup and enrichment."""

from __future__ import annotations

import os
from decimal import Decimal
from eventhouse.plans.warehouse import build_from_csv
from eventhouse.session import fresh_namespace, qualified

# Made-up landing files for the test.
OCT = """event_time,event_type,product_id,price,user_id,user_session
2022-10-01 09:00:00 UTC,view,1,2.50,10,s1
2022-10-01 09:00:00 UTC,view,1,2.5,10,s1
2022-10-01 09:00:01 UTC,view,1,2.50,10,s1
2022-10-02 10:00:00 UTC,cart,2,1.005,11,
2022-10-02 10:00:00 UTC,cart,2,1.01,11,
2022-10-02 10:00:00 UTC,cart,2,1.01,11,""
2022-10-31 23:30:00 UTC,purchase,3,"$1,234.50",12,s3
"""
NOV = """event_time,event_type,product_id,price,user_id,user_session
2022-10-31 23:30:00 UTC,purchase,3,1234.50,12,s3
2022-11-01 08:00:00 UTC,view,99,-4.00,13,s4
2022-11-02 08:00:00 UTC,view,99,-4.00,13,s4
2022-11-02 08:05:00 UTC,view,,0,13,s4
"""
ITEMS = """product_id,category_id,category_code,brand
1,1487580000000000001,home.lamp,acme
2,1487580000000000002,,"o""neil, inc"
2,,,
3,007,,
4,1487580000000000004,toy.kite,unsold
,,,nokey
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_folders_to_wide_table(spark, scratch):
    # Made-up files: one bad record, a zero-byte file, and a brand over two lines.
    write(f"{scratch}/customer", "data_2022_oct.csv", OCT)
    write(f"{scratch}/customer", "data_2022_nov.csv", NOV)
    write(f"{scratch}/customer", "data_2023_feb.csv", OCT + "2022-10-05 10:00:00 UTC,view,1,2.5,10\n" + "x,view,1,2.5,10,s\n")
    write(f"{scratch}/customer", "data_2023_mar.csv", "")
    write(f"{scratch}/items", "items.csv", ITEMS.replace("neil, inc", "neil,\ninc"))
    ns = fresh_namespace(spark, "t")
    run = build_from_csv(spark, f"{scratch}/customer", f"{scratch}/items", ns, multi_line=True)
    report = {r.file_name: (r.status, r.rows_loaded, r.first_bad_line, r.first_bad_reason) for r in run.load_report(spark).collect()}
    assert report == {"data_2022_oct.csv": ("loaded", 7, None, None), "data_2022_nov.csv": ("loaded", 4, None, None),
                      "data_2023_feb.csv": ("rejected", 0, 9, "field_count"), "data_2023_mar.csv": ("empty", 0, None, None),
                      "items.csv": ("loaded", 6, None, None)}
    assert spark.table(qualified(ns, "data_2023_mar")).count() == 0
    wide = spark.table(qualified(ns, run.wide_table))
    assert wide.count() == 6
    assert {r.brand for r in wide.collect()} == {"acme", 'o"neil,\ninc', None}
