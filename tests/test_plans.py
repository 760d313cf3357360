"""Plan shape: no Python in the hot path, pushdown into the scan, one exchange for dedup."""

from __future__ import annotations

import re

from eventhouse.operators.conform import conform_events
from eventhouse.operators.events import clean_events
from eventhouse.plans import reports
from eventhouse.sources.landing import event_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_is_narrow(spark, sf_small):
    # A small input may be spread round-robin over the task slots; nothing is hash-shuffled.
    p = plan(conform_events(event_lines(spark, sf_small)))
    assert "hashpartitioning" not in p and "Python" not in p and "BatchEval" not in p


def test_a_price_is_read_by_its_pattern_and_a_cast_alone(spark, sf_small):
    p = plan(conform_events(event_lines(spark, sf_small))).lower()
    assert "regexp_" not in p and "make_timestamp" not in p


def test_dedup_has_one_exchange_and_partial_aggregation(spark, sf_small):
    p = plan(clean_events(spark, sf_small))
    assert p.count("hashpartitioning") == 1 and p.count("HashAggregate") == 2


def test_reports_that_repeats_cannot_change_do_not_shuffle_whole_events(spark, sf_small):
    def widest_key(df):
        return max(keys.count("#") for keys in re.findall(r"hashpartitioning\((.*)\)", plan(df)))

    assert widest_key(clean_events(spark, sf_small)) == 6
    assert widest_key(reports.daily_revenue_report(spark, sf_small)) == 2  # stored events are distinct already
    for report in (reports.daily_active_users_report, reports.rolling_7day_active_users_report,
                   reports.monthly_cohort_retention_report, reports.repeat_purchase_rate_report,
                   reports.approx_distinct_users_report, reports.price_history_report):
        assert widest_key(report(spark, sf_small)) < 6, report.__name__


def test_reports_read_only_their_columns(spark, sf_small):
    p = plan(reports.catalog_key_conflicts_report(spark, sf_small))
    assert "ReadSchema: struct<file_name:string,product_id:string,category_id:string,category_code:string,brand:string>" in p
    assert "PushedFilters: [IsNotNull(product_id)]" in p


def test_dedup_does_not_depend_on_partitioning(spark, sf_small):
    events = clean_events(spark, sf_small)
    a = sorted(map(tuple, events.collect()), key=repr)
    b = sorted(map(tuple, events.repartition(5).distinct().collect()), key=repr)
    assert a == b
