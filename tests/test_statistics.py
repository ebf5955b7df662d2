"""Robust means, sketches, series filling and the chained index against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pricelens.operators.index import chained_index
from pricelens.operators.means import item_means_lenient, item_means_strict, parse_lenient
from pricelens.operators.robust import trimmed_item_means
from pricelens.operators.series import carry_forward
from pricelens.operators.sketches import approx_price_quantiles, heavy_hitter_items
from pricelens.plans.category_flow import category_prices_from_means
from pricelens.plans.quality import approx_distinct_shops
from pricelens.sources.tables import read_quotes, read_table
from tests.conftest import data_dir


def brute_trim(prices):
    values = list(prices)
    while values:
        med = float(np.median(values))
        mad = float(np.median([abs(v - med) for v in values]))
        if mad == 0:
            break
        kept = [v for v in values if abs(v - med) <= 3 * mad]
        if len(kept) == len(values):
            break
        values = kept
    return values


def test_trimmed_means_match_brute_force(spark):
    quotes = read_quotes(spark, data_dir("sf0.001"))
    groups = defaultdict(list)
    all_groups = set()
    for r in parse_lenient(quotes).collect():
        key = (r.quote_date, r.item_id, r.region)
        all_groups.add(key)
        if r.price is not None:
            groups[key].append(int(r.price * 10000))
    got = {(r.quote_date, r.item_id, r.region): r for r in trimmed_item_means(spark, quotes).collect()}
    assert set(got) == all_groups
    for key in all_groups:
        values = groups.get(key, [])
        kept = brute_trim(values)
        row = got[key]
        assert row.kept == len(kept) and row.dropped == len(values) - len(kept), key
        if kept:
            assert row.price == pytest.approx(sum(kept) / len(kept) / 10000, abs=1e-9)
        else:
            assert row.price is None


def test_trimming_drops_a_keyed_error(spark):
    from pricelens.sources.tables import QUOTE_SCHEMA

    # Made-up shop prices with one price keyed a hundred times too high.
    prices = ["1.00", "1.02", "0.98", "1.01", "0.99", "101.00"]
    rows = [("202001", "1", "X", "4", str(i), "1", p, None, "1", "2", "f", i, 1, dt.datetime(2020, 2, 1))
            for i, p in enumerate(prices)]
    result = trimmed_item_means(spark, spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()
    assert [(r.kept, r.dropped) for r in result] == [(5, 1)]
    assert result[0].price == pytest.approx(1.0)


def test_quantile_ranks_within_tolerance(spark):
    quotes = read_quotes(spark, data_dir("sf0.01"))
    groups = defaultdict(list)
    for r in parse_lenient(quotes).where("price is not null").collect():
        groups[(r.quote_date, r.item_id, r.region)].append(r.price)
    for r in approx_price_quantiles(quotes).collect():
        values = sorted(groups[(r.quote_date, r.item_id, r.region)])
        n = len(values)
        assert r.prices == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_shops_within_tolerance(spark):
    quotes = read_quotes(spark, data_dir("sf0.01"))
    from pricelens.plans.quality import _coverage_rows
    from pyspark.sql import functions as F

    exact = {
        (r.quote_date, r.region): r.n
        for r in _coverage_rows(quotes).groupBy("quote_date", "region").agg(F.countDistinct("shop_code").alias("n")).collect()
    }
    for r in approx_distinct_shops(quotes).collect():
        n = exact[(r.quote_date, r.region)]
        assert abs(r.shops - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_are_exact(spark):
    quotes = read_quotes(spark, data_dir("sf0.01"))
    counts = defaultdict(int)
    rows = quotes.select("item_id").collect()
    for r in rows:
        counts[r.item_id] += 1
    want = {k: v for k, v in counts.items() if k is not None and v >= 0.01 * len(rows)}
    got = {r.item_id: r.quotes for r in heavy_hitter_items(quotes).collect()}
    assert got == want


def test_carry_forward_matches_brute_force(spark):
    means = item_means_strict(read_quotes(spark, data_dir("sf0.001"))).where("quote_date is not null")
    series = defaultdict(dict)
    for r in means.collect():
        series[(r.item_id, r.region)][r.quote_date] = r.price
    want = {}
    for (item, region), points in series.items():
        months = sorted(points)
        cur, last = months[0], None
        while cur <= months[-1]:
            price = points.get(cur)
            if price is not None:
                last = price
            want[(cur, item, region)] = (last, price is None)
            cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    got = {(r.quote_date, r.item_id, r.region): (r.price, r.imputed) for r in carry_forward(means).collect()}
    assert got == want


def test_chained_index_matches_brute_force(spark):
    d = data_dir("sf0.001")
    classes, codes = read_table(spark, d, "item_classes"), read_table(spark, d, "category_codes")
    means = item_means_lenient(read_quotes(spark, d))
    pairs = category_prices_from_means(means, classes, codes).select("region", "desc")
    got = {(r.quote_date, r.region, r.desc): (r.index_value, r.matched_items)
           for r in chained_index(spark, means, pairs, classes, codes, "202001", "202312").collect()}
    from pricelens.operators.classification import item_categories

    cats = defaultdict(set)
    for r in item_categories(classes, codes).collect():
        cats[r.item_id].add(r.desc)
    price = {}
    for r in means.collect():
        if r.price is not None and r.price > 0:
            price[(r.item_id, r.region, r.quote_date)] = r.price
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(48)]
    for region, desc in {(r.region, r.desc) for r in pairs.collect()}:
        index = 100.0
        for i, m in enumerate(months):
            if i == 0:
                want = (100.0, 0)
            else:
                logs = [math.log(p / price[(item, region, months[i - 1])])
                        for (item, reg, month), p in price.items()
                        if reg == region and month == m and desc in cats[item] and (item, region, months[i - 1]) in price]
                if logs:
                    index *= math.exp(sum(logs) / len(logs))
                want = (index, len(logs))
            value, matched = got[(m, region, desc)]
            assert matched == want[1] and value == pytest.approx(want[0], rel=1e-9), (m, region, desc)
