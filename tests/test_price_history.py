"""Vintages, durations and the time-product index against slower ways to the same numbers."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators.means import item_means_lenient
from pricelens.plans.durations import price_durations, price_spells
from pricelens.plans.loading import category_prices_as_of
from pricelens.plans.time_product import time_product_index
from pricelens.plans.vintages import category_price_vintages
from pricelens.sources.tables import QUOTE_SCHEMA, read_quotes, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("odd")
    return read_quotes(spark, d), read_table(spark, d, "item_classes"), read_table(spark, d, "category_codes")


def made_up(spark, lines):
    """Made-up quotes of (month, item, shop, price)."""
    rows = [{"quote_date": m, "item_id": i, "shop_code": s, "price": p, "region": "2", "source_file": "f", "line_no": n, "batch_id": 1, "loaded_at": dt.datetime(2023, 1, 1)} for n, (m, i, s, p) in enumerate(lines)]
    return spark.createDataFrame([tuple(r.get(c) for c in QUOTE_SCHEMA.names) for r in rows], QUOTE_SCHEMA)


def test_vintages_are_the_prices_as_of_any_time(spark, inputs):
    table = category_price_vintages(*inputs).cache()
    times = [r[0] for r in inputs[0].select("loaded_at").distinct().orderBy(F.xxhash64("loaded_at")).limit(8).collect()]
    for time in [dt.datetime(2000, 1, 1), *times, dt.datetime(2100, 1, 1)]:
        at = F.lit(time)
        held = table.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        got = sorted(tuple(r) for r in held.select("quote_date", "region", "desc", F.coalesce("price", F.lit(-1.0))).collect())
        want = category_prices_as_of(*inputs, at).select("quote_date", "region", "desc", F.coalesce("price", F.lit(-1.0)))
        assert got == sorted(tuple(r) for r in want.collect())
    assert table.where("valid_to <= valid_from").count() == 0
    assert table.count() == table.select("quote_date", "region", "desc", "valid_from").distinct().count()


def test_spells_with_unknown_ends(spark):
    prices = {"202001": "1", "202002": "2", "202003": "2.0", "202004": "3", "202005": "3", "202007": "3", "202008": "4", "202009": "5", "202010": "5"}
    lines = [(m, "a", "s", p) for m, p in prices.items()] + [("202009", "a", "s", "5.00"), ("202010", "a", "s", "6"), ("202001", "b", "s", "x")]
    quotes = made_up(spark, lines)
    # 2 for two months, 3 until the gap, 4 for one month, 5 until a month with two prices
    assert sorted((r.months, r.ended) for r in price_spells(quotes).collect()) == [(1, False), (1, True), (2, False), (2, True)]
    classes = spark.createDataFrame([("a", "10101"), ("a", "10101")], "item_id string, coicop4_id string")
    codes = spark.createDataFrame([("10101", "Rice")], "coicop4_id string, desc string")
    got = [tuple(r) for r in price_durations(quotes, classes, codes).orderBy("months").collect()]
    assert got == [("Rice", 1, 4, 1, 0.75), ("Rice", 2, 2, 1, 0.375)]


def test_index_is_the_least_squares_fit(spark, inputs):
    quotes, classes, codes = inputs
    few = [r[0] for r in quotes.groupBy("region").count().orderBy(F.desc("count")).limit(2).collect()]
    quotes = quotes.where(F.col("region").isin(few))
    codes_of = {r.coicop4_id: r.desc for r in codes.collect()}
    descs = defaultdict(set)
    for r in classes.collect():
        if r.coicop4_id in codes_of:
            descs[r.item_id].add(codes_of[r.coicop4_id])
    groups = defaultdict(list)
    for r in item_means_lenient(quotes).where("price > 0").collect():
        for desc in descs[r.item_id]:
            groups[r.region, desc].append((r.quote_date, r.item_id, math.log(r.price)))
    got = {(r.region, r.desc, r.quote_date): (r.base_month, r.index_value, r["items"]) for r in time_product_index(quotes, classes, codes).collect()}
    assert len(got) == sum(len({m for m, _, _ in rows}) for rows in groups.values())
    for (region, desc), rows in groups.items():
        months, items = sorted({m for m, _, _ in rows}), sorted({i for _, i, _ in rows})
        design = np.zeros((len(rows), len(months) + len(items)))
        for k, (m, i, _) in enumerate(rows):
            design[k, months.index(m)] = design[k, len(months) + items.index(i)] = 1
        effect = np.linalg.lstsq(design, np.array([y for *_, y in rows]), rcond=None)[0]
        for m in months:
            base, value, count = got[region, desc, m]
            assert count == sum(n == m for n, _, _ in rows)
            assert np.isclose(value, 100 * np.exp(effect[months.index(m)] - effect[months.index(base)]), rtol=1e-6)


def test_months_without_common_items_have_their_own_base(spark):
    quotes = made_up(spark, [("202001", "a", "s", "1"), ("202002", "a", "s", "2"), ("202002", "b", "s", "5"), ("202005", "c", "s", "4"), ("202006", "c", "s", "8")])
    classes = spark.createDataFrame([(i, "1") for i in "abc"], "item_id string, coicop4_id string")
    codes = spark.createDataFrame([("1", "All")], "coicop4_id string, desc string")
    got = {r.quote_date.month: (r.base_month.month, round(r.index_value, 9), r["items"]) for r in time_product_index(quotes, classes, codes).collect()}
    assert got == {1: (1, 100.0, 1), 2: (1, 200.0, 2), 5: (5, 100.0, 1), 6: (5, 200.0, 1)}
