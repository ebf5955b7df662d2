"""Hand-worked expected results of both flows on a small made-up fixture.

The quotes mix three months, repeated items, an unknown region code (14), a
null region, an unmapped item (9999), a zero price, null prices and a gap.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pricelens.plans.category_flow import category_prices
from pricelens.plans.item_flow import item_price_changes
from pricelens.sources.tables import CATEGORY_CODES_SCHEMA, ITEM_CLASSES_SCHEMA, PRODUCT_LABELS_SCHEMA, QUOTE_SCHEMA

# (quote_date, item_id, item_desc, price, region)
QUOTES = [
    ("202001", "1001", "LOAF", "1.00", "2"),
    ("202001", "1001", "LOAF", "1.10", "2"),
    ("202001", "1001", "LOAF", "1.30", "2"),
    ("202001", "1002", "RICE, 1KG", "3.00", "2"),
    ("202001", "2001", "PARCEL", "10.00", "9"),
    ("202001", "9999", "UNLISTED", "5.00", "2"),
    ("202001", "1001", "LOAF", "2.00", "14"),
    ("202001", "1001", "LOAF", "4.00", None),
    ("202002", "1001", "LOAF", "1.25", "2"),
    ("202002", "1001", "LOAF", None, "2"),
    ("202002", "1002", "RICE, 1KG", None, "2"),
    ("202002", "1001", "LOAF", "0.00", "1"),
    ("202002", "1001", "LOAF", "3.00", "1"),
    ("202003", "1001", "LOAF", "1.20", "2"),
    ("202003", "1002", "RICE, 1KG", "3.50", "2"),
    ("202003", "2001", "PARCEL", "11.00", "9"),
]


def quotes_frame(spark, rows):
    full = []
    for i, (month, item, desc, price, region) in enumerate(rows):
        full.append(
            (month, item, desc, "4", "7", "1", price, None, "1.0", region, f"prices/{month}/batch-1.csv", i + 2, 1,
             dt.datetime(2020, 4, 1))
        )
    return spark.createDataFrame(full, QUOTE_SCHEMA)


@pytest.fixture()
def mappers(spark):
    labels = spark.createDataFrame([("1001", "Loaf"), ("1002", "Rice"), ("2001", "Parcel")], PRODUCT_LABELS_SCHEMA)
    classes = spark.createDataFrame(
        [("1001", "LOAF", "10101", 2022), ("1002", "RICE", "10101", 2022), ("2001", "PARCEL", "80100", 2022)],
        ITEM_CLASSES_SCHEMA,
    )
    codes = spark.createDataFrame(
        [("10101", "Grains, baked/dry", "S"), ("80100", "Post", "G"), ("80100", "Post", "S")], CATEGORY_CODES_SCHEMA
    )
    return labels, classes, codes


def d(month: int) -> dt.date:
    return dt.date(2020, month, 1)


def test_item_changes_golden(spark, mappers):
    labels, _, _ = mappers
    got = {
        (r.quote_date, r.item_id, r.region): (r.product, r.price, r.prev_price, r.price_diff)
        for r in item_price_changes(quotes_frame(spark, QUOTES), labels).collect()
    }
    want = {
        (d(1), "1001", "London"): ("Loaf", 1.13, None, None),
        (d(2), "1001", "London"): ("Loaf", 1.25, 1.13, 0.12),
        (d(3), "1001", "London"): ("Loaf", 1.20, 1.25, -0.05),
        (d(1), "1002", "London"): ("Rice", 3.00, None, None),
        (d(2), "1002", "London"): ("Rice", None, 3.00, None),
        (d(3), "1002", "London"): ("Rice", 3.50, None, None),
        (d(1), "9999", "London"): (None, 5.00, None, None),
        (d(1), "2001", "North West"): ("Parcel", 10.00, None, None),
        (d(3), "2001", "North West"): ("Parcel", 11.00, 10.00, 1.00),
        (d(2), "1001", "catalogue_collections"): ("Loaf", 1.50, None, None),
    }
    assert got == want


def test_category_prices_golden(spark, mappers):
    _, classes, codes = mappers
    got = {
        (r.quote_date, r.region, r.desc): r.price
        for r in category_prices(quotes_frame(spark, QUOTES), classes, codes).collect()
    }
    want = {
        (d(1), "14", "Grains, baked/dry"): 2.0,
        (d(1), "London", "Grains, baked/dry"): (1.1 + 1.0 / 30 + 3.0) / 2,
        (d(1), "North West", "Post"): 10.0,
        (d(2), "London", "Grains, baked/dry"): 1.25,
        (d(2), "catalogue_collections", "Grains, baked/dry"): 1.5,
        (d(3), "London", "Grains, baked/dry"): 2.35,
        (d(3), "North West", "Post"): 11.0,
    }
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-8), key


def test_penny_rounding_is_half_away_from_zero(spark, mappers):
    labels, _, _ = mappers
    rows = [("202001", "1001", "LOAF", "1.00", "2"), ("202001", "1001", "LOAF", "1.01", "2"),
            ("202001", "1002", "RICE", "-1.00", "2"), ("202001", "1002", "RICE", "-1.01", "2")]
    got = {r.item_id: r.price for r in item_price_changes(quotes_frame(spark, rows), labels).collect()}
    assert got == {"1001": 1.01, "1002": -1.01}


def test_item_counts_once_per_distinct_code(spark, mappers):
    _, classes, codes = mappers
    repeated = classes.unionByName(classes)
    once = category_prices(quotes_frame(spark, QUOTES), classes, codes).collect()
    twice = category_prices(quotes_frame(spark, QUOTES), repeated, codes).collect()
    assert sorted(once) == sorted(twice)
