"""Hand-worked cases: classification levels, weights, regional levels, revisions, proposals and flows from files."""

from __future__ import annotations

import datetime as dt

import pytest
from pricelens.plans.class_proposals import class_proposals
from pricelens.plans.price_levels import (
    category_price_revisions,
    category_rollup_prices,
    regional_price_levels,
    weighted_category_prices,
)
from pricelens.sources.tables import CATEGORY_CODES_SCHEMA, ITEM_CLASSES_SCHEMA, QUOTE_SCHEMA

JANUARY = dt.date(2020, 1, 1)
SOON, LATE = dt.datetime(2020, 2, 20), dt.datetime(2020, 6, 1)


def quotes(spark, rows):
    """Made-up quotes of January 2020 from (item, region code, price, weight, shop, loaded_at, description)."""
    full = []
    for n, row in enumerate(rows):
        item, region, price, weight, shop, loaded, text = (*row, *(None, "1", "s", SOON, "x")[len(row) - 2 :])
        full.append(("202001", item, text, None, shop, None, price, None, weight, region, "f", n, int(loaded.month), loaded))
    return spark.createDataFrame(full, QUOTE_SCHEMA)


def lookups(spark):
    classes = [("1", "a", "010101", 2020), ("1", "a", "010102", 2020), ("2", "b", "010201", 2020), ("3", "c", "999999", 2020)]
    codes = [("000000", "All", "A"), ("010000", "Food", "D"), ("010100", "Bread", "G"), ("010101", "Rice", "S"), ("010102", "Flour", "S"), ("010201", "Tea", "S")]
    return spark.createDataFrame(classes, ITEM_CLASSES_SCHEMA), spark.createDataFrame(codes, CATEGORY_CODES_SCHEMA)


def test_rollup_counts_an_item_once_per_category(spark):
    rows = quotes(spark, [("1", "2", "2"), ("1", "2", "4"), ("2", "2", "9"), ("3", "2", "50"), ("2", "3", "x")])
    got = {(r.region, r.desc): (r.price, r["items"]) for r in category_rollup_prices(rows, *lookups(spark)).collect()}
    assert {desc: value for (region, desc), value in got.items() if region == "London"} == {
        "All": (6.0, 2), "Food": (6.0, 2), "Bread": (3.0, 1), "Rice": (3.0, 1), "Flour": (3.0, 1), "Tea": (9.0, 1)
    }
    assert got["South East", "Tea"] == (None, 0)


def test_weights_count_quotes_not_items(spark):
    rows = quotes(spark, [("2", "2", "1", "3"), ("2", "2", "5", " 1.0 "), ("2", "2", "7", "0"), ("2", "2", "x", "2"), ("2", "3", "1", None)])
    got = {r.region: (r.price, r.weight) for r in weighted_category_prices(rows, *lookups(spark)).collect()}
    assert got == {"London": (2.0, 4.0), "South East": (None, 0.0)}


def test_levels_compare_shared_items_only(spark):
    rows = quotes(spark, [("1", "2", "4"), ("1", "3", "1"), ("2", "3", "100"), ("9", "4", "5"), ("1", "1", "8"), ("1", "14", "8")])
    got = {r.region: (r.price_level, r.compared) for r in regional_price_levels(rows).collect()}
    assert got == {"London": (pytest.approx(200), 2), "South East": (pytest.approx(50), 2), "South West": (pytest.approx(100), 1)}


def test_revisions_show_late_and_corrected_quotes(spark):
    rows = quotes(spark, [("2", "2", "4", "1", "s", SOON), ("2", "2", "6", "1", "s", LATE), ("1", "2", "3", "1", "s", LATE)])
    got = {r.desc: (r.first_price, r.latest_price, r.revision) for r in category_price_revisions(rows, *lookups(spark)).collect()}
    assert got == {"Tea": (4.0, 6.0, 1.5), "Rice": (None, 3.0, None), "Flour": (None, 3.0, None)}


def test_proposals_prefer_respelled_ids(spark):
    at = ("2", "1", "1", "s", SOON)
    rows = quotes(spark, [("1", *at, "q"), (" 1.0", *at, "b"), ("7", *at, " B "), ("7", *at, "C"), ("8", *at, None), ("01", *at, "zz")])
    got = {r.item_id: (r.expected_codes, r.basis) for r in class_proposals(rows, lookups(spark)[0]).collect()}
    assert got == {
        " 1.0": (["010101", "010102"], "item_id"), "7": (["010201", "999999"], "item_desc"), "8": ([], "none"), "01": ([], "none")
    }
