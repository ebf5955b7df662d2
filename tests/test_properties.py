"""Properties of the flows that must hold whatever the data's layout."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions import harmonise_price_region
from pricelens.plans.category_flow import category_prices
from pricelens.plans.item_flow import item_price_changes
from pricelens.sources.tables import read_quotes, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("odd")
    return (
        read_quotes(spark, d),
        read_table(spark, d, "item_classes"),
        read_table(spark, d, "category_codes"),
        read_table(spark, d, "product_labels"),
    )


def test_category_prices_do_not_depend_on_partitioning(inputs):
    quotes, classes, codes, _ = inputs
    once = sorted(category_prices(quotes, classes, codes).collect())
    shuffled = quotes.repartition(7, "shop_code").select(*reversed(quotes.columns))
    again = sorted(category_prices(shuffled, classes, codes).collect())
    assert once == again


def test_repeating_an_items_quotes_keeps_category_prices(inputs):
    quotes, classes, codes, _ = inputs
    hot = quotes.groupBy("item_id").count().orderBy(F.col("count").desc()).first()["item_id"]
    repeated = quotes.unionByName(quotes.where(F.col("item_id") == hot))
    assert sorted(category_prices(quotes, classes, codes).collect()) == sorted(
        category_prices(repeated, classes, codes).collect()
    )


def test_harmonising_is_idempotent(spark):
    names = spark.createDataFrame([("North West",), ("Yorkshire and Humber",), ("London",), (None,)], "r string")
    once = names.select(harmonise_price_region("r").alias("r"))
    twice = once.select(harmonise_price_region("r").alias("r"))
    assert once.collect() == twice.collect()


def test_changes_telescope_over_complete_series(inputs):
    quotes, _, _, labels = inputs
    series = defaultdict(list)
    for r in item_price_changes(quotes, labels).where("quote_date is not null").collect():
        series[(r.item_id, r.region)].append(r)
    checked = 0
    for rows in series.values():
        rows.sort(key=lambda r: r.quote_date)
        if len(rows) < 2 or any(r.price is None for r in rows) or rows[0].prev_price is not None:
            continue
        total = sum(Decimal(str(r.price_diff)) for r in rows[1:])
        assert total == Decimal(str(rows[-1].price)) - Decimal(str(rows[0].price))
        checked += 1
    assert checked > 10
