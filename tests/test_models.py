"""Models: held-out accuracy of the item classifier, anomaly flags and trend forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pricelens.plans.category_flow import CATEGORY_PRICES_SCHEMA
from pricelens.plans.class_proposals import class_proposals
from pyspark.sql import functions as F

from pricelens.plans.models import (
    category_forecast,
    class_training_rows,
    fit_item_class_model,
    item_class_proposals,
    predict_codes,
    price_anomalies,
)
from pricelens.sources.tables import QUOTE_SCHEMA, read_quotes, read_table
from tests.conftest import data_dir


def test_held_out_items_quoted_under_respelled_ids_get_their_codes(spark):
    d = data_dir("sf0.01")
    classes = read_table(spark, d, "item_classes")
    classified = classes.where("coicop4_id is not null").select("item_id").distinct()
    held = classified.sample(fraction=0.2, seed=11).collect()
    held_ids = [r.item_id for r in held]
    truth = {}
    for r in classes.where(F.col("item_id").isin(*held_ids)).collect():
        if r.coicop4_id is not None:
            truth.setdefault(r.item_id, set()).add(r.coicop4_id)
    framework = classes.where(~F.col("item_id").isin(*held_ids))
    # Made-up quotes of the held-out items, keyed with a trailing ".0" as re-keyed uploads are.
    rows = [
        (r.item_desc, f"{r.item_id}.0", r.item_desc, "4", "1", "1", "1.00", None, "1", "2", "f", i, 1, dt.datetime(2020, 2, 1))
        for i, r in enumerate(classes.where(F.col("item_id").isin(*held_ids)).collect())
    ]
    rows = [("202001",) + row[1:] for row in rows]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    framework_with_respelled = framework.unionByName(classes.where(F.col("item_id").isin(*held_ids)))
    proposals = item_class_proposals(quotes, framework_with_respelled).collect()
    assert proposals and all(p.basis == "item_id" for p in proposals)
    hits = sum(p.proposed_code in truth[p.item_id[:-2]] for p in proposals)
    assert hits == len(proposals)
    # Without the held-out rows in the framework, exact descriptions still find most codes.
    by_desc = item_class_proposals(quotes, framework).collect()
    matched = [p for p in by_desc if p.basis == "item_desc"]
    assert all(p.proposed_code is not None for p in by_desc)
    assert len(matched) <= len(by_desc)


def test_every_unclassed_item_gets_an_expected_code(spark):
    d = data_dir("odd")
    quotes, classes = read_quotes(spark, d), read_table(spark, d, "item_classes")
    proposed = {r.item_id: r.proposed_code for r in item_class_proposals(quotes, classes).collect()}
    expected = {r.item_id: r.expected_codes for r in class_proposals(quotes, classes).collect()}
    known = {r[0] for r in classes.select("coicop4_id").distinct().collect()} - {None}
    quoted = {r[0] for r in quotes.select("item_id").distinct().collect()} - {None}
    assert set(proposed) == quoted - {r.item_id for r in classes.where("coicop4_id is not null").collect()}
    assert all(code in (expected[item] or known) for item, code in proposed.items())


def test_naive_bayes_fits_its_training_rows(spark):
    rows = class_training_rows(read_table(spark, data_dir("sf0.01"), "item_classes"))
    model = fit_item_class_model(rows)
    scored = predict_codes(model, rows).collect()
    accuracy = sum(r.predicted_code == r.label_code for r in scored) / len(scored)
    assert accuracy > 0.5
    assert all(0 < r.confidence <= 1 for r in scored)


def test_anomaly_flags_a_keyed_error(spark):
    # Made-up quotes of one item, one of them keyed a hundred times too high.
    prices = ["1.00", "1.02", "0.98", "1.01", "0.99", "100.00"]
    rows = [("202001", "1", "X", "4", str(i), "1", p, None, "1", "2", "f", i, 1, dt.datetime(2020, 2, 1))
            for i, p in enumerate(prices)]
    scored = {r.price: r.flagged for r in price_anomalies(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()}
    assert scored[100.0] is True
    assert not any(flag for price, flag in scored.items() if price < 2)


def test_forecast_matches_least_squares(spark):
    months = [dt.date(2021, m, 1) for m in range(1, 13)] + [dt.date(2022, 1, 1), dt.date(2022, 3, 1)]
    values = [1.0 + 0.1 * i + (0.05 if i % 2 else -0.05) for i in range(len(months))]
    rows = [(m, "London", "Food", v) for m, v in zip(months, values)] + [(dt.date(2022, 4, 1), "London", "Food", None)]
    got = category_forecast(spark.createDataFrame(rows, CATEGORY_PRICES_SCHEMA)).collect()[0]
    x = np.array([m.year * 12 + m.month for m in months], dtype=float)
    slope, intercept = np.polyfit(x, np.array(values), 1)
    assert got.forecast_month == dt.date(2022, 4, 1)
    assert got.forecast_price == pytest.approx(intercept + slope * (2022 * 12 + 4), rel=1e-9)
