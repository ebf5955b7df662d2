"""Sampling errors, change breakdowns and description matches against slower ways to the same result."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pricelens.operators.classification import label_categories
from pricelens.operators.means import item_means_lenient
from pricelens.plans.category_flow import category_price_changes, category_prices
from pricelens.plans.change_breakdown import category_change_breakdown
from pricelens.plans.description_matches import match_item_descriptions
from pricelens.sources.tables import read_quotes, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("odd")
    return read_quotes(spark, d), read_table(spark, d, "item_classes"), read_table(spark, d, "category_codes")


def test_breakdown_of_changes(spark, inputs):
    means = defaultdict(list)
    for r in label_categories(item_means_lenient(inputs[0]), *inputs[1:]).where("price is not null").collect():
        means[r.quote_date, r.region, r.desc].append((r.item_id, r.price))
    rows = {(r.quote_date, r.region, r.desc): r for r in category_change_breakdown(*inputs).collect()}
    prices = {(r.quote_date, r.region, r.desc): r.price for r in category_prices(*inputs).collect()}
    series = defaultdict(list)
    for date, region, desc in sorted(prices):
        series[region, desc].append(date)
    assert len(rows) == sum(len(s) - 1 for s in series.values())
    diffs = {tuple(r)[:3]: r.price_diff for r in category_price_changes(category_prices(*inputs)).collect()}
    for (date, region, desc), r in rows.items():
        assert r.prev_date == max(d for d in series[region, desc] if d < date)
        now, then = means[date, region, desc], means[r.prev_date, region, desc]
        same = {i for i, _ in now} & {i for i, _ in then}
        assert (r.same_items, r.joined_items, r.left_items) == (len(same), len({i for i, _ in now} - same), len({i for i, _ in then} - same))
        assert (r.price_diff is None) == (diffs[date, region, desc] is None)
        if same:
            averages = [np.mean([p for i, p in side if i in same]) for side in (now, then)]
            assert np.isclose(r.moved, averages[0] - averages[1], atol=1e-6)
            assert np.isclose(r.moved + r.joined_effect + r.left_effect, r.price_diff, atol=1e-6)
        else:
            assert (r.moved, r.joined_effect, r.left_effect) == (None, None, None)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_descriptions(spark):
    """Made-up spellings of made-up descriptions."""
    draw = random.Random(4)
    known = ["", "A", "TEA", "RED APPLE PER KG", "RED APPLES PER KG", "WHITE BREAD 800G", "CAFÉ AU LAIT", "x" * 900, "  white   bread 800g"]
    texts = ["B", "AB", "ABC", "ABCD", "tea", "  tea ", "CAFE AU LAIT", "x" * 450 + "yz" + "x" * 449, "y" * 3000]
    for text in known:
        for _ in range(25):
            letters = list(text.upper())
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(letters))
                letters[at : at + draw.randint(0, 1)] = draw.choice(["", "Q", "E"])
            texts.append("".join(letters))
    quotes = spark.createDataFrame([(t,) for t in [*texts, None]], "item_desc string")
    classes = spark.createDataFrame([(t, f"c{k % 4}" if k % 3 else None) for k, t in enumerate([*known, None])], "item_desc string, coicop4_id string")
    codes = defaultdict(set)
    for k, t in enumerate(known):
        codes[" ".join(t.upper().split())] |= {f"c{k % 4}"} if k % 3 else set()
    got = {r.description: (r.quotes, r.edits, r.matches, r.codes) for r in match_item_descriptions(quotes, classes).collect()}
    tidied = [" ".join(t.upper().split()) for t in texts]
    assert set(got) == set(tidied)
    for text in set(tidied):
        away = {m: distance(text, m) for m in codes if abs(len(m) - len(text)) <= 2}
        least = min(away.values(), default=9)
        best = sorted(m for m, d in away.items() if d == least <= 2)
        want = (tidied.count(text), least if best else None, best, sorted(set().union(*(codes[m] for m in best))))
        assert got[text] == want
