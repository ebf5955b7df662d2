"""Month, price and region parsing on made-up odd texts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricelens.functions import (
    harmonise_boundary_name,
    harmonise_price_region,
    month_of,
    price_is_invalid,
    price_is_missing,
    price_of,
    region_lenient,
    region_strict,
    strip_england,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_month(spark):
    values = ["202001", "202013", "2020-01", " 202001", "20201", None, "199912", "202000"]
    got = [r[0] for r in one_column(spark, values).select(month_of("v")).collect()]
    assert got == [dt.date(2020, 1, 1), None, None, None, None, None, dt.date(1999, 12, 1), None]


def test_price(spark):
    values = ["1.00", " 2.5", "-3", "0.00", "1,234.00", "NA", "x", "", None, "1.23456", "4.1234 "]
    got = [r[0] for r in one_column(spark, values).select(price_of("v")).collect()]
    assert got == [Decimal("1"), Decimal("2.5"), Decimal("-3"), Decimal("0"), None, None, None, None, None, None,
                   Decimal("4.1234")]


def test_price_missing_and_invalid(spark):
    values = ["NA", "n/a", " NaN ", "NULL", "", None, "x", "1,234.00", "1.00"]
    rows = one_column(spark, values).select(price_is_missing("v"), price_is_invalid("v")).collect()
    assert [tuple(r) for r in rows] == [
        (True, False), (True, False), (True, False), (True, False), (True, False), (True, False),
        (False, True), (False, True), (False, False),
    ]


def test_regions(spark):
    values = ["2", "02", "  2", "14", "13", "1", None, "x", "0"]
    rows = one_column(spark, values).select(region_strict("v"), region_lenient("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("London", "London"), (None, "London"), (None, "London"), (None, "14"),
        ("Northern Ireland", "Northern Ireland"), ("catalogue_collections", "catalogue_collections"),
        (None, None), (None, "x"), (None, "0"),
    ]


def test_harmonised_names(spark):
    values = ["North West", "Yorkshire and Humber", "north west", "London", None]
    got = [r[0] for r in one_column(spark, values).select(harmonise_price_region("v")).collect()]
    assert got == ["North", "North", "north west", "London", None]
    names = ["North East (England)", "South East (England)", "Wales", "Yorkshire and the Humber"]
    got = [r[0] for r in one_column(spark, names).select(strip_england(harmonise_boundary_name("v"))).collect()]
    assert got == ["North", "South East", "Wales", "North"]


def test_parsing_stays_in_codegen(spark):
    plan = one_column(spark, ["1"]).select(month_of("v"), price_of("v"), region_lenient("v"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raise_mode_fails_on_unparseable_text(spark):
    import pytest

    ok = one_column(spark, ["202001", None]).select(month_of("v", on_error="raise")).collect()
    assert [r[0] for r in ok] == [dt.date(2020, 1, 1), None]
    with pytest.raises(Exception, match="Unparseable quote month: 202013"):
        one_column(spark, ["202013"]).select(month_of("v", on_error="raise")).collect()
    prices = one_column(spark, ["1.5", "NA", None]).select(price_of("v", on_error="raise")).collect()
    assert [r[0] for r in prices] == [Decimal("1.5"), None, None]
    with pytest.raises(Exception, match="Unparseable price: x"):
        one_column(spark, ["x"]).select(price_of("v", on_error="raise")).collect()
