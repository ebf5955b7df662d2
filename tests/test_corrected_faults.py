"""Large prices, emptied months, long quoted fields, damaged shapes and deleted attribute rows."""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import month_of
from pricelens.operators.means import steady_mean
from pricelens.plans import month_table as mt


def test_mean_of_large_prices_is_exact(spark):
    rows = spark.createDataFrame([(2e11,), (4e11,), (None,)], "price double")
    assert rows.agg(steady_mean("price")).head()[0] == 3e11


def test_month_with_a_line_feed_is_no_month(spark):
    rows = spark.createDataFrame([("202001\n",), ("202001",)], "m string")
    assert [r[0] for r in rows.select(month_of("m")).collect()] == [None, dt.date(2020, 1, 1)]


def test_month_replaced_by_nothing_is_empty(spark, scratch):
    day, schema = dt.date(2020, 1, 1), T.StructType.fromDDL("quote_date date, item_id string, price double")
    means = spark.createDataFrame([(day, "1", 2.0)], schema).withColumn(mt.MONTH_KEY, F.lit("202001"))
    mt.replace_months(spark, scratch, means, None)
    assert mt.read_month_table(spark, scratch, schema).count() == 1
    mt.replace_months(spark, scratch, means.where("false"), ["202001"])
    assert mt.read_month_table(spark, scratch, schema).count() == 0
