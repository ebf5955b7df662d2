"""A price index over all months at once, through the items that they share.

The logarithm of an item's mean price is taken as the effect of its month plus that of the item, fitted
by least squares. The item effects drop out of the equations: what is left for a region and category is
one equation per month. So tasks add up small matrices of months, whatever the number of items, and the
index doesn't drift as one does that is chained from month to month.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import month_of
from pricelens.operators.classification import item_categories
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.means import item_means_lenient
from pricelens.session import ship_package
from pricelens.sources.tables import read_quotes, read_table

PARTS = "region string, desc string, first int, equations array<double>, prices array<long>"
INDEX = "month int, region string, desc string, base int, index_value double, items long"


def month_equations(frames: Iterator[pd.DataFrame], months: int, first: int) -> Iterator[pd.DataFrame]:
    """Sums for the least-squares equations of each region and category, from the series of its items.

    Row m of the matrix is the equation of month m; the last column is its right-hand side.
    """
    sums = defaultdict(lambda: np.zeros((months, months + 1)))
    counts = defaultdict(lambda: np.zeros(months, np.int64))
    for frame in frames:
        for key, group in frame.groupby(["region", "desc"]):
            length = group["months"].map(len).to_numpy()
            row, column = np.repeat(np.arange(len(group)), length), np.concatenate(group["months"].to_list()) - first
            has, logs = np.zeros((2, len(group), months))
            has[row, column], logs[row, column] = 1, np.concatenate(group["logs"].to_list())
            share = has / length[:, None]
            sums[key][:, :-1] += np.diag(has.sum(0)) - has.T @ share
            sums[key][:, -1] += (logs - share * logs.sum(1, keepdims=True)).sum(0)
            counts[key] += has.sum(0).astype(np.int64)
    rows = [(*key, first, sums[key].ravel(), counts[key]) for key in sums]
    yield pd.DataFrame(rows, columns=["region", "desc", "first", "equations", "prices"])


def month_effects(key: tuple[str, str], parts: pd.DataFrame) -> pd.DataFrame:
    """The index of one region and category; 100 in the earliest month that a month is linked with."""
    prices = np.sum(parts["prices"].to_list(), axis=0)
    equations = np.sum(parts["equations"].to_list(), axis=0).reshape(len(prices), -1)
    first, months = int(parts["first"].iloc[0]), np.flatnonzero(prices)
    linked = np.abs(equations[:, :-1]) > 1e-9
    base, effect = np.full(len(prices), -1), np.zeros(len(prices))
    for start in months:
        if base[start] >= 0:
            continue
        group = np.zeros(len(prices), bool)
        group[start] = True
        while (wider := group | linked[group].any(0)).sum() > group.sum():
            group = wider
        base[group] = start
        rest = np.flatnonzero(group)[1:]
        effect[rest] = np.linalg.solve(equations[np.ix_(rest, rest)], equations[rest, -1])
    return pd.DataFrame({"month": months + first, "region": key[0], "desc": key[1], "base": base[months] + first, "index_value": 100 * np.exp(effect[months]), "items": prices[months]})


def time_product_index(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """(quote_date, region, desc, base_month, index_value, items) for every month with a price above zero.

    An item counts once in a category. ``base_month`` is the earliest month that shares items with this
    one, directly or through other months.
    """
    spark = quotes.sparkSession
    ship_package(spark)
    month = F.year("quote_date") * 12 + F.month("quote_date") - 1
    prices = item_means_lenient(quotes).where("price > 0").select("item_id", "region", month.alias("month"), F.ln("price").alias("log"))
    # A series has one entry per month, so it stays short.
    series = prices.groupBy("region", "item_id").agg(F.collect_list(F.struct("month", "log")).alias("series"))
    categories = broadcast_if_small(item_categories(item_classes, category_codes).select("item_id", "desc").distinct())
    labelled = series.join(categories, "item_id").select("region", "desc", F.col("series.month").alias("months"), F.col("series.log").alias("logs"))
    quoted = quotes.select(month_of("quote_date").alias("quote_date")).select(month.alias("month"))
    first, last = quoted.agg(F.coalesce(F.min("month"), F.lit(0)), F.coalesce(F.max("month"), F.lit(0))).first()
    parts = labelled.mapInPandas(lambda frames: month_equations(frames, last - first + 1, first), PARTS)
    index = parts.groupBy("region", "desc").applyInPandas(month_effects, INDEX)

    def date(column: str) -> F.Column:
        return F.make_date(F.floor(F.col(column) / 12).cast("int"), F.col(column) % 12 + 1, F.lit(1))

    return index.select(date("month").alias("quote_date"), "region", "desc", date("base").alias("base_month"), "index_value", "items")


def run_time_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of every region and category over all landed quotes."""
    return time_product_index(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes"))
