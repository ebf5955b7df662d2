"""Calendar operations on monthly item series: gaps and carried-forward prices.

Both work on item means, one row per month per (item, region), and need one
window over the series, so they shuffle the (small) means once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("item_id", "region")


def month_index(c: Column | str) -> Column:
    """Months since year 0 of a date column, for calendar-month arithmetic."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def series_gaps(series: DataFrame) -> DataFrame:
    """One row per pair of consecutive months more than one calendar month apart."""
    keys = series.where(F.col("quote_date").isNotNull()).select(*SERIES_KEYS, "quote_date").distinct()
    w = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    with_prev = keys.withColumn("from_month", F.lag("quote_date").over(w))
    step = month_index("quote_date") - month_index("from_month")
    return with_prev.where(step > 1).select(
        "item_id",
        "region",
        "from_month",
        F.col("quote_date").alias("to_month"),
        (step - 1).cast("int").alias("missing_months"),
    )


def carry_forward(series: DataFrame) -> DataFrame:
    """Every calendar month from a series' first to last month, missing prices carried forward.

    One window pass: each present month emits itself plus the empty months up to
    the next present month, all priced with the latest non-null price so far.
    """
    present = series.where(F.col("quote_date").isNotNull())
    w = Window.partitionBy(*SERIES_KEYS).orderBy("quote_date")
    filled = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead("quote_date").over(w)
    stepped = present.select(
        *SERIES_KEYS,
        "quote_date",
        F.col("price").isNull().alias("missing"),
        filled.alias("filled"),
        nxt.alias("next_month"),
    )
    first_gap = F.add_months("quote_date", 1)
    last_gap = F.add_months("next_month", -1)
    gaps = F.when(
        F.col("next_month").isNotNull() & (first_gap <= last_gap),
        F.sequence(first_gap, last_gap, F.expr("interval 1 month")),
    ).otherwise(F.array().cast("array<date>"))
    months = F.concat(F.array("quote_date"), gaps)
    return stepped.select(
        *SERIES_KEYS, "missing", "filled", F.posexplode(months).alias("pos", "month")
    ).select(
        F.col("month").alias("quote_date"),
        "item_id",
        "region",
        F.col("filled").alias("price"),
        ((F.col("pos") > 0) | F.col("missing")).alias("imputed"),
    )
