"""Repeated deliveries and corrected quotes.

A landed file line (source_file, line_no) may arrive twice as an exact copy;
it counts once. A shop's quote of an item in a month (the logical key) may be
re-sent by a later batch with a corrected price; only the rows of the latest
batch for that key are current. Both rules are resolved in one shuffle: rows
are clustered by the logical key (or by their file line when a key part is
null), and two windows over that clustering pick the current copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import month_of, price_of, region_lenient

FILE_LINE = ("source_file", "line_no")
LOGICAL_KEY = ("quote_date", "item_id", "shop_code")


# Lines of a file that are dealt together.
LINES_PER_BLOCK = 1 << 16


def dedupe_quotes(quotes: DataFrame, dealt: str | None = None) -> DataFrame:
    """One row per landed file line; copies of a line are equal, so any copy will do.

    Few lines have copies, so dropping these before the shuffle would only sort all rows once more.
    Rows are shuffled by the column ``dealt``, if given, which must be the same for all lines of a file.
    """
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    rows = quotes.withColumn("_block", block).repartition(*([dealt] if dealt else ["source_file", "_block"]))
    # line numbers differ sooner than file names, so they are sorted by first
    copies = Window.partitionBy(*([dealt] if dealt else []), "line_no", "source_file", "_block").orderBy(F.lit(1))
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy", "_block")


# Distinct lines are counted in marks: a long has a bit for each of 64 neighbouring lines of a file.


def mark_number() -> Column:
    """Number of the mark that holds a row's line."""
    return F.shiftright("line_no", 6)


def marked_lines(among: Column | None = None) -> Column:
    """Aggregate: the mark of a group's lines, or of those ``among`` holds for."""
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    return F.bit_or(bit if among is None else F.when(among, bit))


def line_count(mark: str) -> Column:
    """Aggregate: the number of lines in a column of marks."""
    return F.coalesce(F.sum(F.bit_count(mark)), F.lit(0))


def counted_quotes(quotes: DataFrame) -> DataFrame:
    """Every file line with a month and an item, once, as summands: ``total`` (its price), ``prices`` and ``quotes``.

    Rows are dealt by logical key before copies are dropped, so sums and windows within these keys need no further shuffle.
    They are sorted by it too, then by region and load, and a task holds them once.
    """
    parsed = quotes.select(
        month_of("quote_date").alias("quote_date"), "item_id", "shop_code", region_lenient("region").alias("region"),
        "loaded_at", "batch_id", price_of("price").alias("price"), *FILE_LINE,
    ).dropna(subset=["quote_date", "item_id"])
    copies = Window.partitionBy(*LOGICAL_KEY, "region", "loaded_at", "batch_id", *FILE_LINE, "price").orderBy(F.lit(1))
    lines = parsed.repartition(*LOGICAL_KEY).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    return lines.select(
        *LOGICAL_KEY, "region", "loaded_at", "batch_id", F.coalesce("price", F.lit(0)).cast("decimal(18,4)").alias("total"),
        F.when(F.col("price").isNotNull(), 1).otherwise(0).alias("prices"), F.lit(1).alias("quotes"),
    )


def current_quotes(quotes: DataFrame, dealt: Sequence[str] = ()) -> DataFrame:
    """Distinct file lines, keeping for each (month, item_id, shop_code) only its latest batch.

    The latest batch has the greatest loaded_at, ties going to the greatest
    batch_id. Rows with a null month, item_id or shop_code are kept as they are.
    Columns are returned unchanged.

    ``dealt`` names columns that rows with equal keys, and copies of a line, have in common. Rows
    are then shuffled by these, so that later steps by the same columns need no further shuffle.
    """
    columns = quotes.columns
    if dealt:
        quotes = quotes.repartition(*dealt)
    complete = month_of("quote_date").isNotNull() & F.col("item_id").isNotNull() & F.col("shop_code").isNotNull()
    # Whole rows are sorted, so they carry no second copy of their keys: a month has one text only,
    # and just rows with an incomplete key name their line.
    keyed = quotes.withColumn("_line", F.when(~complete, F.struct(*FILE_LINE)))
    key = [*LOGICAL_KEY, "_line"]
    version = F.struct("loaded_at", "batch_id")
    # One window spec, so one sort: the latest version over the whole key, and whether the
    # previous row (in file-line order) is a copy of the same line.
    w = Window.partitionBy(*dealt, *key).orderBy(*FILE_LINE, "loaded_at", "batch_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_copy = (F.lag("source_file").over(w) == F.col("source_file")) & (F.lag("line_no").over(w) == F.col("line_no"))
    ranked = keyed.withColumn("_latest", F.max(version).over(whole)).withColumn(
        "_copy", F.coalesce(is_copy, F.lit(False))
    )
    keep = ~F.col("_copy") & (F.col("_line").isNotNull() | (version == F.col("_latest")))
    return ranked.where(keep).select(*columns)


def loaded_as_of(quotes: DataFrame, as_of) -> DataFrame:
    """Quotes landed at or before ``as_of`` (a timestamp Column or value)."""
    bound = as_of if hasattr(as_of, "_jc") else F.lit(as_of).cast("timestamp")
    return quotes.where(F.col("loaded_at") <= bound)
