"""Item means and category prices kept current by differences.

A batch adds the sum and the number of its prices to its keys, and takes back those of the quotes
that it replaces. Means follow from the sums, so they equal those of a full run over the same quotes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.corrections import LOGICAL_KEY, counted_quotes
from pricelens.operators.means import ITEM_KEYS
from pricelens.plans.running_sums import RunningSums, finished_numbers, read_numbers

# The precision of a sum of prices, so that a mean is divided out as in a full run.
ITEM_SUMS = "total decimal(28,4), prices long, quotes long"
OFFER_KEYS = "quote_date date, item_id string, shop_code string, region string, loaded_at timestamp, batch_id long"

# Quotes that have piled up are applied in at most this many steps, as each one reads the quotes again.
MOST_STEPS = 4


def item_sums(folder: str) -> RunningSums:
    """Sums behind the item means; by load time too, as the latest one is part of the result."""
    return RunningSums(f"{folder}/items", "quote_date date, item_id string, region string, loaded_at timestamp", ITEM_SUMS)


def current_offers(folder: str) -> RunningSums:
    """What each shop's latest batch says of an item in a month."""
    return RunningSums(f"{folder}/offers", OFFER_KEYS, ITEM_SUMS, few_share_keys=True)


def apply_batch(quotes: DataFrame, folder: str, number: int) -> None:
    """Apply the quotes of whole batches as batch ``number``; applying it again changes nothing."""
    spark = quotes.sparkSession
    items, offers = item_sums(folder), current_offers(folder)
    rows = counted_quotes(quotes)
    # Looked up, compared and added, so it is kept until the batch is applied.
    arrived = offers.summed(rows.where("shop_code is not null")).persist(StorageLevel.DISK_ONLY)
    known = offers.totals(spark, number, arrived.select(*LOGICAL_KEY))
    # A row without a region has no mean, yet it replaces what the shop said before.
    version = F.struct("loaded_at", "batch_id")
    both = known.withColumn("sign", F.lit(-1)).unionByName(arrived.withColumn("sign", F.lit(1)))
    # in the order of the offers' keys, so that adding them needs no further sort
    offer = Window.partitionBy(*LOGICAL_KEY).orderBy("region", "loaded_at", "batch_id")
    whole = offer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = both.withColumn("current", version == F.max(version).over(whole))
    changed = latest.where("current = (sign = 1)").withColumns({c: F.col(c) * F.col("sign") for c in ("total", "prices", "quotes")})
    offers.add(changed, number)
    arrived.unpersist()
    changes = read_numbers(spark, f"{offers.folder}/changes", offers.schema, number - 1, number + 1)
    without_shop = rows.where("shop_code is null").select(*changes.columns)
    items.add(changes.unionByName(without_shop).where("region is not null"), number)


def current_means(spark: SparkSession, folder: str) -> DataFrame:
    """(quote_date, item_id, region, price, quotes, last_loaded_at) after all applied batches."""
    sums = item_sums(folder).totals(spark)
    return sums.groupBy(*ITEM_KEYS).agg(
        F.try_divide(F.sum("total").cast("decimal(28,4)"), F.sum("prices")).cast("double").alias("price"),
        F.sum("prices").alias("quotes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def apply_pending(quotes: DataFrame, folder: str, batches_at_once: int | None = None, most: int | None = None) -> int:
    """Apply the batches not applied yet, oldest first, ``batches_at_once`` at a time; returns how often.

    By default that is 256, or more if this would take over MOST_STEPS steps.

    What has been applied is recorded under the same number after the sums, so a run that stops goes on
    with the batches that it left. ``most`` stops early.
    """
    spark = quotes.sparkSession
    record = "batch_id long, loaded_at timestamp"
    schema = spark.createDataFrame([], record).schema
    done = read_numbers(spark, f"{folder}/applied", schema)
    number = max(finished_numbers(spark, f"{folder}/applied"), default=-1) + 1
    batches = quotes.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at")).join(done.select("batch_id"), "batch_id", "left_anti")
    pending = [tuple(r) for r in batches.orderBy("loaded_at", "batch_id").collect()]
    batches_at_once = batches_at_once or max(256, -(-len(pending) // MOST_STEPS))
    parts = [pending[k : k + batches_at_once] for k in range(0, len(pending), batches_at_once)][:most]
    for number, part in enumerate(parts, number):
        chosen = spark.createDataFrame(part, schema).coalesce(1)
        ids = [b for b, _ in part]
        apply_batch(quotes.where(F.col("batch_id").between(min(ids), max(ids))).join(F.broadcast(chosen), "batch_id", "left_semi"), folder, number)
        chosen.write.mode("overwrite").parquet(f"{folder}/applied/number={number}")
    return len(parts)
