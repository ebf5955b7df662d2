"""Robust item means: repeated median/MAD trimming of shop prices.

Per group (month, item, region), take the median of the remaining prices and
the median absolute deviation from it, drop prices more than three deviations
away, and repeat until nothing is dropped or the deviation is zero.

The number of rounds depends on the data, so the loop runs inside the tasks:
prices are first collapsed to (group, price, copies), which shrinks a group to
its distinct prices however many quotes it has, then clustered and sorted by
group, and each partition trims all of its groups at once with vectorised
numpy (``mapInPandas``). One pass, no per-round jobs; groups that straddle
Arrow batches are carried over to the next batch, so only one group at a time
is ever held beyond a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.means import ITEM_KEYS, parse_lenient
from pricelens.session import ship_package

# Prices are compared in ten-thousandths of a pound, exact in doubles.
UNITS = 10_000

# Prices further than this many deviations from the median are dropped.
CUTOFF = 3

TRIMMED_SCHEMA = "quote_date date, item_id string, region string, price double, kept long, total long"


def _weighted_median(group: np.ndarray, values: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Median per group of values sorted within group, each repeated ``weights`` times."""
    cum = np.cumsum(weights)
    totals = np.bincount(group, weights=weights, minlength=groups).astype(np.int64)
    starts = np.searchsorted(group, np.arange(groups), side="left")
    base = np.where(starts > 0, cum[np.maximum(starts - 1, 0)], 0)
    lower = values[np.searchsorted(cum, base + (totals + 1) // 2, side="left")]
    upper = values[np.searchsorted(cum, base + totals // 2 + 1, side="left")]
    return (lower + upper) / 2.0


def trim_groups(group: np.ndarray, units: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Keep-mask after trimming; rows sorted by (group, units), groups numbered 0..G-1."""
    groups = int(group.max()) + 1 if len(group) else 0
    keep = np.ones(len(group), dtype=bool)
    while True:
        idx = np.flatnonzero(keep)
        g, v, w = group[idx], units[idx].astype(np.float64), copies[idx]
        med = _weighted_median(g, v, w, groups)
        dev = np.abs(v - med[g])
        order = np.lexsort((dev, g))
        mad = _weighted_median(g[order], dev[order], w[order], groups)
        drop = (mad[g] > 0) & (dev > CUTOFF * mad[g])
        if not drop.any():
            return keep
        keep[idx[drop]] = False


def _summarise(frame: pd.DataFrame) -> pd.DataFrame:
    keys = frame[list(ITEM_KEYS)]
    new_group = np.ones(len(frame), dtype=bool)
    new_group[1:] = (keys.iloc[1:].to_numpy() != keys.iloc[:-1].to_numpy()).any(axis=1)
    group = np.cumsum(new_group) - 1
    units = frame["units"].to_numpy(np.int64)
    copies = frame["copies"].to_numpy(np.int64)
    keep = trim_groups(group, units, copies)
    kept_copies = np.where(keep, copies, 0)
    out = frame.loc[new_group, list(ITEM_KEYS)].reset_index(drop=True)
    groups = len(out)
    kept = np.bincount(group, weights=kept_copies, minlength=groups).astype(np.int64)
    total = np.bincount(group, weights=copies, minlength=groups).astype(np.int64)
    sums = np.bincount(group, weights=units * kept_copies, minlength=groups)
    out["price"] = sums / kept / UNITS
    out["kept"] = kept
    out["total"] = total
    return out


def _trim_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry = None
    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            continue
        last = frame[list(ITEM_KEYS)].iloc[-1].to_numpy()
        tail = (frame[list(ITEM_KEYS)].to_numpy() == last).all(axis=1)
        carry = frame[tail].reset_index(drop=True)
        done = frame[~tail].reset_index(drop=True)
        if not done.empty:
            yield _summarise(done)
    if carry is not None and not carry.empty:
        yield _summarise(carry)


def trimmed_item_means(spark: SparkSession, quotes: DataFrame) -> DataFrame:
    """Per lenient item group: mean of the prices left after trimming, with kept and dropped counts."""
    ship_package(spark)
    parsed = parse_lenient(quotes)
    groups = parsed.groupBy(*ITEM_KEYS).agg(F.count("price").alias("_n"))
    values = (
        parsed.where(F.col("price").isNotNull())
        .groupBy(*ITEM_KEYS, "price")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*ITEM_KEYS, (F.col("price") * F.lit(UNITS)).cast("long").alias("units"), "copies")
    )
    clustered = values.repartition(*ITEM_KEYS).sortWithinPartitions(*ITEM_KEYS, "units")
    trimmed = clustered.mapInPandas(_trim_partition, TRIMMED_SCHEMA)
    joined = groups.join(trimmed, list(ITEM_KEYS), "left")
    kept = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
    return joined.select(
        *ITEM_KEYS,
        "price",
        kept.alias("kept"),
        (F.col("_n") - kept).cast("long").alias("dropped"),
    )
