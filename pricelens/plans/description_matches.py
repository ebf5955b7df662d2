"""Matches quoted item descriptions with the classification framework, misspelt ones included.

A framework description is indexed by its three thirds. Two edits can touch two of them at most, so a
text within two edits still holds one third, shifted by two places at most. Only texts that share
such a piece are compared, by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.tables import read_quotes, read_table

MOST_EDITS = 2
PIECES = MOST_EDITS + 1


def tidy(text: Column | str) -> Column:
    """Upper case, one blank for each run of white space, none at the ends."""
    return F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))


def piece(text: Column, length: Column, number: int, shift: int = 0) -> Column:
    """A hash of where piece ``number`` of a text of ``length`` characters would lie in ``text``, shifted."""
    start, end = F.floor(length * number / PIECES), F.floor(length * (number + 1) / PIECES)
    begins = start + shift
    return F.when(begins >= 0, F.xxhash64(length, F.lit(number), F.substring(text, (begins + 1).cast("int"), (end - start).cast("int"))))


def match_item_descriptions(quotes: DataFrame, item_classes: DataFrame) -> DataFrame:
    """(description, quotes, edits, matches, codes) of every distinct quoted description.

    ``matches`` are the framework descriptions at the smallest distance, ``codes`` the codes they have;
    without one within two edits, ``edits`` is null and both are empty.
    """
    quoted = quotes.where("item_desc is not null").groupBy(tidy("item_desc").alias("description")).agg(F.count("*").alias("quotes"))
    framework = item_classes.where("item_desc is not null").select(tidy("item_desc").alias("match"), "coicop4_id").groupBy("match").agg(F.collect_set("coicop4_id").alias("match_codes"))
    text, match = F.col("description"), F.col("match")
    own = F.array(*[piece(match, F.char_length(match).cast("long"), k) for k in range(PIECES)])
    near = [
        piece(text, F.char_length(text).cast("long") + longer, k, shift)
        for longer in range(-MOST_EDITS, MOST_EDITS + 1)
        for k in range(PIECES)
        for shift in range(-MOST_EDITS, MOST_EDITS + 1)
    ]
    pairs = (
        quoted.select("description", F.explode(F.array_distinct(F.array_compact(F.array(*near)))).alias("piece"))
        .join(framework.select("match", F.explode(own).alias("piece")), "piece")
        .select("description", "match")
        .distinct()
    )
    close = pairs.withColumn("edits", F.levenshtein("description", "match", MOST_EDITS)).where("edits >= 0").join(framework, "match")
    by_distance = close.groupBy("description", "edits").agg(
        F.sort_array(F.collect_list("match")).alias("matches"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("match_codes")))).alias("codes")
    )
    best = by_distance.groupBy("description").agg(F.min(F.struct("edits", "matches", "codes")).alias("best"))
    nothing = F.array().cast("array<string>")
    return quoted.join(best, "description", "left").select(
        "description", "quotes", F.col("best.edits").alias("edits"), F.coalesce("best.matches", nothing).alias("matches"), F.coalesce("best.codes", nothing).alias("codes")
    )


def run_match_item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The framework descriptions that every quoted description stands for."""
    return match_item_descriptions(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"))
