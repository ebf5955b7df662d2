"""Data-quality reports run on every load: rule counts, quarantine, audits and coverage.

Each report is one or two aggregations over the quote rows. Where copies of a
file line must be told apart, the distinct lines are counted in marks of 64 lines, so
far fewer rows than lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import (
    MONTH_PATTERN,
    harmonise_price_region,
    is_known_region_code,
    month_of,
    price_is_invalid,
    price_is_missing,
    price_is_valid,
    price_of,
    region_lenient,
    region_strict,
)
from pricelens.operators.classification import code_descs, item_codes
from pricelens.operators.corrections import FILE_LINE, dedupe_quotes, line_count, mark_number, marked_lines
from pricelens.operators.joins import broadcast_if_small
from pricelens.session import run_folder
from pricelens.sources.tables import read_quotes, read_table

# Rules of the validation report, in report order.
RULES = (
    "month_missing",
    "month_invalid",
    "price_missing",
    "price_invalid",
    "price_zero",
    "price_negative",
    "region_unknown",
    "item_unmapped",
    "repeated_row",
)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("long")


def rule_flags(quotes: DataFrame, mapped_items: DataFrame) -> DataFrame:
    """Per quote row, 0/1 flags for every row-level rule (all but repeated_row)."""
    mapped = broadcast_if_small(mapped_items.select("item_id").distinct().withColumn("_mapped", F.lit(True)))
    rows = quotes.join(mapped, "item_id", "left")
    price = price_of("price")
    return rows.select(
        *FILE_LINE,
        _flag(F.col("quote_date").isNull()).alias("month_missing"),
        _flag(F.col("quote_date").isNotNull() & ~F.col("quote_date").rlike(MONTH_PATTERN)).alias("month_invalid"),
        _flag(price_is_missing("price")).alias("price_missing"),
        _flag(price_is_invalid("price")).alias("price_invalid"),
        _flag(price_is_valid("price") & (price == 0)).alias("price_zero"),
        _flag(price_is_valid("price") & (price < 0)).alias("price_negative"),
        _flag(~is_known_region_code("region")).alias("region_unknown"),
        _flag(F.col("_mapped").isNull()).alias("item_unmapped"),
    )


def rule_sums(flags: DataFrame) -> DataFrame:
    """Row flags summed by 64 neighbouring lines of a file, with a mark of the lines that occur."""
    return flags.groupBy("source_file", mark_number().alias("mark")).agg(
        F.count(F.lit(1)).alias("rows"), marked_lines().alias("lines"), *[F.sum(r).alias(r) for r in RULES[:-1]]
    )


def rule_counts(sums: DataFrame) -> DataFrame:
    """Totals per rule from ``rule_sums`` of one or more loads; repeated_row counts rows beyond the first per file line."""
    row_rules = RULES[:-1]
    merged = sums.groupBy("source_file", "mark").agg(
        F.sum("rows").alias("rows"), F.bit_or("lines").alias("lines"), *[F.sum(r).alias(r) for r in row_rules]
    )
    totals = merged.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in row_rules],
        (F.coalesce(F.sum("rows"), F.lit(0)) - line_count("lines")).alias("repeated_row"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return totals.select(F.expr(f"stack({len(RULES)}, {stack}) as (rule, rows)")).select(
        "rule", F.col("rows").cast("long")
    )


def validate_quotes(quotes: DataFrame, item_classes: DataFrame) -> DataFrame:
    """Rows breaking each data rule, every rule listed even at zero."""
    return rule_counts(rule_sums(rule_flags(quotes, item_codes(item_classes))))


def quarantine_reason() -> Column:
    """First broken usability rule of a raw quote row, or null when the row is usable."""
    return (
        F.when(F.col("quote_date").isNull(), F.lit("month_missing"))
        .when(~F.col("quote_date").rlike(MONTH_PATTERN), F.lit("month_invalid"))
        .when(price_is_invalid("price"), F.lit("price_invalid"))
        .when(~is_known_region_code("region"), F.lit("region_unknown"))
    )


QUARANTINE_COLUMNS = ("source_file", "line_no", "reason", "quote_date", "item_id", "price", "region", "loaded_at")


def quarantine_bad_quotes(spark: SparkSession, quotes: DataFrame, folder: str) -> DataFrame:
    """Write quarantined rows and usable rows to their own tables; return the quarantined rows.

    Copies of a file line share its reason, so each table drops its own copies.
    """
    reasoned = quotes.withColumn("reason", quarantine_reason())
    bad = reasoned.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    good = reasoned.where(F.col("reason").isNull()).drop("reason")
    dedupe_quotes(bad).write.mode("overwrite").parquet(f"{folder}/quarantined")
    dedupe_quotes(good).write.mode("overwrite").parquet(f"{folder}/usable")
    return spark.read.parquet(f"{folder}/quarantined")


def batch_load_audit(quotes: DataFrame) -> DataFrame:
    """One row per batch: first file, latest load time, rows, distinct lines and faulty rows."""
    # by file too, as a smallest name can't be kept without sorting the quotes
    by_file = quotes.groupBy("batch_id", "source_file", mark_number().alias("mark")).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        marked_lines().alias("lines"),
        F.sum(_flag(price_is_invalid("price"))).alias("price_invalid_rows"),
        F.sum(_flag(~is_known_region_code("region"))).alias("region_unknown_rows"),
    )
    marks = by_file.groupBy("batch_id", "mark").agg(
        F.min("source_file").alias("source_file"),
        F.max("loaded_at").alias("loaded_at"),
        F.bit_or("lines").alias("lines"),
        *[F.sum(c).alias(c) for c in ("rows", "price_invalid_rows", "region_unknown_rows")],
    )
    return marks.groupBy("batch_id").agg(
        F.min("source_file").alias("source_file"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("rows").alias("rows"),
        line_count("lines").alias("distinct_lines"),
        F.sum("price_invalid_rows").alias("price_invalid_rows"),
        F.sum("region_unknown_rows").alias("region_unknown_rows"),
    )


def region_code_audit(quotes: DataFrame) -> DataFrame:
    """Every raw region text with its row count and both decoders' readings."""
    counts = quotes.groupBy(F.col("region").alias("region_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "region_text",
        "rows",
        region_strict("region_text").alias("strict_region"),
        region_lenient("region_text").alias("lenient_region"),
    )


def _day_start_micros(date_col: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date (independent of the session time zone)."""
    return F.unix_date(date_col).cast("long") * F.lit(86_400_000_000)


def late_quote_report(quotes: DataFrame) -> DataFrame:
    """Per quote month: rows, rows landed on or after the second following month, and the worst delay."""
    rows = quotes.select(month_of("quote_date").alias("quote_date"), "loaded_at", *FILE_LINE)
    late_from = _day_start_micros(F.add_months("quote_date", 2))
    marks = rows.where(F.col("quote_date").isNotNull()).groupBy("quote_date", "source_file", mark_number().alias("mark")).agg(
        marked_lines().alias("lines"),
        marked_lines(F.unix_micros("loaded_at") >= late_from).alias("late_lines"),
        F.max("loaded_at").alias("_latest"),
    )
    monthly = marks.groupBy("quote_date").agg(
        line_count("lines").alias("quotes"),
        line_count("late_lines").alias("late_quotes"),
        F.max("_latest").alias("_latest"),
    )
    closed = _day_start_micros(F.add_months("quote_date", 1))
    delay = F.floor((F.unix_micros("_latest") - closed) / F.lit(86_400_000_000)).cast("int")
    return monthly.select("quote_date", "quotes", "late_quotes", delay.alias("max_delay_days"))


def is_late() -> Column:
    """Whether a quote landed on or after the first day of the second month after its quote month."""
    month = month_of("quote_date")
    return month.isNotNull() & (F.unix_micros("loaded_at") >= _day_start_micros(F.add_months(month, 2)))


def late_rows(quotes: DataFrame) -> DataFrame:
    """The late quotes (see ``is_late``) with their days since the end of the quote month."""
    month = month_of("quote_date")
    closed = _day_start_micros(F.add_months(month, 1))
    return quotes.where(is_late()).select(
        "source_file",
        "line_no",
        month.alias("quote_date"),
        "loaded_at",
        F.floor((F.unix_micros("loaded_at") - closed) / F.lit(86_400_000_000)).cast("int").alias("delay_days"),
    )


def _coverage_rows(quotes: DataFrame) -> DataFrame:
    month = month_of("quote_date")
    return quotes.where(month.isNotNull()).withColumn("quote_date", month).withColumn(
        "region", region_lenient("region")
    )


def quote_counts(quotes: DataFrame) -> DataFrame:
    """Per month and region over distinct file lines: rows, usable prices, shops and items."""
    rows = _coverage_rows(dedupe_quotes(quotes))
    return rows.groupBy("quote_date", "region").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum(_flag(price_is_valid("price"))).alias("priced"),
        F.countDistinct("shop_code").alias("shops"),
        F.countDistinct("item_id").alias("items"),
    )


def approx_distinct_shops(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and region: exact rows and a HyperLogLog++ estimate of distinct shops."""
    rows = _coverage_rows(quotes)
    return rows.groupBy("quote_date", "region").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct("shop_code", rsd).alias("shops"),
    )


def item_desc_variants(quotes: DataFrame) -> DataFrame:
    """Items quoted under two or more description texts, and how many survive normalising."""
    norm = F.trim(F.regexp_replace(F.upper("item_desc"), r"(?U)\s+", " "))
    rows = quotes.where(F.col("item_id").isNotNull() & F.col("item_desc").isNotNull())
    per_item = rows.groupBy("item_id").agg(
        F.countDistinct("item_desc").alias("variants"),
        F.countDistinct(norm).alias("normalised_variants"),
        F.max(F.char_length("item_desc")).cast("int").alias("longest_desc"),
    )
    return per_item.where(F.col("variants") >= 2)


def unmapped_items(
    quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame, product_labels: DataFrame
) -> DataFrame:
    """Quoted items that lose their class, category or label, with their quote counts."""
    codes = item_codes(item_classes)
    known = code_descs(category_codes).select("coicop4_id").distinct().withColumn("_known", F.lit(True))
    classes = (
        codes.join(F.broadcast(known), "coicop4_id", "left")
        .groupBy("item_id")
        .agg(F.max(F.coalesce("_known", F.lit(False))).alias("_has_category"))
        .withColumn("_has_class", F.lit(True))
    )
    labels = (
        product_labels.where(F.col("desc").isNotNull() & F.col("item_id").isNotNull())
        .select("item_id")
        .distinct()
        .withColumn("_has_label", F.lit(True))
    )
    counts = quotes.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("quotes"))
    joined = counts.join(broadcast_if_small(classes), "item_id", "left").join(
        broadcast_if_small(labels), "item_id", "left"
    )
    flagged = joined.select(
        "item_id",
        "quotes",
        F.col("_has_class").isNull().alias("no_class"),
        (F.col("_has_class").isNotNull() & ~F.coalesce("_has_category", F.lit(False))).alias("no_category"),
        F.col("_has_label").isNull().alias("no_label"),
    )
    return flagged.where(F.col("no_class") | F.col("no_category") | F.col("no_label"))


def mapper_conflicts(item_classes: DataFrame, product_labels: DataFrame) -> DataFrame:
    """Items a mapper gives two or more distinct values, with all that mapper's rows counted."""

    def conflicts(df: DataFrame, value: str, name: str) -> DataFrame:
        return (
            df.groupBy("item_id")
            .agg(
                F.sort_array(F.collect_set(value)).alias("item_values"),
                F.count(F.lit(1)).alias("mapper_rows"),
            )
            .where(F.size("item_values") >= 2)
            .select(F.lit(name).alias("mapper"), "item_id", "item_values", "mapper_rows")
        )

    return conflicts(item_classes, "coicop4_id", "item_classes").unionByName(
        conflicts(product_labels, "desc", "product_labels")
    )


def unmatched_price_regions(labelled_prices: DataFrame, map_regions: DataFrame) -> DataFrame:
    """Region texts of region-named prices, their map name and whether a map region has it."""
    names = broadcast_if_small(map_regions.select(F.col("region").alias("_name")).distinct())
    counts = labelled_prices.groupBy(F.col("region").alias("region_text")).agg(F.count(F.lit(1)).alias("rows"))
    mapped = counts.withColumn("map_region", harmonise_price_region("region_text"))
    joined = mapped.join(names, mapped["map_region"] == names["_name"], "left")
    return joined.select("region_text", "rows", "map_region", F.col("_name").isNotNull().alias("matched"))


# Jobs runnable from a session and a data folder.


def run_validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_quotes(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"))


def run_quarantine_bad_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_bad_quotes(spark, read_quotes(spark, data_dir), run_folder(spark, "quarantine"))


def run_batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_load_audit(read_quotes(spark, data_dir))


def run_region_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_code_audit(read_quotes(spark, data_dir))


def run_late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_quote_report(read_quotes(spark, data_dir))


def run_quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_counts(read_quotes(spark, data_dir))


def run_approx_distinct_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_shops(read_quotes(spark, data_dir))


def run_item_desc_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_desc_variants(read_quotes(spark, data_dir))


def run_unmapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_items(
        read_quotes(spark, data_dir),
        read_table(spark, data_dir, "item_classes"),
        read_table(spark, data_dir, "category_codes"),
        read_table(spark, data_dir, "product_labels"),
    )


def run_mapper_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapper_conflicts(read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "product_labels"))
