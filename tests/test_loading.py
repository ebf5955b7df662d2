"""Merges, landing and refreshes: idempotent, resumable, equal to a full recomputation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators.corrections import counted_quotes, current_quotes, dedupe_quotes
from pricelens.plans import loading, running_means, running_sums
from pricelens.plans.category_flow import category_prices
from pricelens.sources.tables import read_quotes, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def quotes(spark):
    return read_quotes(spark, data_dir("odd"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedupe_keeps_one_copy_per_line(quotes):
    deduped = dedupe_quotes(quotes)
    assert deduped.count() == quotes.select("source_file", "line_no").distinct().count()


def test_merge_in_steps_equals_one_shot_and_is_idempotent(spark, quotes, scratch):
    batches = [r[0] for r in quotes.select("batch_id").distinct().orderBy("batch_id").collect()]
    half = len(batches) // 2
    table = f"{scratch}/current"
    loading.merge_corrections(spark, quotes.where(F.col("batch_id").isin(*batches[half:])), table)
    loading.merge_corrections(spark, quotes.where(F.col("batch_id").isin(*batches[:half])), table)
    stepped = rows(loading.read_current(spark, table))
    loading.merge_corrections(spark, quotes, table)
    again = rows(loading.read_current(spark, table))
    expected = rows(current_quotes(quotes).select(*loading.CURRENT_COLUMNS))
    assert stepped == expected
    assert again == expected


def test_merged_months_are_computed_once(spark, quotes, scratch, monkeypatch):
    loading.merge_corrections(spark, quotes.where("batch_id % 2 = 0"), scratch)
    monkeypatch.setattr(type(quotes), "checkpoint", None)  # would compute them twice
    loading.merge_corrections(spark, quotes, scratch)
    assert rows(loading.read_current(spark, scratch)) == rows(current_quotes(quotes).select(*loading.CURRENT_COLUMNS))


def test_rows_are_sorted_without_a_second_copy_of_their_keys(quotes, capsys):
    current_quotes(quotes, ("batch_id",)).explain()
    sort = next(line for line in capsys.readouterr().out.splitlines() if "Sort [" in line)
    assert all(sort.count(f"{key}#") == 1 for key in ("quote_date", "item_id", "shop_code"))


def test_incomplete_keys_stay_and_copies_go(spark):
    """Made-up quotes: a copied line, a corrected price, and lines without a shop or a valid month."""
    columns = "source_file string, line_no long, quote_date string, item_id string, shop_code string, price string, batch_id long, loaded_at timestamp"
    at = [dt.datetime(2020, 1, day) for day in (1, 2)]
    lines = [("202001", "s"), ("202001", None), ("202001", None), ("2020", "s"), ("2020", "s")]
    first = [("a", n, month, "1", shop, "1.00", 0, at[0]) for n, (month, shop) in enumerate(lines)]
    corrected = ("b", 0, "202001", "1", "s", "2.00", 1, at[1])
    got = rows(current_quotes(spark.createDataFrame([*first, *first, corrected], columns)).select("source_file", "line_no"))
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 0)]


def test_a_merge_writes_its_months_once(spark, quotes, scratch, monkeypatch):
    written = []
    write = type(quotes.write).parquet
    monkeypatch.setattr(type(quotes.write), "parquet", lambda self, path, *args, **kwargs: (written.append(path), write(self, path, *args, **kwargs))[1])
    for _ in range(3):
        loading.merge_corrections(spark, quotes, scratch)
    assert written == [scratch] * 3
    assert rows(loading.read_current(spark, scratch)) == rows(current_quotes(quotes).select(*loading.CURRENT_COLUMNS))


def test_landing_resumes_without_loss_or_repeats(spark, quotes, scratch):
    table = f"{scratch}/landed"
    first = loading.load_batches(spark, quotes, table, batches_per_commit=10, max_commits=2)
    assert first == 2
    # A stop after a write but before its ledger entry: the batch is written again on resume.
    pending = loading.pending_batches(spark, quotes, table)
    loading.write_batches(quotes, table, [batch for batch, _ in pending[:3]])
    loading.load_batches(spark, quotes, table, batches_per_commit=10)
    assert loading.pending_batches(spark, quotes, table) == []
    landed = loading.read_landed(spark, table)
    assert landed.count() == quotes.select("source_file", "line_no").distinct().count()
    assert landed.select("source_file", "line_no").distinct().count() == landed.count()


def test_running_means_resume_and_ignore_repeats(spark, quotes, scratch, monkeypatch):
    monkeypatch.setattr(running_sums, "FOLD_AFTER", 3)
    want = rows(loading.means_from_current(current_quotes(quotes)))
    assert running_means.apply_pending(quotes, scratch, batches_at_once=20, most=2) == 2
    # a run that stopped between the sums and the record of its batches
    monkeypatch.setattr(running_sums.RunningSums, "add", stop_after(running_sums.RunningSums.add, 1))
    with pytest.raises(InterruptedError):
        running_means.apply_pending(quotes, scratch, batches_at_once=20)
    monkeypatch.undo()
    assert running_means.apply_pending(quotes, scratch, batches_at_once=20) > 2
    assert rows(running_means.current_means(spark, scratch)) == want
    assert running_means.apply_pending(quotes, scratch) == 0
    assert rows(running_means.current_means(spark, scratch)) == want


def stop_after(method, calls):
    made = []

    def limited(*args):
        if len(made) == calls:
            raise InterruptedError
        made.append(method(*args))

    return limited


def test_quotes_move_between_keys(spark, scratch):
    """Made-up quotes: a later batch moves a shop's price to another region, one without a region removes it."""
    columns = "quote_date string, item_id string, shop_code string, region string, price string, loaded_at timestamp, batch_id long, source_file string, line_no long"
    at = [dt.datetime(2020, 1, k + 1) for k in range(4)]
    lines = [("1", "a", "2", "1.00", 0), ("1", "b", "2", "3.00", 0), ("1", "a", "3", "5.00", 1), ("1", "b", None, "7.00", 2), ("1", None, "2", "9.00", 2), ("1", "a", "3", "x", 3)]
    quotes = spark.createDataFrame([("202001", i, s, r, p, at[b], b, f"f{b}", n) for n, (i, s, r, p, b) in enumerate(lines)], columns)
    seen = []
    for _ in range(4):
        running_means.apply_pending(quotes, scratch, batches_at_once=1, most=1)
        seen.append({(r.region, r.price, r.quotes, r.last_loaded_at.day) for r in running_means.current_means(spark, scratch).collect()})
    assert seen == [
        {("London", 2.0, 2, 1)},
        {("London", 3.0, 1, 1), ("South East", 5.0, 1, 2)},
        {("London", 9.0, 1, 3), ("South East", 5.0, 1, 2)},
        {("London", 9.0, 1, 3), ("South East", None, 0, 4)},
    ]


def test_offers_are_summed_in_one_sorted_pass(spark, quotes, scratch, capsys):
    offers = running_means.current_offers(scratch)
    lines = counted_quotes(quotes)
    sums = offers.summed(lines.unionByName(lines))
    grouped = lines.groupBy(*offers.key_names).agg(*[(2 * F.sum(c)).alias(c) for c in ("total", "prices", "quotes")])
    assert sums.count() == grouped.count() > 0
    # null shops and regions are keys too
    assert sums.exceptAll(grouped.select(sums.columns)).count() == 0
    offers.summed(lines).sortWithinPartitions(*offers.key_names).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1
    assert "Aggregate" not in plan


def small_batches(spark, n):
    """Made-up quotes, one for each of ``n`` batches."""
    at = F.timestamp_seconds(F.col("id") + 1_600_000_000)
    text = {c: F.lit(None).cast("string") for c in ("item_desc", "price", "region", "shop_code")}
    return spark.range(n).select(
        F.lit("202001").alias("quote_date"), F.lit("a").alias("item_id"), F.concat(F.lit("f"), "id").alias("source_file"), F.lit(2).cast("long").alias("line_no"),
        F.col("id").alias("batch_id"), at.alias("loaded_at"), *[v.alias(c) for c, v in text.items()],
    )


def test_many_pending_batches_take_few_steps(spark, scratch, monkeypatch):
    steps = []
    monkeypatch.setattr(running_means, "apply_batch", lambda quotes, folder, number: steps.append(quotes.count()))
    assert running_means.apply_pending(small_batches(spark, 2000), scratch) == 4
    assert steps == [500] * 4


def test_many_batches_land_in_few_commits(spark, scratch):
    quotes = small_batches(spark, 6000)
    assert loading.load_batches(spark, quotes, scratch) == 4
    assert loading.read_landed(spark, scratch).select("batch_id").distinct().count() == 6000
    assert loading.load_batches(spark, quotes, scratch) == 0


@pytest.mark.parametrize("watermark", ["2020-06-01 00:00:00", "2023-01-01 00:00:00"])
def test_month_refresh_equals_full_recompute(spark, quotes, scratch, watermark):
    classes = read_table(spark, data_dir("odd"), "item_classes")
    codes = read_table(spark, data_dir("odd"), "category_codes")
    out = f"{scratch}/out"
    earlier = category_prices(quotes.where(F.col("loaded_at") <= F.lit(watermark).cast("timestamp")), classes, codes)
    earlier.withColumn("month_key", F.date_format("quote_date", "yyyyMM")).write.partitionBy("month_key").parquet(out)
    loading.refresh_category_months(spark, quotes, classes, codes, out, watermark, f"{scratch}/wm")
    got = rows(loading.read_category_output(spark, out))
    want = rows(category_prices(quotes, classes, codes))
    assert got == want
    assert spark.read.parquet(f"{scratch}/wm").first()[0] is not None


def test_bucketed_current_table_merges_like_one_shot(spark, quotes, scratch, monkeypatch):
    monkeypatch.setattr(loading, "ROWS_PER_BUCKET", 200)
    batches = [r[0] for r in quotes.select("batch_id").distinct().orderBy("batch_id").collect()]
    table = f"{scratch}/current"
    loading.merge_corrections(spark, quotes.where(F.col("batch_id").isin(*batches[::2])), table)
    assert loading.mt.read_layout(spark, table)[loading.ITEM_BUCKET] > 1
    loading.merge_corrections(spark, quotes.where(F.col("batch_id").isin(*batches[1::2])), table)
    expected = rows(current_quotes(quotes).select(*loading.CURRENT_COLUMNS))
    assert rows(loading.read_current(spark, table)) == expected
