"""Streaming jobs: results equal the batch jobs, across restarts and redelivered files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators.corrections import current_quotes, dedupe_quotes
from pricelens.operators.means import item_means_lenient
from pricelens.plans.category_flow import category_prices
from pricelens.plans.item_flow import item_price_changes
from pricelens.plans.quality import late_rows, validate_quotes
from pricelens.sources.tables import read_quotes, read_table
from pricelens.streaming import jobs
from tests.conftest import data_dir


def rows(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def quotes(spark):
    return read_quotes(spark, data_dir("sf0.001"))


def land_in_parts(df, landing, parts):
    """Land ``df`` in ``parts`` appends (each a separate set of files), by load time."""
    bounds = df.select(F.percentile_approx("loaded_at", [i / parts for i in range(1, parts)]).alias("b")).first().b
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("loaded_at") > lo)
        if hi is not None:
            part = part.where(F.col("loaded_at") <= hi)
        yield part.coalesce(1)


def test_item_means_resume_and_redelivery(spark, quotes, scratch):
    landing, folder = f"{scratch}/landing", f"{scratch}/job"
    parts = list(land_in_parts(quotes, landing, 3))
    parts[0].write.mode("append").parquet(landing)
    jobs.stream_item_means(spark, jobs.quote_stream(spark, landing), folder)
    # Restart: more files land, one of them a second delivery of the first part.
    parts[1].write.mode("append").parquet(landing)
    parts[0].write.mode("append").parquet(landing)
    parts[2].write.mode("append").parquet(landing)
    got = jobs.stream_item_means(spark, jobs.quote_stream(spark, landing), folder)
    assert rows(got) == rows(item_means_lenient(dedupe_quotes(quotes)))
    again = jobs.stream_item_means(spark, jobs.quote_stream(spark, landing), folder)
    assert rows(again) == rows(got)


def test_stream_jobs_equal_batch_jobs(spark, quotes, scratch):
    landing = f"{scratch}/landing"
    for part in land_in_parts(quotes, landing, 3):
        part.write.mode("append").parquet(landing)
    d = data_dir("sf0.001")
    classes = read_table(spark, d, "item_classes")
    codes = read_table(spark, d, "category_codes")
    labels = read_table(spark, d, "product_labels")
    distinct = dedupe_quotes(quotes)

    def stream():
        return jobs.quote_stream(spark, landing, files_per_trigger=1)

    got = jobs.stream_apply_corrections(spark, stream(), f"{scratch}/corr")
    assert rows(got) == rows(current_quotes(quotes).select(*got.columns))
    got = jobs.stream_category_prices(spark, stream(), classes, codes, f"{scratch}/cat")
    assert rows(got) == rows(category_prices(distinct, classes, codes))
    assert "item_desc" not in spark.read.parquet(f"{scratch}/cat/lines").columns
    got = jobs.stream_item_price_changes(spark, stream(), labels, f"{scratch}/chg")
    assert rows(got) == rows(item_price_changes(distinct, labels))
    assert "item_desc" not in spark.read.parquet(f"{scratch}/chg/lines").columns
    got = jobs.stream_quote_validation(spark, stream(), classes, f"{scratch}/val")
    assert rows(got) == rows(validate_quotes(quotes, classes))
    assert "line_no" not in spark.read.parquet(f"{scratch}/val/counts").columns and not os.path.exists(f"{scratch}/val/lines")
    got = jobs.stream_late_arrivals(spark, stream(), f"{scratch}/late")
    assert rows(got) == rows(late_rows(distinct))
    assert spark.read.parquet(f"{scratch}/late/lines").count() == got.count() < distinct.count()


def test_late_month_corrects_the_next_change(spark, scratch):
    """Made-up quotes: February lands after January and March, in a later run."""
    def land(lines):
        given = [(f"2020{m}", "a", "2", price, f"f{m}", n, int(m)) for n, (m, price) in enumerate(lines)]
        rows = spark.createDataFrame(given, "quote_date string, item_id string, region string, price string, source_file string, line_no long, batch_id long")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        labels = spark.createDataFrame([("a", "Apples")], "item_id string, desc string")
        table = jobs.stream_item_price_changes(spark, jobs.quote_stream(spark, f"{scratch}/landing"), labels, f"{scratch}/job", buckets=2)
        return [(r.quote_date and r.quote_date.month, r.price, r.prev_price, r.price_diff) for r in table.orderBy("quote_date").collect()]

    assert land([("01", "1.00"), ("03", "4.00"), ("13", "9.00")]) == [(None, 9.0, None, None), (1, 1.0, 9.0, -8.0), (3, 4.0, 1.0, 3.0)]
    assert land([("02", "2.50")]) == [(None, 9.0, None, None), (1, 1.0, 9.0, -8.0), (2, 2.5, 1.0, 1.5), (3, 4.0, 2.5, 1.5)]


def test_lines_of_neighbouring_batches_share_a_folder(spark, quotes, scratch):
    fresh = jobs.new_lines(quotes, scratch, 0)
    assert fresh.count() == dedupe_quotes(quotes).count()
    assert quotes.select("batch_id").distinct().count() > 100
    assert spark.read.parquet(scratch).select("batches").distinct().count() == 1
    assert jobs.new_lines(quotes, scratch, 1).count() == 0
