"""CSV hand-offs and per-category exports round-trip exactly."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pricelens.plans.category_flow import (
    CATEGORY_PRICES_SCHEMA,
    export_by_category,
    read_category_prices,
    write_category_prices,
)

# Made-up categories holding commas, quotes, slashes, ampersands, blanks and a line break.
ROWS = [
    (dt.date(2020, 1, 1), "London", 'Grains, "baked"/dry', 1.5),
    (dt.date(2020, 2, 1), "London", 'Grains, "baked"/dry', None),
    (dt.date(2020, 1, 1), "14", " Fish & chips ", 2.25),
    (dt.date(2020, 3, 1), "Wales", "Two\nlines", 1.23456789e7),
    (dt.date(2020, 1, 1), "Wales", "", 0.1),
]


def test_category_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, CATEGORY_PRICES_SCHEMA)
    write_category_prices(df, scratch)
    write_category_prices(df, scratch)
    back = read_category_prices(spark, scratch).collect()
    assert sorted(back, key=str) == sorted(df.collect(), key=str)


def test_exports_one_file_set_per_category(spark, scratch):
    df = spark.createDataFrame(ROWS, CATEGORY_PRICES_SCHEMA)
    summary = {r.category: (r.rows, r.first_month, r.last_month) for r in export_by_category(spark, df, scratch).collect()}
    assert summary == {
        'Grains, "baked"/dry': (2, dt.date(2020, 1, 1), dt.date(2020, 2, 1)),
        " Fish & chips ": (1, dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
        "Two\nlines": (1, dt.date(2020, 3, 1), dt.date(2020, 3, 1)),
        "": (1, dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
    }
    folders = [f for f in glob.glob(os.path.join(scratch.replace("file:", ""), "category_key=*"))]
    assert len(folders) >= 3
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "Quote Date,Region,Category,Price"
