"""Plan shapes that matter at scale: pruned scans, broadcast lookups, one shuffle per stage."""

from __future__ import annotations

import pytest

from pricelens.operators.corrections import current_quotes, dedupe_quotes
from pricelens.plans import loading
from pricelens.plans.category_flow import category_prices
from pricelens.plans.durations import price_spells
from pricelens.plans.item_flow import item_price_changes
from pricelens.plans.quality import batch_load_audit, late_quote_report, quarantine_bad_quotes, validate_quotes
from pricelens.plans.vintages import category_price_vintages
from pricelens.sources.tables import read_quotes, read_table
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("sf0.001")
    return (
        read_quotes(spark, d),
        read_table(spark, d, "item_classes"),
        read_table(spark, d, "category_codes"),
        read_table(spark, d, "product_labels"),
    )


def test_category_flow_prunes_and_broadcasts(spark, inputs):
    quotes, classes, codes, _ = inputs
    df = category_prices(quotes, classes, codes)
    text = formatted(df)
    assert "ReadSchema: struct<quote_date:string,item_id:string,price:string,region:string>" in text
    assert "BroadcastHashJoin" in physical(df)
    assert "SortMergeJoin" not in physical(df)
    assert "PythonEval" not in physical(df) and "ArrowEvalPython" not in physical(df)


def test_item_flow_aggregates_partially_then_windows(spark, inputs):
    quotes, _, _, labels = inputs
    plan = physical(item_price_changes(quotes, labels))
    assert plan.count("HashAggregate") >= 2
    assert "BroadcastHashJoin" in plan


def test_corrections_shuffle_once(spark, inputs):
    quotes = inputs[0]
    plan = physical(current_quotes(quotes))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_dedupe_sorts_only_after_the_shuffle(inputs):
    plan = physical(dedupe_quotes(inputs[0]))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_price_spells_shuffle_once(inputs):
    assert physical(price_spells(inputs[0])).count("Exchange") == 1


def test_corrections_are_written_as_shuffled(spark, inputs, scratch, monkeypatch):
    quotes = inputs[0]
    monkeypatch.setattr(type(quotes), "hint", None)
    loading.merge_corrections(spark, quotes, scratch)
    assert loading.read_current(spark, scratch).count() == current_quotes(quotes).count()


def test_line_counts_do_not_shuffle_lines(inputs):
    quotes, classes = inputs[:2]
    for report in (validate_quotes(quotes, classes), batch_load_audit(quotes), late_quote_report(quotes)):
        shuffles = [line for line in physical(report).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("line_no" in line for line in shuffles)


def test_quarantine_writes_rows_once(spark, inputs, scratch, monkeypatch):
    quotes = inputs[0]
    monkeypatch.setattr(type(quotes), "checkpoint", None)
    bad = quarantine_bad_quotes(spark, quotes, scratch)
    assert bad.count() + spark.read.parquet(f"{scratch}/usable").count() == quotes.select("source_file", "line_no").distinct().count()


def test_vintages_shuffle_once_per_key(spark, inputs):
    """Quotes by shop, items and categories once each; quotes without a shop twice."""
    plan = physical(category_price_vintages(*inputs[:3]))
    assert plan.count("Exchange hashpartitioning(quote_date") == 5
    assert "Exchange hashpartitioning(source_file" not in plan
