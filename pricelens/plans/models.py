"""Learned and statistical models over the quotes.

* Item classification: a TF-IDF naive Bayes model (Spark ML) learns
  classification codes from item descriptions and proposes codes for quoted
  items the framework lacks.
* Price anomalies: a robust z-score of each quote against the median and
  interquartile range of its item, region and month (one mergeable sketch pass).
* Category forecasts: a least-squares trend over each region and category
  series, fitted with plain aggregates, projected one month ahead.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import month_of, price_of, region_lenient
from pricelens.operators.corrections import dedupe_quotes
from pricelens.operators.series import month_index
from pricelens.plans.category_flow import category_prices_at
from pricelens.plans.class_proposals import class_proposals
from pricelens.sources.tables import read_quotes, read_table

# Hashed vocabulary size of the description features.
FEATURES = 1 << 16


def _normalised_desc(c: str = "item_desc") -> F.Column:
    return F.trim(F.regexp_replace(F.upper(F.col(c)), r"(?U)\s+", " "))


def class_training_rows(item_classes: DataFrame) -> DataFrame:
    """Distinct (description, code) examples from the classification framework."""
    return (
        item_classes.where(F.col("item_desc").isNotNull() & F.col("coicop4_id").isNotNull())
        .select(_normalised_desc().alias("text"), F.col("coicop4_id").alias("label_code"))
        .distinct()
    )


def fit_item_class_model(training: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit tokenizer, hashed term frequencies, IDF and multinomial naive Bayes on (text, label_code).

    The returned model maps ``text`` to ``predicted_code``; it needs no label column.
    """
    indexer = StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="skip").fit(training)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(indexer.transform(training))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_code])


def predict_codes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_code`` and ``confidence`` for rows with a ``text`` column."""
    scored = model.transform(rows)
    return scored.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def item_class_proposals(quotes: DataFrame, item_classes: DataFrame) -> DataFrame:
    """(item_id, proposed_code, basis) of every quoted item that has no code of its own.

    The code comes from a respelled id (basis ``item_id``), else from a shared description
    (``item_desc``), else from the model, given the item's most frequent description (``model``).
    """
    expected = class_proposals(quotes, item_classes)
    counts = quotes.where("item_id is not null").groupBy("item_id", _normalised_desc().alias("text")).agg(F.count_if(F.col("item_desc").isNotNull()).alias("n"))
    texts = counts.groupBy("item_id").agg(F.coalesce(F.max_by("text", F.struct("n", "text")), F.lit("")).alias("text"))
    model = fit_item_class_model(class_training_rows(item_classes))
    learned = predict_codes(model, texts.join(expected, "item_id"))
    basis = F.when(F.size("expected_codes") > 0, F.col("basis")).otherwise("model")
    return learned.select("item_id", F.coalesce(F.get("expected_codes", F.lit(0)), "predicted_code").alias("proposed_code"), basis.alias("basis"))


# Price anomalies.

# Interquartile range scaled to a normal standard deviation, the spread floor as a share of
# the median (so groups of equal prices still score), and the flag threshold.
IQR_SCALE = 1.349
MIN_SPREAD_SHARE = 0.05
FLAG_SCORE = 3.5
SKETCH_ACCURACY = 10_000


def price_anomalies(quotes: DataFrame) -> DataFrame:
    """Robust z-score of each distinct quote line within its month, item and region.

    One mergeable sketch per group gives the quartiles; the score is the distance
    from the median in robust standard deviations (interquartile range / 1.349,
    at least 5% of the median). One aggregation and one join back to the quotes.
    """
    rows = dedupe_quotes(quotes).select(
        "source_file",
        "line_no",
        month_of("quote_date").alias("quote_date"),
        "item_id",
        region_lenient("region").alias("region"),
        price_of("price").cast("double").alias("price"),
    )
    keys = ["quote_date", "item_id", "region"]
    priced = rows.where(F.col("price").isNotNull() & F.col("quote_date").isNotNull() & F.col("region").isNotNull())
    quartiles = priced.groupBy(*keys).agg(
        F.percentile_approx("price", [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("group_prices"),
    )
    scored = priced.join(quartiles, keys)
    median = F.col("_q")[1]
    spread = F.greatest((F.col("_q")[2] - F.col("_q")[0]) / F.lit(IQR_SCALE), F.abs(median) * F.lit(MIN_SPREAD_SHARE))
    score = F.when(spread > 0, F.abs(F.col("price") - median) / spread).otherwise(
        F.when(F.col("price") == median, F.lit(0.0))
    )
    return scored.select(
        "source_file",
        "line_no",
        *keys,
        "price",
        median.alias("median_price"),
        spread.alias("spread"),
        "group_prices",
        score.alias("score"),
        F.coalesce(score > F.lit(FLAG_SCORE), F.lit(True)).alias("flagged"),
    )


# Category forecasts.

# The fewest observed months that make a trend.
MIN_TREND_POINTS = 3


def category_forecast(prices: DataFrame) -> DataFrame:
    """Next-month price per (region, desc): least-squares trend over all observed prices.

    Series with fewer than three observed prices carry their last price forward.
    """
    observed = prices.where(F.col("price").isNotNull())
    x = month_index("quote_date").cast("double")
    fit = observed.groupBy("region", "desc").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(x).alias("sx"),
        F.sum(F.col("price")).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * F.col("price")).alias("sxy"),
        F.max(F.struct("quote_date", "price")).alias("_last"),
    )
    n = F.col("points")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    next_month = F.add_months(F.col("_last.quote_date"), 1)
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / n
    with_slope = fit.withColumn("slope", slope)
    trend = intercept + F.col("slope") * month_index(next_month).cast("double")
    enough = F.col("points") >= MIN_TREND_POINTS
    forecast = F.when(enough, trend).otherwise(F.col("_last.price"))
    return with_slope.select(
        "region",
        "desc",
        F.col("_last.quote_date").alias("last_month"),
        F.col("_last.price").alias("last_price"),
        next_month.alias("forecast_month"),
        forecast.alias("forecast_price"),
        F.when(enough, F.col("slope")).otherwise(F.lit(0.0)).alias("slope"),
        "points",
        F.when(enough, F.lit("trend")).otherwise(F.lit("last_price")).alias("method"),
    )


# Jobs runnable from a session and a data folder.


def run_item_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code for every quoted item that the framework has none for."""
    proposals = item_class_proposals(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"))
    return proposals.select("item_id", "proposed_code")


def run_price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_anomalies(read_quotes(spark, data_dir))


def run_category_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_forecast(category_prices_at(spark, data_dir))
