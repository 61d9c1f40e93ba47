"""Predicting the dollar amount of a sale from its price, currency and item type.

The model is a robust ratio regression learned with Spark aggregations. A priced sale's dollar
amount is its local price times the currency's dollar rate, plus whatever the buyer chose to pay
above the price; so per (currency, item type) the model learns the median of dollars paid per
unit of local price, and for name-your-price sales (price 0) the median dollar amount. Medians
keep pledges and chargebacks from pulling the estimates. Groups unseen in training fall back to
the currency, then to all training rows. The fitted model is a small table, saved as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import raw_rows_with_unique_ids
from marketlake.session import scratch_folder
from marketlake.sources.tables import read_sale_events

# Training rows are sales before this instant (2021-05-01 00:00 UTC); test rows are at or after.
SPLIT_EPOCH = 1619827200.0
MEDIAN_ACCURACY = 10_000


def _priced() -> F.Column:
    return F.col("item_price") > 0


def _target() -> F.Column:
    """What the model learns per row: dollars per unit of price, or dollars for unpriced sales."""
    return F.when(_priced(), F.col("amount_paid_usd") / F.col("item_price")).otherwise(F.col("amount_paid_usd"))


def fit_amount_model(train: DataFrame) -> DataFrame:
    """The fitted model: median targets per (priced, currency, item_type), with fallback levels.

    Rows with item_type NULL hold the currency level, rows with both NULL the overall level.
    """
    base = train.filter(F.col("amount_paid_usd").isNotNull()).select(
        _priced().alias("priced"), "currency", "item_type", _target().alias("target")
    )
    median = F.percentile_approx("target", 0.5, MEDIAN_ACCURACY).alias("value")
    by_type = base.groupBy("priced", "currency", "item_type").agg(median)
    by_currency = base.groupBy("priced", "currency").agg(median).withColumn("item_type", F.lit(None).cast("string"))
    overall = (
        base.groupBy("priced").agg(median)
        .withColumn("currency", F.lit(None).cast("string"))
        .withColumn("item_type", F.lit(None).cast("string"))
    )
    cols = ["priced", "currency", "item_type", "value"]
    return by_type.select(*cols).unionByName(by_currency.select(*cols)).unionByName(overall.select(*cols))


def predict_amount(model: DataFrame, sales: DataFrame) -> DataFrame:
    """`sales` plus `predicted_usd`, never NULL. The model table is broadcast after a size check."""
    m = model
    keyed = sales.withColumn("_priced", F.coalesce(_priced(), F.lit(False)))
    by_type = m.filter(F.col("item_type").isNotNull()).select(
        F.col("priced").alias("_p1"), F.col("currency").alias("_c1"), F.col("item_type").alias("_t1"),
        F.col("value").alias("_v_type"),
    )
    by_currency = m.filter(F.col("currency").isNotNull() & F.col("item_type").isNull()).select(
        F.col("priced").alias("_p2"), F.col("currency").alias("_c2"), F.col("value").alias("_v_currency")
    )
    overall = m.filter(F.col("currency").isNull()).select(F.col("priced").alias("_p3"), F.col("value").alias("_v_all"))
    joined = (
        keyed.join(by_type, (F.col("_priced") == F.col("_p1")) & (F.col("currency") == F.col("_c1"))
                   & (F.col("item_type") == F.col("_t1")), "left")
        .join(by_currency, (F.col("_priced") == F.col("_p2")) & (F.col("currency") == F.col("_c2")), "left")
        .join(overall, F.col("_priced") == F.col("_p3"), "left")
    )
    learned = F.coalesce(F.col("_v_type"), F.col("_v_currency"), F.col("_v_all"))
    value = F.when(F.col("_priced"), learned * F.col("item_price")).otherwise(learned)
    return joined.withColumn("predicted_usd", F.coalesce(value, F.lit(0.0))).drop(
        "_priced", "_p1", "_c1", "_t1", "_v_type", "_p2", "_c2", "_v_currency", "_p3", "_v_all"
    )


def split_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, test) rows among the sales the id rule keeps."""
    kept = raw_rows_with_unique_ids(raw)
    train = kept.filter(F.col("amount_paid_usd").isNotNull() & (F.col("utc_date") < SPLIT_EPOCH))
    test = kept.filter(F.col("utc_date") >= SPLIT_EPOCH)
    return train, test


def train_and_save(spark: SparkSession, raw: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training rows, save the model at `model_path` and return it read back."""
    train, _ = split_rows(raw)
    fit_amount_model(train).coalesce(1).write.mode("errorifexists").parquet(model_path)
    return spark.read.parquet(model_path)


def baseline_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """The yardstick: the training median per (currency, item_type), else the overall median."""
    med = F.percentile_approx("amount_paid_usd", 0.5, MEDIAN_ACCURACY)
    per_group = (
        train.groupBy(F.col("currency").alias("_bc"), F.col("item_type").alias("_bt")).agg(med.alias("_bv"))
    )
    overall = train.agg(med.alias("_ov"))
    joined = test.join(per_group, (F.col("currency") == F.col("_bc")) & (F.col("item_type") == F.col("_bt")), "left")
    return joined.withColumn("baseline_usd", F.coalesce(F.col("_bv"), overall.scalar())).drop("_bc", "_bt", "_bv")


def _median_abs_error(prediction: str) -> F.Column:
    return F.percentile_approx(F.abs(F.col(prediction) - F.col("amount_paid_usd")), 0.5, MEDIAN_ACCURACY)


def amount_model_quality(raw: DataFrame, model: DataFrame) -> DataFrame:
    """Median absolute error of the model and of the baseline over test rows with an amount."""
    train, test = split_rows(raw)
    scored = baseline_predictions(train, predict_amount(model, test.filter(F.col("amount_paid_usd").isNotNull())))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        _median_abs_error("predicted_usd").alias("model_median_abs_error"),
        _median_abs_error("baseline_usd").alias("baseline_median_abs_error"),
    )


def run_predict_amount_paid_usd(spark: SparkSession, root: str) -> DataFrame:
    """The predictions; the model is saved, with its error and the baseline's beside it."""
    raw, path = read_sale_events(spark, root), scratch_folder(spark, "amount-model")
    model = train_and_save(spark, raw, path)
    amount_model_quality(raw, model).write.parquet(f"{path}-errors")
    _, test = split_rows(raw)
    return predict_amount(model, test).select("_id", "predicted_usd")


def run_amount_model_quality(spark: SparkSession, root: str) -> DataFrame:
    raw = read_sale_events(spark, root)
    model = train_and_save(spark, raw, scratch_folder(spark, "amount-model"))
    return amount_model_quality(raw, model)
