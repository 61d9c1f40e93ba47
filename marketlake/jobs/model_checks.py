"""Data tests of the built tables and models, to run before they are published.

A test is a DataFrame of what breaks it, so it can be looked at as well as counted. The counts are
written as the table `model_tests` beside the models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sinks.tables import qualified, write_table

RESULTS_TABLE = "model_tests"


def repeated(df: DataFrame, column: str) -> DataFrame:
    """The values of a column that are on several rows; NULL is a value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def without_match(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """The rows whose value is NULL or not among the known ones."""
    return df.join(known.select(F.col(known_column).alias("_known")), F.col(column) == F.col("_known"), "left_anti")


def failures(spark: SparkSession, namespace: str, country_codes: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """What fails each (model, test) of a namespace."""

    def table(name: str) -> DataFrame:
        return spark.table(qualified(namespace, name))

    refs, sales = table("country_code_ref_external"), table("sales_external")
    counted = refs.select(F.col("cc_ref").alias("ref"), F.col("count").alias("total_transactions"))
    return {
        ("country_code_ref", "unique_country"): repeated(refs, "country_code"),
        ("country_code_ref", "known_country"): without_match(refs, "country_code", country_codes, "code"),
        ("sales", "unique_id"): repeated(sales, "intId"),
        ("sales", "ref_exists"): without_match(sales, "cc_ref", refs, "cc_ref"),
        ("sales", "amount_present"): sales.where("amount_paid_usd IS NULL"),
        ("country_facts", "count_matches"): table("country_facts").join(counted, ["ref", "total_transactions"], "left_anti"),
        ("artist_facts", "artist_present"): table("artist_facts").where("coalesce(artist, '') = ''"),
        ("artist_max_sales_facts", "single_winner"): repeated(table("artist_max_sales_facts"), "ref"),
        ("artist_max_avg_facts", "single_winner"): repeated(table("artist_max_avg_facts"), "ref"),
        ("complete_artist_by_country", "country_present"): table("complete_artist_by_country").where("country_code IS NULL"),
    }


def check_sales_models(spark: SparkSession, namespace: str, warehouse_root: str, country_codes: DataFrame) -> DataFrame:
    """Run all tests, write their results and return them: (model, test, failures), 0 if all is well."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(model).alias("model"), F.lit(test).alias("test"), "failures")
        for (model, test), df in failures(spark, namespace, country_codes).items()
    ]
    write_table(reduce(DataFrame.union, counts), namespace, RESULTS_TABLE, f"{warehouse_root.rstrip('/')}/{namespace}/{RESULTS_TABLE}")
    return spark.table(qualified(namespace, RESULTS_TABLE))
