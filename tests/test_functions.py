"""Column functions on small made-up values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.columns import (
    epoch_to_date,
    id_prefix,
    mask_quotes,
    monday_of,
    plain_decimal_to_double,
    range_bucket,
    text_to_epoch,
)
from marketlake.operators.cleaning import sale_date


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_id_prefix(spark):
    df = one_column(spark, ["1.5&a&b", "1.5", "&x", "&", "", None, "a&"], "string")
    got = [r[0] for r in df.select(id_prefix("v")).collect()]
    assert got == ["1.5", "1.5", "", "", "", None, "a"]


def test_mask_quotes(spark):
    df = one_column(spark, ['a"b', '""', "a*b", None, " x "], "string")
    assert [r[0] for r in df.select(mask_quotes("v")).collect()] == ["a*b", "**", "a*b", None, " x "]


def test_epoch_to_date(spark):
    df = one_column(spark, [0.0, 86399.999, 86400.0, -0.5, 1600000000.5, None], "double")
    got = [r[0] for r in df.select(epoch_to_date("v")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31),
                   dt.date(2020, 9, 13), None]


def test_sale_date_by_input_type(spark):
    numeric = spark.createDataFrame([(1600000000.5,)], "utc_date double")
    text = spark.createDataFrame([("2020-09-13 12:26:40",), ("junk",)], "utc_date string")
    assert numeric.select(sale_date(numeric)).first()[0] == dt.date(2020, 9, 13)
    assert [r[0] for r in text.select(sale_date(text)).collect()] == [dt.date(2020, 9, 13), None]


def test_text_to_epoch(spark):
    values = [
        " 1614556800.5 ", "1614556800", "2021-03-01 00:00:10", "2021-03-01T00:00:10Z", "2021-03-01",
        "2021-02-30 10:00:00", "2021-03-01 24:00:00", "2021-03-01T00:00:10", "junk", "", None, "1e9",
    ]
    got = [r[0] for r in one_column(spark, values, "string").select(text_to_epoch("v")).collect()]
    assert got == [1614556800.5, 1614556800.0, 1614556810.0, 1614556810.0, 1614556800.0,
                   None, None, None, None, None, None, None]


def test_plain_decimal(spark):
    values = ["1.50", "-2", "+3.", ".5", " 1", "1e5", "NA", "N/A", "", "1,200", None, "NaN"]
    got = [r[0] for r in one_column(spark, values, "string").select(plain_decimal_to_double("v")).collect()]
    assert got == [1.5, -2.0, 3.0, 0.5, None, None, None, None, None, None, None, None]


def test_monday_of(spark):
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(8)]
    got = [r[0] for r in one_column(spark, days, "date").select(monday_of("v")).collect()]
    assert got == [dt.date(2021, 3, 1)] * 7 + [dt.date(2021, 3, 8)]


def test_range_bucket(spark):
    df = one_column(spark, [-1, 0, 2, 3, 7, None], "long")
    got = [r[0] for r in df.select(range_bucket("v", 0, 3, 1)).collect()]
    assert got == [0, 1, 3, 4, 4, None]
    wide = [r[0] for r in df.select(range_bucket("v", 0, 6, 2)).collect()]
    assert wide == [0, 1, 2, 2, 4, None]
    assert df.select(range_bucket(F.col("v"), F.lit(0), F.lit(3))).count() == 6


def test_a_number_ends_where_the_text_does(spark):
    df = one_column(spark, ["1.5", "1.5\n", "\n1.5"], "string")
    assert [r[0] for r in df.select(plain_decimal_to_double("v")).collect()] == [1.5, None, None]
