"""Streaming jobs over made-up sales dropped into a folder in batches, with stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from marketlake.operators.cleaning import clean_sales, duplicate_ids, unique_sales
from marketlake.schemas import SALE_EVENTS
from marketlake.sinks.csv import write_csv
from marketlake.streaming import jobs

# Made-up sales: ids, countries, artists and amounts are invented for the test.
BATCHES = [
    [("1.1&a", "US", "Ann", 10.0, 1614556800.0), ("1.2&a", "US", "Bo", 20.0, 1614560400.0),
     ("2.1&a", "DE", "Ann", None, 1614646800.0), ("&x", "DE", "Cy", 4.0, 1614650400.0)],
    [("1.1&b", "US", "Ann", 99.0, 1614733200.0), ("3.1&a", None, "Cy", 5.0, 1614736800.0),
     ("&y", "FR", "Cy", 6.0, 1614470400.0), ("4.1", "FR", 'Di "D"', 7.5, None)],
    [("2.1&a", "DE", "Ann", None, 1614646800.0), ("5.1&a", "NA", "Ann", 1.25, 1614400000.0),
     ("1.1&c", "US", "Ann", 3.0, 1614556800.0), (None, "US", "Zed", 1.0, 1614556800.0)],
]


def _rows(spark, batch):
    out = []
    for _id, code, artist, usd, t in batch:
        v = {f.name: None for f in SALE_EVENTS.fields}
        v.update(_id=_id, country_code=code, artist_name=artist, amount_paid_usd=usd, utc_date=t,
                 currency="USD", item_type="a", slug_type="a", url="/x", amount_paid=usd or 0.0,
                 amount_paid_fmt="$", item_price=1.0)
        out.append(tuple(v[f.name] for f in SALE_EVENTS.fields))
    return spark.createDataFrame(out, SALE_EVENTS)


def _drop(spark, folder, i, fmt="parquet"):
    df = _rows(spark, BATCHES[i])
    if fmt == "parquet":
        df.coalesce(1).write.mode("append").parquet(folder)
    else:
        staging = f"{folder}-staging-{i}"
        write_csv(df, staging, max_files=1)
        for n in os.listdir(staging):
            if n.endswith(".csv"):
                os.replace(os.path.join(staging, n), os.path.join(folder, f"batch-{i}.csv"))


def _all_rows(spark, upto):
    df = _rows(spark, BATCHES[0])
    for i in range(1, upto + 1):
        df = df.unionByName(_rows(spark, BATCHES[i]))
    return df


@pytest.mark.parametrize("start,read", [
    (jobs.start_unique_sales, jobs.read_unique_sales),
    (jobs.start_duplicate_ids, jobs.read_duplicate_ids),
    (jobs.start_country_facts, jobs.read_country_facts),
])
def test_each_batch_equals_the_batch_rule(spark, scratch, start, read):
    from marketlake.plans.models import sales_layers

    watch, out, ckpt = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(watch)
    for i in range(len(BATCHES)):
        _drop(spark, watch, i)
        start(spark, watch, out, ckpt).awaitTermination()
        clean = clean_sales(_all_rows(spark, i))
        if start is jobs.start_unique_sales:
            expected = unique_sales(clean)
        elif start is jobs.start_duplicate_ids:
            expected = duplicate_ids(clean)
        else:
            layers = sales_layers(_all_rows(spark, i))
            expected = (
                layers.sales.groupBy("country_code")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount_paid_usd").cast("decimal(38,9)")).alias("t"),
                     F.try_divide(F.sum(F.col("amount_paid_usd").cast("decimal(38,9)")), F.count("amount_paid_usd")).alias("m"))
            )
        assert_same_rows(read(spark, out).collect(), expected.collect())


def test_retraction_removes_an_earlier_sale(spark, scratch):
    watch, out, ckpt = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(watch)
    _drop(spark, watch, 0)
    jobs.start_unique_sales(spark, watch, out, ckpt).awaitTermination()
    assert "1.1" in {r.intId for r in jobs.read_unique_sales(spark, out).collect()}
    _drop(spark, watch, 1)
    jobs.start_unique_sales(spark, watch, out, ckpt).awaitTermination()
    ids = {r.intId for r in jobs.read_unique_sales(spark, out).collect()}
    assert "1.1" not in ids and "" not in ids
    alerts = {r.intId for r in jobs.read_repeat_alerts(spark, _dup_path(spark, scratch)).collect()}
    assert alerts == {"1.1", ""}


def _dup_path(spark, scratch):
    watch, out, ckpt = f"{scratch}/w2", f"{scratch}/o2", f"{scratch}/c2"
    os.makedirs(watch)
    for i in range(2):
        _drop(spark, watch, i)
        jobs.start_duplicate_ids(spark, watch, out, ckpt).awaitTermination()
    return out


def test_ingest_lands_each_file_once_across_restarts(spark, scratch):
    watch, out, ckpt = f"{scratch}/watch", f"{scratch}/landed", f"{scratch}/ckpt"
    os.makedirs(watch)
    for i, fmt in enumerate(["csv", "parquet", "csv"]):
        _drop(spark, watch, i, fmt)
        jobs.start_ingest(spark, watch, out, ckpt, max_files_per_trigger=1).awaitTermination()
        jobs.start_ingest(spark, watch, out, ckpt).awaitTermination()
    assert_same_rows(jobs.read_landed(spark, out).collect(), _all_rows(spark, 2).collect())


def test_daily_totals_take_late_rows(spark, scratch):
    watch, out, ckpt = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(watch)
    for i in range(len(BATCHES)):
        _drop(spark, watch, i)
        jobs.start_raw_daily_sales(spark, watch, out, ckpt).awaitTermination()
    raw = _all_rows(spark, 2).filter(F.col("utc_date").isNotNull() & F.col("country_code").isNotNull())
    expected = raw.groupBy(
        "country_code", F.date_from_unix_date(F.floor(F.col("utc_date") / 86400).cast("int")).alias("d")
    ).agg(F.count(F.lit(1)), F.sum(F.col("amount_paid_usd").cast("decimal(38,9)")))
    assert_same_rows(jobs.read_raw_daily_sales(spark, out).collect(), expected.collect())


def test_clock_guard_fails_a_batch_stamped_after_now(spark):
    from marketlake.streaming.ids import require_monotone_clock

    ok = spark.createDataFrame([("a", True), ("b", True)], "intId string, clock_ok boolean")
    require_monotone_clock(ok)
    bad = spark.createDataFrame([("a", True), ("b", False)], "intId string, clock_ok boolean")
    with pytest.raises(RuntimeError):
        require_monotone_clock(bad)
