"""Lake categories: landing, compaction, inferred types and exports that changed."""

import pytest
from comparing import assert_same_rows, table_dir

from marketlake.schemas import SALE_EVENTS
from marketlake.sinks.csv import WRITE_OPTIONS, write_csv
from marketlake.sources import exports, lake
from marketlake.sources.tables import read_sale_events


def n_files(df):
    return len(df.inputFiles())


def test_a_batch_landed_again_without_rows_is_empty(spark, scratch):
    rows = spark.range(60)
    lake.land(rows.where("id < 50"), scratch, "c", "1")
    lake.land(rows.where("id >= 50"), scratch, "c", "2")
    lake.land(rows.where("false"), scratch, "c", "1")
    assert lake.read_landed(spark, scratch, "c").count() == 10
    assert lake.read_landed(spark, scratch, "c", "1").count() == 0


def test_compacting_keeps_every_row_once(spark, scratch, monkeypatch):
    raw = read_sale_events(spark, table_dir("sf0.001")).repartition(3).cache()
    parts = [raw.where(f"pmod(xxhash64(_id, utc_date, url), 20) = {k}") for k in range(20)]
    for k in range(10):
        lake.land(parts[k], scratch, "c", str(k))
    before = n_files(lake.read_landed(spark, scratch, "c"))
    with monkeypatch.context() as stopped:  # a run that stops before the new files count
        stopped.setattr(lake, "_commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake.compact(spark, scratch, "c")
    assert n_files(lake.read_landed(spark, scratch, "c")) == before
    assert lake.compact(spark, scratch, "c") > 0 and n_files(lake.read_landed(spark, scratch, "c")) == 1
    for k in range(10, 20):
        lake.land(parts[k], scratch, "c", str(k))
    lake.land(parts[3], scratch, "c", "3")
    assert lake.compact(spark, scratch, "c") > 0 and lake.compact(spark, scratch, "c") == 0
    lake.land(parts[7], scratch, "c", "7")
    assert_same_rows(lake.read_landed(spark, scratch, "c").select(raw.columns).collect(), raw.collect())
    assert lake.unlisted_folders(spark, scratch, "c").count() == 23
    lake.land(parts[1], scratch, "c")
    assert lake.read_landed(spark, scratch, "c").count() == parts[1].count()


def test_types_come_from_all_values(spark, scratch):
    rows = [("1", "1", "TRUE", "1e3", None, "2021-01-01", "NA", "9" * 30, "1"), ("-2", "1.5", "false", ".5", None, None, "NA", "2", ""), (None, None, None, "7", None, "x,\n\"y", None, "3", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in "abcdefghi"))
    for name, order in (("one", "abcdefghi"), ("two", "ihgfedcba")):
        write_csv(df.select(*order).repartition(2), f"{scratch}/{name}", max_files=2)
        found = exports.ingest_category(spark, f"{scratch}/{name}", f"{scratch}/lake", name)
        told = {r.column_name: (r.column_type, r.rows, r.filled) for r in found.collect()}
        kinds = dict(zip("abcdefghi", ["bigint", "double", "boolean", "double", "string", "string", "string", "double", "string"], strict=True))
        assert told == {c: (kinds[c], 3, sum(r["abcdefghi".index(c)] is not None for r in rows)) for c in kinds}
    assert lake.read_landed(spark, f"{scratch}/lake", "one").where("i = ''").count() == 1
    with pytest.raises(FileNotFoundError):
        exports.ingest_category(spark, f"{scratch}/nowhere", f"{scratch}/lake", "one")
    assert lake.read_landed(spark, f"{scratch}/lake", "one").count() == 3


def test_parquet_lands_unchanged_in_any_time_zone(spark, scratch):
    df = spark.sql("SELECT 1 AS batch, timestamp_seconds(1616893200) AS t, timestamp_ntz'2021-03-28 02:30:00' AS local, '' AS s, struct(1.5 AS x) AS own, NULL AS nothing").drop("nothing")
    df.write.parquet(f"{scratch}/in")
    df.withColumn("more", df.batch).write.mode("append").parquet(f"{scratch}/in")
    expected = spark.read.option("mergeSchema", True).parquet(f"{scratch}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    landed = exports.land_parquet_unchanged(spark, f"{scratch}/in", f"{scratch}/lake", "c")
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert landed.dtypes == expected.dtypes
    assert landed.selectExpr("*", "unix_micros(t)").exceptAll(expected.selectExpr("*", "unix_micros(t)")).count() == 0


def test_changed_exports_are_matched_by_name(spark, scratch):
    raw = read_sale_events(spark, table_dir("sf0.001")).cache()
    albums, tracks, others = (raw.where(c) for c in ("item_type = 'a'", "item_type = 't'", "item_type not in ('a', 't')"))
    free = albums.selectExpr(*(f"IF(item_price = 0, 'free', CAST({c} AS string)) AS {c}" if c == "item_price" else c for c in reversed(raw.columns)))
    for part in (free, tracks.drop("releases", "package_image_id")):
        part.repartition(2).write.mode("append").options(**WRITE_OPTIONS).csv(f"{scratch}/in")
    others.selectExpr("* EXCEPT (releases)", "CAST(releases AS bigint) AS releases", "'shop' AS channel").write.mode("append").parquet(f"{scratch}/in")
    landed, unreadable = exports.ingest_changed_exports(spark, f"{scratch}/in", f"{scratch}/lake", "sales")
    assert landed.columns == [*SALE_EVENTS.names, "channel"]
    expected = raw.selectExpr(
        *(
            f"IF(item_type = 'a' AND item_price = 0, NULL, {c}) AS {c}" if c == "item_price"
            else f"IF(item_type = 't', NULL, {c}) AS {c}" if c in ("releases", "package_image_id") else c
            for c in raw.columns
        ),
        "IF(item_type NOT IN ('a', 't'), 'shop', NULL) AS channel",
    )
    assert_same_rows(landed.collect(), expected.collect())
    found = unreadable.collect()
    assert {r.column_name for r in found} == {"item_price"} and len(found) == 2
    assert sum(r.unreadable for r in found) == albums.where("item_price = 0").count()
    raw.unpersist()
