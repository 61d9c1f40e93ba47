"""File readers and writers: CSV, gzip CSV, zipped CSV and Parquet round trips on odd text."""

import gzip
import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from marketlake.schemas import SALE_EVENTS
from marketlake.sinks.csv import write_csv
from marketlake.sources.csv import read_csv
from marketlake.sources.lake import read_landed
from marketlake.sources.landing import (
    ingest_row_counts,
    ingest_sales_files,
    land,
    read_category,
    read_landing_folder,
    scan_parquet_glob,
)
from marketlake.sources.zipcsv import read_csv_zip

# Made-up sales for the tests: ids, names and amounts are invented, and the text fields hold the
# awkward values a CSV export must survive.
ODD_TEXT = [
    'plain',
    'comma, inside',
    'quote " inside',
    'two\nlines',
    '  padded  ',
    'ünïcödé ✓',
    'NA',
    '',
    None,
    '"',
    '\\N',
]


def odd_rows(spark, n_copies=3):
    rows = []
    for i in range(n_copies * len(ODD_TEXT)):
        text = ODD_TEXT[i % len(ODD_TEXT)]
        values = {f.name: None for f in SALE_EVENTS.fields}
        values.update(
            _id=f"{1614556800 + i}.{i:04d}&//x.example/{i}" if i % 5 else f"{i}.0",
            url=f"//x.example/{i}",
            item_type="a" if i % 3 else "p",
            utc_date=1614556800.25 + i * 3600 if i % 4 else None,
            country_code=["US", "NA", "de", None][i % 4],
            artist_name=text,
            album_title=text if i % 2 else None,
            item_description=text,
            amount_paid=float(i) / 3,
            amount_paid_usd=None if i % 7 == 0 else round(i * 1.25, 2),
            currency="USD",
            item_price=0.0,
            slug_type="a",
            amount_paid_fmt=f"${i}",
        )
        rows.append(tuple(values[f.name] for f in SALE_EVENTS.fields))
    return spark.createDataFrame(rows, SALE_EVENTS)


def _data_files(folder, suffix):
    return sorted(os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(suffix))


def build_landing(spark, folder, df):
    """CSV, gzip CSV, zip and Parquet files in `folder`, each row in exactly one file."""
    os.makedirs(folder, exist_ok=True)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(4))
    tagged = df.withColumn("_p", part)
    staging = folder + "-staging"
    for i, kind in enumerate(["csv", "gz", "zip", "parquet"]):
        rows = tagged.filter(F.col("_p") == i).drop("_p")
        if kind == "parquet":
            rows.coalesce(1).write.parquet(f"{staging}/parquet")
            for j, f in enumerate(_data_files(f"{staging}/parquet", ".parquet")):
                shutil.copy(f, os.path.join(folder, f"part-{j}.parquet"))
            continue
        write_csv(rows, f"{staging}/{kind}", max_files=2)
        for j, f in enumerate(_data_files(f"{staging}/{kind}", ".csv")):
            if kind == "csv":
                shutil.copy(f, os.path.join(folder, f"plain-{j}.csv"))
            elif kind == "gz":
                with open(f, "rb") as src, gzip.open(os.path.join(folder, f"packed-{j}.csv.gz"), "wb") as dst:
                    shutil.copyfileobj(src, dst)
            else:
                with zipfile.ZipFile(os.path.join(folder, f"archive-{j}.zip"), "w") as z:
                    z.write(f, arcname=f"sales-{j}.csv")
    with open(os.path.join(folder, "header-only.csv"), "w") as f:
        f.write(",".join(df.columns) + "\n")
    open(os.path.join(folder, "_SUCCESS"), "w").close()
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not data\n")
    os.makedirs(os.path.join(folder, "nested"), exist_ok=True)
    shutil.copy(_data_files(folder, ".parquet")[0], os.path.join(folder, "nested", "ignored.parquet"))


def test_csv_round_trip_keeps_null_empty_and_text(spark, scratch):
    df = odd_rows(spark)
    write_csv(df, f"{scratch}/out")
    assert_same_rows(read_csv(spark, f"{scratch}/out", SALE_EVENTS).collect(), df.collect())


def test_csv_export_caps_file_count(spark, scratch):
    df = odd_rows(spark, n_copies=20).repartition(16)
    write_csv(df, f"{scratch}/capped", max_files=8)
    assert 1 <= len(_data_files(f"{scratch}/capped", ".csv")) <= 8
    write_csv(df.limit(3), f"{scratch}/capped", max_files=8)
    assert read_csv(spark, f"{scratch}/capped", SALE_EVENTS).count() == 3


def test_every_format_reads_the_same_rows(spark, scratch):
    df = odd_rows(spark)
    build_landing(spark, f"{scratch}/landing", df)
    expected = df.collect()
    assert_same_rows(read_landing_folder(spark, f"{scratch}/landing").drop("_source_file", "_format").collect(), expected)
    zips = read_csv_zip(spark, f"{scratch}/landing/*.zip", SALE_EVENTS)
    csvs = read_csv(spark, [f"{scratch}/landing/*.csv", f"{scratch}/landing/*.csv.gz"], SALE_EVENTS)
    assert zips.count() + csvs.count() + spark.read.parquet(f"{scratch}/landing/*.parquet").count() == len(expected)


def test_row_counts_skip_markers_and_empty_files(spark, scratch):
    df = odd_rows(spark)
    build_landing(spark, f"{scratch}/landing", df)
    counts = ingest_row_counts(read_landing_folder(spark, f"{scratch}/landing")).collect()
    names = {r.file_name for r in counts}
    assert "header-only.csv" not in names and "notes.txt" not in names and "_SUCCESS" not in names
    assert "ignored.parquet" not in names
    assert {r.format for r in counts} == {"csv", "csv.gz", "zip", "parquet"}
    assert sum(r.rows for r in counts) == df.count()


def test_ingest_replaces_the_category(spark, scratch):
    df = odd_rows(spark)
    build_landing(spark, f"{scratch}/first", df)
    lake, counts = ingest_sales_files(spark, f"{scratch}/first", f"{scratch}/lake")
    assert_same_rows(lake.collect(), df.collect())
    second = df.filter(F.col("item_type") == "p")
    build_landing(spark, f"{scratch}/second", second)
    lake, _ = ingest_sales_files(spark, f"{scratch}/second", f"{scratch}/lake")
    assert_same_rows(lake.collect(), second.collect())


def test_batch_append_is_idempotent(spark, scratch):
    df = odd_rows(spark)
    a, b = df.filter("item_type = 'a'"), df.filter("item_type = 'p'")
    land(a, f"{scratch}/lake", "lake", batch="1")
    land(b, f"{scratch}/lake", "lake", batch="2")
    land(b, f"{scratch}/lake", "lake", batch="2")
    assert_same_rows(read_category(spark, f"{scratch}/lake", "lake").collect(), df.collect())


def test_zip_with_two_members_is_rejected(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with zipfile.ZipFile(f"{scratch}/bad/two.zip", "w") as z:
        z.writestr("a.csv", "_id\n1\n")
        z.writestr("b.csv", "_id\n2\n")
    with pytest.raises(Exception):
        read_csv_zip(spark, f"{scratch}/bad/*.zip", SALE_EVENTS).collect()


def test_single_files_and_name_prefixes(spark, scratch):
    df = odd_rows(spark)
    build_landing(spark, f"{scratch}/landing", df)
    one_zip = _data_files(f"{scratch}/landing", ".zip")[0]
    from_zip = read_landing_folder(spark, one_zip)
    assert from_zip.count() > 0 and {r._format for r in from_zip.select("_format").distinct().collect()} == {"zip"}
    packed = read_landing_folder(spark, f"{scratch}/landing", name_prefix="packed-")
    assert {r._format for r in packed.select("_format").distinct().collect()} == {"csv.gz"}
    with pytest.raises(FileNotFoundError):
        read_landing_folder(spark, f"{scratch}/landing", name_prefix="nothing-")
    lake, counts = ingest_sales_files(spark, one_zip, f"{scratch}/lake")
    assert lake.count() == from_zip.count() == counts.first().rows


def test_lake_keeps_lineage_but_readers_see_declared_columns(spark, scratch):
    df = odd_rows(spark)
    build_landing(spark, f"{scratch}/landing", df)
    lake, counts = ingest_sales_files(spark, f"{scratch}/landing", f"{scratch}/lake")
    stored = read_landed(spark, f"{scratch}/lake", "lake")
    assert {"_source_file", "_format"} <= set(stored.columns)
    assert lake.columns == [f.name for f in SALE_EVENTS.fields]
    per_file = {r._source_file: r["count"] for r in stored.groupBy("_source_file").count().collect()}
    assert per_file == {r.file_name: r.rows for r in counts.collect()}


def test_a_missing_folder_leaves_the_lake_as_it_was(spark, scratch):
    df = odd_rows(spark)
    land(df, f"{scratch}/lake", "lake")
    with pytest.raises(FileNotFoundError):
        ingest_sales_files(spark, f"{scratch}/mistyped", f"{scratch}/lake")
    assert_same_rows(read_category(spark, f"{scratch}/lake", "lake").collect(), df.collect())


def test_an_append_keeps_what_a_whole_landing_wrote(spark, scratch):
    df = odd_rows(spark)
    land(df, f"{scratch}/lake", "lake")
    land(df, f"{scratch}/lake", "lake", batch="later")
    assert read_category(spark, f"{scratch}/lake", "lake").count() == 2 * df.count()
    land(df, f"{scratch}/lake", "lake")
    assert_same_rows(read_category(spark, f"{scratch}/lake", "lake").collect(), df.collect())


def test_csv_columns_go_by_their_names(spark, scratch):
    """The rows are made up for the test."""
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as f:
        f.write("country_code,extra,_id,amount_paid_usd\nDE,x,17&a,2.5\n")
    row = read_landing_folder(spark, f"{scratch}/in").first()
    assert (row["_id"], row.country_code, row.amount_paid_usd, row.url) == ("17&a", "DE", 2.5, None)


def test_parquet_columns_are_cast_from_their_own_types(spark, scratch):
    spark.createDataFrame([("1", 3)], "_id string, releases bigint").write.parquet(f"{scratch}/in/x.parquet")
    row = read_landing_folder(spark, f"{scratch}/in").first()
    assert (row["_id"], row.releases) == ("1", 3.0)


@pytest.mark.parametrize("price", ["double", "string"])
def test_parquet_files_with_other_columns_keep_their_values(spark, scratch, price):
    """Whichever file comes first, no file's columns are lost, also if their types differ."""
    rows = spark.range(1)
    parts = {
        "a": rows.selectExpr("'a' AS _id", "1.5D AS item_price"),
        "b [1]": rows.selectExpr("'b' AS _id", "'FR' AS country_code", f"CAST(2.5 AS {price}) AS item_price"),
        "c": rows.selectExpr("'c' AS _id", "'x' AS currency"),
    }
    for name, part in parts.items():
        part.toPandas().to_parquet(f"{scratch}/{name}.parquet")
    expected = [("a", None, 1.5, None), ("b", "FR", 2.5, None), ("c", None, None, "x")]
    columns = ["_id", "country_code", "item_price", "currency"]
    landed, counts = ingest_sales_files(spark, scratch, f"{scratch}/lake")
    for table in (landed, scan_parquet_glob(spark, f"{scratch}/*.parquet")):
        assert sorted(map(tuple, table.select(*columns).collect())) == expected
    assert {r.file_name: r.rows for r in counts.collect()} == {"a.parquet": 1, "b%20%5B1%5D.parquet": 1, "c.parquet": 1}
