"""The jobs end to end over the dirty sample tables: outputs, reruns, pruning and layout."""

import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck, table_dir
from marketlake.jobs.build_models import build_sales_models
from marketlake.jobs.refresh import LAKE_CATEGORY, Layout, append_and_refresh, full_refresh, refresh_outputs
from marketlake.jobs.transform import read_lookup, read_sales, transform_sales
from marketlake.jobs.warehouse import load_warehouse_tables
from marketlake.plans import layers as L
from marketlake.plans import models as M
from marketlake.schemas import COUNTRY_REF_TABLE, SALES_TABLE
from marketlake.sinks.tables import qualified
from marketlake.sources.csv import read_csv
from marketlake.sources.landing import land
from marketlake.sources.tables import read_sale_events


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = table_dir("odd")
    layout = Layout(str(tmp_path_factory.mktemp("lake")))
    land(read_sale_events(spark, root), layout.lake_root, LAKE_CATEGORY)
    outputs = transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    load_warehouse_tables(spark, outputs, "dev", layout.warehouse_root)
    counts = build_sales_models(spark, "dev", layout.warehouse_root)
    return root, layout, outputs, counts


def test_transform_outputs(spark, built):
    root, _, outputs, _ = built
    assert_same_rows(read_sales(spark, outputs).collect(), duck(root, L.SALES_WITH_COUNTRY_REF_SQL))
    assert_same_rows(read_lookup(spark, outputs).collect(), duck(root, L.COUNTRY_CODE_REF_SQL))
    exported = read_csv(spark, outputs.sales_csv_path, SALES_TABLE)
    assert_same_rows(exported.collect(), duck(root, L.SALES_WITH_COUNTRY_REF_SQL))
    assert len([n for n in os.listdir(outputs.sales_csv_path) if n.endswith(".csv")]) <= 8
    lookup = read_csv(spark, outputs.lookup_csv_path, COUNTRY_REF_TABLE)
    assert_same_rows(lookup.collect(), duck(root, L.COUNTRY_CODE_REF_SQL))


def test_models_match_duckdb_statements(spark, built):
    root, _, _, counts = built
    for name in M.MODEL_NAMES:
        got = spark.table(qualified("dev", name)).collect()
        assert_same_rows(got, duck(root, getattr(M, name.upper() + "_SQL")))
    expected = {name: len(duck(root, getattr(M, name.upper() + "_SQL"))) for name in M.MODEL_NAMES}
    assert {r.model: r.rows for r in counts.collect()} == expected


def test_views_and_tables(spark, built):
    kinds = {t.name: t.tableType for t in spark.catalog.listTables("dev")}
    for name in M.VIEW_MODELS:
        assert kinds[name] == "VIEW"
    for name in M.TABLE_MODELS:
        assert kinds[name] in ("MANAGED", "EXTERNAL")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_partitioned_tables(spark, built, capsys):
    sales = spark.table(qualified("dev", "sales_partitioned"))
    assert dict(sales.dtypes)["cc_ref"] == "bigint"
    plan = _plan(sales.filter(F.col("cc_ref") == 3), capsys)
    assert "PartitionFilters: [isnotnull(cc_ref" in plan and "= 3)" in plan
    view_plan = _plan(spark.table(qualified("dev", "stg_higher_activity_countries")), capsys)
    assert "PartitionFilters" in view_plan and "subquery" in view_plan.lower()
    clustered = spark.table(qualified("dev", "sales_clustered"))
    per_file = (
        clustered.withColumn("_f", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
        .collect()
    )
    by_file = {}
    for r in per_file:
        by_file.setdefault(r["_f"], []).append(r.artist_name)
    for names in by_file.values():
        keyed = [(n is not None, n or "") for n in names]
        assert keyed == sorted(keyed)


def test_rerun_replaces_everything(spark, built):
    root, layout, outputs, _ = built
    first = spark.table(qualified("dev", "complete_artist_by_country")).collect()
    counts = refresh_outputs(spark, layout, "dev").collect()
    assert {r.table_name: r.rows for r in counts}["sales"] == len(duck(root, L.SALES_WITH_COUNTRY_REF_SQL))
    assert_same_rows(spark.table(qualified("dev", "complete_artist_by_country")).collect(), first)


def test_dev_and_prod_agree(spark, built):
    _, layout, outputs, _ = built
    load_warehouse_tables(spark, outputs, "prod", layout.warehouse_root)
    build_sales_models(spark, "prod", layout.warehouse_root)
    for name in M.MODEL_NAMES:
        assert_same_rows(spark.table(qualified("prod", name)).collect(), spark.table(qualified("dev", name)).collect())


def test_appending_a_batch_equals_a_full_build(spark, tmp_path_factory):
    root = table_dir("sf0.001")
    raw = read_sale_events(spark, root)
    first = raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(2)) == 0)
    second = raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(2)) == 1)
    base = str(tmp_path_factory.mktemp("batches"))
    for name, rows in (("b1", first), ("b2", second)):
        rows.write.parquet(f"{base}/{name}/part.parquet")
    lake_root = str(tmp_path_factory.mktemp("inc-lake"))
    full_refresh(spark, f"{base}/b1/part.parquet", lake_root, "inc")
    append_and_refresh(spark, f"{base}/b2/part.parquet", "b2", lake_root, "inc")
    append_and_refresh(spark, f"{base}/b2/part.parquet", "b2", lake_root, "inc")
    got = spark.table(qualified("inc", "complete_artist_by_country")).collect()
    assert_same_rows(got, duck(root, M.COMPLETE_ARTIST_BY_COUNTRY_SQL))
    assert spark.table(qualified("inc", "sales_external")).count() == len(duck(root, L.SALES_WITH_COUNTRY_REF_SQL))


def test_active_view_prunes_partitions_and_drops_its_sort_under_aggregation(spark, built, capsys):
    from marketlake.plans.models import artist_facts

    plan = _plan(artist_facts(spark.table(qualified("dev", "stg_higher_activity_countries")), ordered=False), capsys)
    assert "PartitionFilters: [isnotnull(cc_ref" in plan
    assert "Sort" not in plan
