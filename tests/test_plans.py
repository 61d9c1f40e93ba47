"""Physical plans: reports stay in the JVM, scans read only what they need, and the lookup is
joined by broadcast."""

import re

import pytest

from comparing import table_dir
from marketlake.jobs import runs
from marketlake.plans import approx, audit, charts, feeds, layers, models, quality, rates, reports
from marketlake.sources.tables import read_sale_events


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BATCH_REPORTS = [
    layers.run_clean_sales, layers.run_unique_sales, layers.run_sales_with_country_ref,
    runs.run_country_facts_view, runs.run_complete_artist_by_country,
    reports.run_top3_artists_by_country, reports.run_weekly_country_trend,
    reports.run_overpay_share_by_country, feeds.run_country_facts_both_feeds,
    quality.run_country_code_validation, rates.run_usd_amount_reconciliation,
    approx.run_approx_median_sale_by_country,
]


@pytest.mark.parametrize("run", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_batch_reports(spark, capsys, run):
    plan = _plan(run(spark, table_dir("sf0.001")), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, capsys):
    layers_ = models.sales_layers(read_sale_events(spark, table_dir("sf0.001")))
    plan = _plan(models.country_facts(models.stg_sales_by_country(layers_.sales)), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("item_description" not in s and "url" not in s for s in schemas)
    assert any(s.strip() == "ReadSchema: struct<_id:string,country_code:string>" for s in schemas)


GROUPED_BEFORE_NUMBERED = [
    layers.run_range_bucket_counts, reports.run_top3_artists_by_country, reports.run_top_artist_by_sale_count,
    reports.run_country_facts_named, feeds.run_country_facts_both_feeds, charts.run_country_taste_similarity,
    audit.run_unreported_sales_audit, audit.run_publication_changes,
]


@pytest.mark.parametrize("run", GROUPED_BEFORE_NUMBERED, ids=lambda f: f.__name__)
def test_single_sales_are_shuffled_by_id_only(spark, capsys, run):
    """What is shuffled by country is an aggregate's result: one comes before the next shuffle or scan below."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        run(spark, table_dir("sf0.001")).explain()
        lines = capsys.readouterr().out.splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for n, line in enumerate(lines):
        if "hashpartitioning(country_code" in line:
            below = next(k for k in range(n + 1, len(lines)) if re.search("Exchange|FileScan", lines[k]))
            assert any("Aggregate" in k for k in lines[n + 1 : below]) or not re.search("_id#|intId#", lines[below])


def test_sales_are_read_and_shuffled_once_by_id(spark, capsys):
    plan = _plan(layers.run_unique_sales(spark, table_dir("sf0.001")), capsys)
    assert plan.count("Location:") == 1 and len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_top_k_limits_rows_before_the_shuffle(spark, capsys):
    plan = _plan(reports.run_top3_artists_by_country(spark, table_dir("sf0.001")), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_transform_joins_the_written_lookup_by_broadcast(spark, capsys, scratch):
    from marketlake.jobs.refresh import LAKE_CATEGORY, Layout
    from marketlake.jobs.transform import output_paths
    from marketlake.operators.cleaning import clean_sales
    from marketlake.operators.dimensions import attach_country_ref
    from marketlake.sources.landing import land, read_category
    from marketlake.sources.tables import read_sale_events

    layout = Layout(scratch)
    land(read_sale_events(spark, table_dir("sf0.001")), layout.lake_root, LAKE_CATEGORY)
    paths = output_paths(layout.out_root)
    clean = clean_sales(read_category(spark, layout.lake_root, LAKE_CATEGORY))
    spark.createDataFrame([("x", 1)], "country_code string, cc_ref long").selectExpr(
        "1L AS count", "country_code", "cc_ref"
    ).write.parquet(paths.lookup_path)
    refs = spark.read.parquet(paths.lookup_path)
    plan = _plan(attach_country_ref(clean, refs), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
