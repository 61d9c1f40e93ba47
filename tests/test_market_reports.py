"""Charts, tastes, audits and forecasts against DuckDB statements, laws and a yardstick."""

import os

import pytest

from comparing import assert_same_rows, duck, table_dir
from marketlake.jobs import runs
from marketlake.jobs.model_checks import failures
from marketlake.plans import audit, charts, forecast, layers
from marketlake.sinks.tables import qualified, register_external_table
from marketlake.sources.tables import read_country_codes, read_sale_events

CASES = {
    "weekly_album_chart": (charts.run_weekly_album_chart, charts.WEEKLY_ALBUM_CHART_SQL),
    "country_taste_similarity": (charts.run_country_taste_similarity, charts.COUNTRY_TASTE_SIMILARITY_SQL),
    "unreported_sales_audit": (audit.run_unreported_sales_audit, audit.UNREPORTED_SALES_AUDIT_SQL),
    "publication_changes": (audit.run_publication_changes, audit.PUBLICATION_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, folder, name):
    run, sql = CASES[name]
    assert_same_rows(run(spark, table_dir(folder)).collect(), duck(table_dir(folder), sql))


def test_every_raw_sale_has_one_outcome(spark):
    root = table_dir("odd")
    found = audit.run_unreported_sales_audit(spark, root).groupBy("outcome").sum("rows").collect()
    told = {r[0]: r[1] for r in found}
    assert sum(told.values()) == read_sale_events(spark, root).count()
    assert told["reported"] == runs.run_stg_higher_activity_countries(spark, root).count()


def test_tied_albums_share_a_position_and_gaps_count(spark):
    # Made-up sales: per week, albums and how often each sold.
    weeks = {"2021-03-01": "aab", "2021-03-08": "bbc", "2021-03-16": "ab"}
    rows = [(week, name, name) for week, names in weeks.items() for name in names]
    sold = spark.createDataFrame(rows, "datetime string, artist_name string, album_title string").selectExpr("CAST(datetime AS date) AS datetime", "artist_name", "album_title")
    chart = charts.weekly_album_chart(sold, length=1)
    found = sorted((str(r.week), r.artist_name, r.last_position, r.peak_position, r.weeks_on_chart) for r in chart.collect())
    assert found == [("2021-03-01", "a", None, 1, 1), ("2021-03-08", "b", None, 1, 1), ("2021-03-15", "a", None, 1, 2), ("2021-03-15", "b", 1, 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, folder):
    found = forecast.run_forecast_country_sales(spark, table_dir(folder))
    base = os.path.dirname(os.path.dirname(found.inputFiles()[0]))
    error = spark.read.parquet(f"{base}/errors").first()
    assert 0 < error.forecast_error <= 0.9 * error.last_week_error
    known = duck(table_dir(folder), layers.SALES_WITH_COUNTRY_REF_SQL)
    countries = {r[3] for r in known if r[2] and r[2] < forecast.START}
    rows = found.collect()
    assert {r.country_code for r in rows} == countries and len(rows) == forecast.DAYS * len(countries)
    assert min(r.predicted_sales for r in rows) >= 0


def test_model_checks_find_what_is_broken(spark, scratch):
    root = table_dir("odd")
    results = runs.run_test_sales_models(spark, root, "checked")
    assert_same_rows(results.collect(), duck(root, runs.TEST_SALES_MODELS_SQL))
    assert spark.catalog.tableExists("checked.model_tests")
    # A lookup whose counts are all one too high, and in which one country is gone.
    lookup = spark.table(qualified("checked", "country_code_ref_external")).where("cc_ref <> 1")
    lookup.selectExpr("`count` + 1 AS `count`", "country_code", "cc_ref").write.parquet(f"{scratch}/lookup")
    register_external_table(spark, "checked", "country_code_ref_external", f"{scratch}/lookup")
    found = failures(spark, "checked", read_country_codes(spark, root))
    n_countries = spark.table("checked.country_facts").count()
    assert found["country_facts", "count_matches"].count() == n_countries
    assert found["sales", "ref_exists"].count() == spark.table("checked.sales_external").where("cc_ref = 1").count() > 0
