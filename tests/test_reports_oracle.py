"""The sales reports agree with the same reports stated in DuckDB SQL."""

import pytest

from comparing import assert_same_rows, duck, table_dir
from marketlake.plans import reports as P

CASES = {
    "daily_country_sales": (P.run_daily_country_sales, P.DAILY_COUNTRY_SALES_SQL),
    "monthly_artist_revenue": (P.run_monthly_artist_revenue, P.MONTHLY_ARTIST_REVENUE_SQL),
    "top3_artists_by_country": (P.run_top3_artists_by_country, P.TOP3_ARTISTS_BY_COUNTRY_SQL),
    "top_artist_by_sale_count": (P.run_top_artist_by_sale_count, P.TOP_ARTIST_BY_SALE_COUNT_SQL),
    "item_type_mix_by_country": (P.run_item_type_mix_by_country, P.ITEM_TYPE_MIX_BY_COUNTRY_SQL),
    "currency_mix_by_country": (P.run_currency_mix_by_country, P.CURRENCY_MIX_BY_COUNTRY_SQL),
    "overpay_share_by_country": (P.run_overpay_share_by_country, P.OVERPAY_SHARE_BY_COUNTRY_SQL),
    "artist_country_reach": (P.run_artist_country_reach, P.ARTIST_COUNTRY_REACH_SQL),
    "sales_by_eu_membership": (P.run_sales_by_eu_membership, P.SALES_BY_EU_MEMBERSHIP_SQL),
    "running_revenue_by_country": (P.run_running_revenue_by_country, P.RUNNING_REVENUE_BY_COUNTRY_SQL),
    "weekly_country_trend": (P.run_weekly_country_trend, P.WEEKLY_COUNTRY_TREND_SQL),
    "name_your_price_by_country": (P.run_name_your_price_by_country, P.NAME_YOUR_PRICE_BY_COUNTRY_SQL),
    "physical_format_revenue": (P.run_physical_format_revenue, P.PHYSICAL_FORMAT_REVENUE_SQL),
    "repeated_rows_report": (P.run_repeated_rows_report, P.REPEATED_ROWS_REPORT_SQL),
    "country_facts_by_month": (P.run_country_facts_by_month, P.COUNTRY_FACTS_BY_MONTH_SQL),
    "artist_facts_all_countries": (P.run_artist_facts_all_countries, P.ARTIST_FACTS_ALL_COUNTRIES_SQL),
    "country_facts_named": (P.run_country_facts_named, P.COUNTRY_FACTS_NAMED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, folder, name):
    run, sql = CASES[name]
    root = table_dir(folder)
    assert_same_rows(run(spark, root).collect(), duck(root, sql))


def test_item_type_shares_sum_to_one(spark):
    mix = P.run_item_type_mix_by_country(spark, table_dir("odd"))
    for row in mix.groupBy("country_code").sum("share").collect():
        assert abs(row[1] - 1.0) < 1e-9


@pytest.mark.parametrize("name", ["daily_country_sales", "weekly_country_trend", "monthly_artist_revenue"])
def test_dates_do_not_depend_on_the_session_time_zone(spark, name):
    run, sql = CASES[name]
    root = table_dir("odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same_rows(run(spark, root).collect(), duck(root, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
