"""Feed, quality and rate reports agree with the same reports stated in DuckDB SQL."""

import pytest

from comparing import assert_same_rows, duck, table_dir
from marketlake.plans import feeds, quality, rates

CASES = {
    "feed_text_typed": (feeds.run_feed_text_typed, feeds.FEED_TEXT_TYPED_SQL),
    "union_sale_feeds": (feeds.run_union_sale_feeds, feeds.UNION_SALE_FEEDS_SQL),
    "cross_feed_repeats": (feeds.run_cross_feed_repeats, feeds.CROSS_FEED_REPEATS_SQL),
    "country_facts_both_feeds": (feeds.run_country_facts_both_feeds, feeds.COUNTRY_FACTS_BOTH_FEEDS_SQL),
    "quarantine_invalid_sales": (quality.run_quarantine_invalid_sales, quality.QUARANTINE_INVALID_SALES_SQL),
    "country_code_validation": (quality.run_country_code_validation, quality.COUNTRY_CODE_VALIDATION_SQL),
    "artist_name_variants": (quality.run_artist_name_variants, quality.ARTIST_NAME_VARIANTS_SQL),
    "latest_usd_rates": (rates.run_latest_usd_rates, rates.LATEST_USD_RATES_SQL),
    "usd_amount_reconciliation": (rates.run_usd_amount_reconciliation, rates.USD_AMOUNT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, folder, name):
    run, sql = CASES[name]
    root = table_dir(folder)
    assert_same_rows(run(spark, root).collect(), duck(root, sql))


def test_quarantine_tables_and_counts(spark, scratch):
    from marketlake.sources.tables import read_country_codes, read_sale_events

    root = table_dir("odd")
    raw = read_sale_events(spark, root)
    quality.write_quarantine(
        raw, read_country_codes(spark, root), f"{scratch}/valid", f"{scratch}/held", f"{scratch}/counts"
    )
    counts = {r.reason: r.rows for r in spark.read.parquet(f"{scratch}/counts").collect()}
    expected = {}
    for row in duck(root, quality.QUARANTINE_INVALID_SALES_SQL):
        expected[row[-1]] = expected.get(row[-1], 0) + 1
    assert {k: v for k, v in counts.items() if k != "valid"} == expected
    assert sum(counts.values()) == raw.count()
    assert set(expected) <= set(quality.QUARANTINE_REASONS)


def test_rate_upsert_keeps_latest_revision(spark, scratch):
    from pyspark.sql import functions as F

    from marketlake.sources.tables import read_usd_rates

    root = table_dir("odd")
    rates_in = read_usd_rates(spark, root)
    late = F.col("published_at") >= F.to_timestamp(F.lit("2021-04-15 00:00:00"))
    spark.sql("DROP TABLE IF EXISTS upsert_test.rates")
    rates.upsert_latest_rates(spark, rates_in.filter(~late), "upsert_test", "rates", f"{scratch}/rates")
    merged = rates.upsert_latest_rates(spark, rates_in.filter(late), "upsert_test", "rates", f"{scratch}/rates")
    assert_same_rows(merged.collect(), duck(root, rates.LATEST_USD_RATES_SQL))
