"""The core layers and the nine models agree with the same reports stated in DuckDB SQL."""

import pytest

from comparing import assert_same_rows, duck, table_dir
from marketlake.jobs import runs
from marketlake.plans import layers as L
from marketlake.plans import models as M

CASES = {
    "clean_sales": (L.run_clean_sales, L.CLEAN_SALES_SQL),
    "duplicate_ids": (L.run_duplicate_ids, L.DUPLICATE_IDS_SQL),
    "unique_sales": (L.run_unique_sales, L.UNIQUE_SALES_SQL),
    "country_code_ref": (L.run_country_code_ref, L.COUNTRY_CODE_REF_SQL),
    "sales_with_country_ref": (L.run_sales_with_country_ref, L.SALES_WITH_COUNTRY_REF_SQL),
    "max_country_ref": (L.run_max_country_ref, L.MAX_COUNTRY_REF_SQL),
    "activity_cutoff": (L.run_activity_cutoff, L.ACTIVITY_CUTOFF_SQL),
    "numeric_intid": (L.run_numeric_intid, L.NUMERIC_INTID_SQL),
    "range_bucket_counts": (L.run_range_bucket_counts, L.RANGE_BUCKET_COUNTS_SQL),
    "preview_sales": (L.run_preview_sales, L.PREVIEW_SALES_SQL),
    "stg_country_code_ref": (runs.run_stg_country_code_ref, M.STG_COUNTRY_CODE_REF_SQL),
    "stg_sales_by_country": (runs.run_stg_sales_by_country, M.STG_SALES_BY_COUNTRY_SQL),
    "stg_higher_activity_countries": (runs.run_stg_higher_activity_countries, M.STG_HIGHER_ACTIVITY_COUNTRIES_SQL),
    "country_facts": (runs.run_country_facts, M.COUNTRY_FACTS_SQL),
    "country_facts_view": (runs.run_country_facts_view, M.COUNTRY_FACTS_VIEW_SQL),
    "artist_facts": (runs.run_artist_facts, M.ARTIST_FACTS_SQL),
    "artist_max_sales_facts": (runs.run_artist_max_sales_facts, M.ARTIST_MAX_SALES_FACTS_SQL),
    "artist_max_avg_facts": (runs.run_artist_max_avg_facts, M.ARTIST_MAX_AVG_FACTS_SQL),
    "complete_artist_by_country": (runs.run_complete_artist_by_country, M.COMPLETE_ARTIST_BY_COUNTRY_SQL),
}

# Sort keys (column positions) of queries whose row order is part of the result.
ORDERED = {
    "preview_sales": None,
    "stg_higher_activity_countries": [0, 1],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, folder, name):
    run, sql = CASES[name]
    root = table_dir(folder)
    actual = run(spark, root).collect()
    expected = duck(root, sql)
    assert_same_rows(actual, expected)
    if name in ORDERED:
        keys = ORDERED[name]
        pick = (lambda r: tuple(r)) if keys is None else (lambda r: tuple(r[i] for i in keys))
        assert_same_rows([pick(r) for r in actual], [pick(r) for r in expected], ordered=True)


def test_sort_orders(spark):
    root = table_dir("odd")
    facts = [r.average_sale_usd for r in runs.run_country_facts(spark, root).collect()]
    present = [v for v in facts if v is not None]
    assert present == sorted(present, reverse=True)
    assert facts[len(present):] == [None] * (len(facts) - len(present))
    refs = [r.ref for r in runs.run_complete_artist_by_country(spark, root).collect()]
    known = [r for r in refs if r is not None]
    assert known == sorted(known)
