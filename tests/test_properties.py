"""Random small sale tables: every model equals its DuckDB statement on the same rows."""

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comparing import assert_same_rows
from marketlake.plans import layers as L
from marketlake.plans import models as M
from marketlake.plans.models import all_models, sales_layers
from marketlake.schemas import SALE_EVENTS

# Made-up values chosen to collide: few ids (with and without '&'), codes that differ only in
# case, the code NA, names with quotes and padding, NULL and negative amounts.
IDS = st.sampled_from(["1.0&a", "1.0&b", "1.00", "2.5", "&z", "&", "3.1&x&y", "4"])
CODES = st.sampled_from(["US", "us", "NA", "DE", None, "ZZ"])
ARTISTS = st.sampled_from(['Ann', 'ann', 'Bo "B"', 'Bo *B*', ' Cy', None, ''])
AMOUNTS = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, -3.0, 0.01, 100.0]))
ROW = st.tuples(IDS, CODES, ARTISTS, AMOUNTS, st.sampled_from([1614556800.5, None, 1619827200.0]))

MODEL_SQL = {name: getattr(M, name.upper() + "_SQL") for name in M.MODEL_NAMES}
LAYER_SQL = {
    "unique": L.UNIQUE_SALES_SQL,
    "refs": L.COUNTRY_CODE_REF_SQL,
    "sales": L.SALES_WITH_COUNTRY_REF_SQL,
}


def _table(rows):
    cols = {f.name: [None] * len(rows) for f in SALE_EVENTS.fields}
    for i, (_id, code, artist, usd, t) in enumerate(rows):
        cols["_id"][i], cols["country_code"][i], cols["artist_name"][i] = _id, code, artist
        cols["amount_paid_usd"][i], cols["utc_date"][i] = usd, t
    arrow = pa.schema([(f.name, pa.float64() if f.dataType.typeName() == "double" else pa.string()) for f in SALE_EVENTS.fields])
    return pa.table(cols, schema=arrow)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_models_equal_duckdb_statements(spark, rows):
    table = _table(rows)
    raw = spark.createDataFrame(table.to_pandas().astype(object).where(table.to_pandas().notna(), None), SALE_EVENTS)
    con = duckdb.connect()
    con.register("sale_events", table)
    layers = sales_layers(raw)
    for name, sql in LAYER_SQL.items():
        assert_same_rows(getattr(layers, name).collect(), con.execute(sql).fetchall())
    models = all_models(layers.sales, layers.refs)
    for name, sql in MODEL_SQL.items():
        assert_same_rows(getattr(models, name).collect(), con.execute(sql).fetchall())


# Made-up rows for the reports: item types, prices, paid amounts, currencies, descriptions and
# times that collide on every grouping key, NULLs included.
REPORT_ROW = st.tuples(
    IDS, CODES, ARTISTS, AMOUNTS,
    st.sampled_from([1614556800.5, 1615161600.0, 1617235200.0, 1614470400.0, None]),
    st.sampled_from(["a", "t", "p"]),
    st.sampled_from([0.0, 1.0, 5.0]),
    st.sampled_from([0.0, 1.0, 7.5]),
    st.sampled_from(["USD", "EUR", None]),
    st.sampled_from(["Vinyl LP", "CD", 'Box "set",\nlimited', None]),
)


def _report_table(rows):
    cols = {f.name: [None] * len(rows) for f in SALE_EVENTS.fields}
    for i, (_id, code, artist, usd, t, kind, price, paid, cur, desc) in enumerate(rows):
        cols["_id"][i], cols["country_code"][i], cols["artist_name"][i] = _id, code, artist
        cols["amount_paid_usd"][i], cols["utc_date"][i], cols["item_type"][i] = usd, t, kind
        cols["item_price"][i], cols["amount_paid"][i], cols["currency"][i] = price, paid, cur
        cols["item_description"][i] = desc
    arrow = pa.schema([(f.name, pa.float64() if f.dataType.typeName() == "double" else pa.string()) for f in SALE_EVENTS.fields])
    return pa.table(cols, schema=arrow)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(REPORT_ROW, min_size=1, max_size=50))
def test_reports_equal_duckdb_statements(spark, rows):
    from marketlake.operators.cleaning import raw_rows_with_unique_ids
    from marketlake.plans import reports as P

    table = _report_table(rows)
    raw = spark.createDataFrame(table.to_pylist(), SALE_EVENTS)
    con = duckdb.connect()
    con.register("sale_events", table)
    layers = sales_layers(raw)
    raw_unique = raw_rows_with_unique_ids(raw)
    cases = [
        (P.daily_country_sales(layers.sales), P.DAILY_COUNTRY_SALES_SQL),
        (P.monthly_artist_revenue(layers.unique), P.MONTHLY_ARTIST_REVENUE_SQL),
        (P.top3_artists_by_country(layers.located, layers.refs), P.TOP3_ARTISTS_BY_COUNTRY_SQL),
        (P.top_artist_by_sale_count(layers.located, layers.refs), P.TOP_ARTIST_BY_SALE_COUNT_SQL),
        (P.item_type_mix_by_country(raw_unique), P.ITEM_TYPE_MIX_BY_COUNTRY_SQL),
        (P.currency_mix_by_country(layers.unique), P.CURRENCY_MIX_BY_COUNTRY_SQL),
        (P.overpay_share_by_country(raw_unique), P.OVERPAY_SHARE_BY_COUNTRY_SQL),
        (P.artist_country_reach(layers.sales), P.ARTIST_COUNTRY_REACH_SQL),
        (P.running_revenue_by_country(layers.sales), P.RUNNING_REVENUE_BY_COUNTRY_SQL),
        (P.weekly_country_trend(layers.sales), P.WEEKLY_COUNTRY_TREND_SQL),
        (P.name_your_price_by_country(raw_unique), P.NAME_YOUR_PRICE_BY_COUNTRY_SQL),
        (P.physical_format_revenue(raw_unique), P.PHYSICAL_FORMAT_REVENUE_SQL),
        (P.country_facts_by_month(layers.sales), P.COUNTRY_FACTS_BY_MONTH_SQL),
        (P.repeated_rows_report(raw), P.REPEATED_ROWS_REPORT_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(df.collect(), con.execute(sql).fetchall())
