"""Hand-derived results on a 15-row table built for ties, NULLs, quotes and repeated ids.

Thresholds are lowered to 1 (active countries) and 2 (listed countries) so that every rule
is exercised by a handful of rows.
"""

from decimal import Decimal

import pytest
from pyspark.sql import Row

from marketlake.operators.dimensions import activity_cutoff
from marketlake.plans.models import all_models, sales_layers
from marketlake.schemas import SALE_EVENTS

# Made-up sales for the test: (_id, country_code, artist_name, amount_paid_usd); every other
# column is NULL.
GOLDEN = [
    ("1.1&a", "US", "Ann", 10.0),
    ("1.2&a", "US", "Ann", 10.0),
    ("1.3&b&c", "US", 'Bo "B"', 20.0),
    ("1.4", "US", "Cy", 20.0),
    ("1.5&a", "US", "Di", None),
    ("2.1&a", "DE", None, 9.0),
    ("2.2&a", "DE", "Ann", 1.0),
    ("2.3&a", "DE", "Ann", 1.0),
    ("3.1&a", "NA", "Ann", None),
    ("3.2&a", "NA", "Cy", None),
    ("4.1&a", None, "Ann", 5.0),
    ("4.2&a", None, "Ann", 5.0),
    ("5.1&a", "FR", "Cy", 7.0),
    ("9.9&a", "FR", "Cy", 100.0),
    ("9.9&b", "US", "Ann", 100.0),
]


def D(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for _id, code, artist, usd in GOLDEN:
        values = {f.name: None for f in SALE_EVENTS.fields}
        values.update(_id=_id, country_code=code, artist_name=artist, amount_paid_usd=usd)
        rows.append(tuple(values[f.name] for f in SALE_EVENTS.fields))
    raw = spark.createDataFrame(rows, SALE_EVENTS)
    layers = sales_layers(raw)
    return layers, all_models(layers.sales, layers.refs, active_min_sales=1, listed_min_sales=2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_layers(golden):
    layers, _ = golden
    assert layers.unique.count() == 13
    assert layers.sales.count() == 11
    assert activity_cutoff(layers.refs, 1).first().cutoff == 3
    assert rows(layers.refs) == sorted(
        [(5, "US", 0), (3, "DE", 1), (2, "NA", 2), (2, None, 3), (1, "FR", 4)], key=repr
    )


def test_country_models(golden):
    _, m = golden
    assert m.stg_higher_activity_countries.count() == 10
    assert rows(m.country_facts) == sorted(
        [(0, 5, D("15"), D("60")), (4, 1, D("7"), D("7")), (1, 3, D("3.666666667"), D("11")), (2, 2, None, None)],
        key=repr,
    )
    assert rows(m.country_facts_view) == sorted(
        [(0, 5, D("15"), D("60"), "US"), (1, 3, D("3.666666667"), D("11"), "DE")], key=repr
    )


def test_artist_models(golden):
    _, m = golden
    assert rows(m.artist_facts) == sorted(
        [
            (0, "Ann", D("20"), D("10")), (0, "Bo *B*", D("20"), D("20")), (0, "Cy", D("20"), D("20")),
            (0, "Di", None, None), (1, None, D("9"), D("9")), (1, "Ann", D("2"), D("1")),
            (2, "Ann", None, None), (2, "Cy", None, None),
        ],
        key=repr,
    )
    assert rows(m.artist_max_sales_facts) == sorted(
        [(0, D("20"), "Ann"), (0, D("20"), "Bo *B*"), (0, D("20"), "Cy"), (1, D("9"), None), (2, None, None)],
        key=repr,
    )
    assert rows(m.artist_max_avg_facts) == sorted(
        [(0, D("20"), "Bo *B*"), (0, D("20"), "Cy"), (1, D("9"), None), (2, None, None)], key=repr
    )
    us = [(0, "US", a, b) for a in ("Ann", "Bo *B*", "Cy") for b in ("Bo *B*", "Cy")]
    assert rows(m.complete_artist_by_country) == sorted(us + [(1, "DE", None, None), (2, "NA", None, None)], key=repr)


def test_default_thresholds_fall_back_to_busiest_country(golden):
    layers, _ = golden
    m = all_models(layers.sales, layers.refs)
    assert activity_cutoff(layers.refs).first().cutoff == 0
    assert m.country_facts_view.count() == 0
    assert len(rows(m.complete_artist_by_country)) == 6


def test_winner_missing_from_lookup(spark):
    from marketlake.plans.models import complete_artist_by_country

    refs = spark.createDataFrame([Row(count=3, country_code="US", cc_ref=0)])
    max_sales = spark.createDataFrame([Row(ref=0, max_sales_usd=Decimal(1), artist="A")], "ref long, max_sales_usd decimal(38,9), artist string")
    max_avg = spark.createDataFrame(
        [Row(ref=0, max_avg_usd=Decimal(1), artist="A"), Row(ref=7, max_avg_usd=Decimal(2), artist="Z")],
        "ref long, max_avg_usd decimal(38,9), artist string",
    )
    out = rows(complete_artist_by_country(refs, max_sales, max_avg))
    assert out == sorted([(0, "US", "A", "A"), (None, None, None, "Z")], key=repr)


def test_thresholds_are_strict(spark):
    # Made-up sales: four countries with exactly 20, 21, 100 and 101 unambiguous sales.
    sizes = {"AA": 20, "BB": 21, "CC": 100, "DD": 101}
    rows = []
    for code, n in sizes.items():
        for i in range(n):
            values = {f.name: None for f in SALE_EVENTS.fields}
            values.update(_id=f"{code}.{i}&x", country_code=code, artist_name="Ann", amount_paid_usd=1.0)
            rows.append(tuple(values[f.name] for f in SALE_EVENTS.fields))
    layers = sales_layers(spark.createDataFrame(rows, SALE_EVENTS))
    m = all_models(layers.sales, layers.refs)
    active = {r.country_code for r in m.stg_higher_activity_countries.select("country_code").distinct().collect()}
    assert active == {"BB", "CC", "DD"}
    assert [r.cc for r in m.country_facts_view.collect()] == ["DD"]
