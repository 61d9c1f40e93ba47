"""Approximate reports, country segments and the amount model, checked against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import table_dir
from marketlake.plans import approx, prediction, segments
from marketlake.plans.models import sales_layers, spend_by_country
from marketlake.sources.tables import read_sale_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales_rows(request, spark):
    root = table_dir(request.param)
    rows = sales_layers(read_sale_events(spark, root)).sales.select(
        "country_code", "artist_name", "amount_paid_usd"
    ).collect()
    return root, rows


def _positions(values, v):
    s = sorted(values)
    first = s.index(v) + 1
    last = len(s) - s[::-1].index(v)
    return first, last


def test_distinct_artists_within_bound(spark, sales_rows):
    root, rows = sales_rows
    exact = defaultdict(set)
    for r in rows:
        exact[r.country_code]
        if r.artist_name is not None:
            exact[r.country_code].add(r.artist_name)
    got = {r.country_code: r.artists_estimate for r in approx.run_approx_distinct_artists_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for code, names in exact.items():
        assert abs(got[code] - len(names)) <= max(1, 0.05 * len(names))


def test_median_within_rank_bound(spark, sales_rows):
    root, rows = sales_rows
    amounts = defaultdict(list)
    for r in rows:
        if r.amount_paid_usd is not None:
            amounts[r.country_code].append(r.amount_paid_usd)
    got = approx.run_approx_median_sale_by_country(spark, root).collect()
    assert {r.country_code for r in got} == set(amounts)
    for r in got:
        values = amounts[r.country_code]
        n = len(values)
        assert r.amounts == n
        first, last = _positions(values, r.median_usd)
        target = n / 2
        nearest = min(max(target, first), last)
        assert abs(nearest - target) <= 0.01 * n + 1


def test_quantiles_within_rank_bound(spark, sales_rows):
    root, rows = sales_rows
    values = [r.amount_paid_usd for r in rows if r.amount_paid_usd is not None]
    n = len(values)
    got = {r.q: r.value for r in approx.run_approx_amount_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        first, last = _positions(values, v)
        nearest = min(max(q * n, first), last)
        assert abs(nearest - q * n) <= 0.001 * n + 1


def test_top_artists_within_bound(spark, sales_rows):
    root, rows = sales_rows
    n_rows = len(rows)
    counts = Counter(r.artist_name for r in rows if r.artist_name is not None)
    c10 = sorted(counts.values(), reverse=True)[:10][-1]
    got = approx.run_approx_top_artists(spark, root).collect()
    assert len(got) == min(10, len(counts))
    names = {r.artist_name for r in got}
    for r in got:
        assert counts[r.artist_name] >= c10 - 0.001 * n_rows
        assert abs(r.sales_estimate - counts[r.artist_name]) <= 0.001 * n_rows
    for name, c in counts.items():
        if c > c10 + 0.001 * n_rows:
            assert name in names


def _kmeans_brute_force(points, k):
    pts = sorted(points)
    xy = np.array([[p[2], p[3]] for p in pts])
    centers = xy[:k].copy()
    prev = None
    while True:
        d = ((xy[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for j in range(k):
            if (assign == j).any():
                centers[j] = xy[assign == j].mean(axis=0)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
    return {p[0]: (int(a), centers[a][0], centers[a][1]) for p, a in zip(pts, assign)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_match_brute_force(spark, folder):
    root = table_dir(folder)
    layers = sales_layers(read_sale_events(spark, root))
    facts = spend_by_country(layers.located, layers.refs)
    pts = [
        (r.ref, r.country_code, r.x, r.y)
        for r in segments.country_points(facts).collect()
    ]
    expected = _kmeans_brute_force(pts, min(4, len(pts)))
    got = segments.run_country_spend_segments(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        seg, cx, cy = expected[r.ref]
        assert r.segment == seg
        assert math.isclose(r.center_x, cx, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.center_y, cy, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_model_beats_half_the_baseline(spark, folder):
    root = table_dir(folder)
    preds = prediction.run_predict_amount_paid_usd(spark, root)
    raw = read_sale_events(spark, root)
    _, test = prediction.split_rows(raw)
    assert preds.count() == test.count()
    assert preds.filter(F.col("predicted_usd").isNull()).count() == 0
    q = prediction.run_amount_model_quality(spark, root).first()
    assert q.test_rows > 0
    assert q.model_median_abs_error <= 0.5 * q.baseline_median_abs_error


def test_segments_with_fewer_countries_than_segments(spark):
    from decimal import Decimal

    # Made-up facts for three countries, one of them without any amount.
    facts = spark.createDataFrame(
        [(0, "US", 100, Decimal("5.5"), Decimal("550")), (1, "DE", 10, Decimal("20"), Decimal("200")),
         (2, "FR", 1, None, None), (3, "JP", 1000, Decimal("1.25"), Decimal("1250"))],
        "ref long, country_code string, total_transactions long, average_sale_usd decimal(38,9), total_sales_usd decimal(38,9)",
    )
    got = sorted(segments.country_spend_segments(facts, k=4).collect())
    assert [(r.ref, r.country_code, r.segment) for r in got] == [(0, "US", 0), (1, "DE", 1), (3, "JP", 2)]
    for r in got:
        assert math.isclose(r.center_x, math.log10({0: 100, 1: 10, 3: 1000}[r.ref]))
