"""Late arrivals agree with a row-by-row scan of the file order."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from comparing import table_dir
from marketlake.plans.arrivals import late_arrival_report, with_arrival_position


def brute_force(path):
    table = pq.read_table(path, columns=["utc_date", "country_code"]).to_pylist()
    seen = None
    out = defaultdict(lambda: [0, 0, None, 0.0])
    for row in table:
        t = row["utc_date"]
        if t is None:
            continue
        key = (math.floor(t / 86400), row["country_code"])
        acc = out[key]
        acc[0] += 1
        if seen is not None and seen > t:
            hours = (seen - t) / 3600.0
            acc[1] += 1
            acc[2] = hours if acc[2] is None else max(acc[2], hours)
            acc[3] += hours
        seen = t if seen is None else max(seen, t)
    return out


@pytest.mark.parametrize("block_rows", [7, 1000, 1_000_000])
def test_matches_sequential_scan(spark, block_rows):
    path = f"{table_dir('odd')}/sale_events.parquet"
    expected = brute_force(path)
    raw = spark.read.parquet(path).select("utc_date", "country_code")
    got = late_arrival_report(with_arrival_position(raw), block_rows).collect()
    assert len(got) == len(expected)
    for r in got:
        sales, late, mx, total = expected[(r.sale_date.toordinal() - 719163, r.country_code)]
        assert (r.sales, r.late_sales) == (sales, late)
        if late:
            assert math.isclose(r.max_hours_late, mx, rel_tol=1e-12)
            assert math.isclose(r.mean_hours_late, total / late, rel_tol=1e-9)
        else:
            assert r.max_hours_late is None
