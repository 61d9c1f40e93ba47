"""The as-of rate lookup on made-up rates and sales at the edges of the rate calendar."""

import datetime as dt

from marketlake.plans.rates import latest_usd_rates, rate_as_of


def test_rate_in_force_on_each_day(spark):
    d = dt.date
    # Made-up deliveries: EUR on the 2nd and 4th (the 4th revised later), none on the 3rd.
    rates = spark.createDataFrame(
        [
            ("EUR", d(2021, 3, 2), 1.10, dt.datetime(2021, 3, 2, 12)),
            ("EUR", d(2021, 3, 4), 1.20, dt.datetime(2021, 3, 4, 12)),
            ("EUR", d(2021, 3, 4), 1.25, dt.datetime(2021, 3, 5, 9)),
            ("EUR", d(2021, 3, 4), 1.25, dt.datetime(2021, 3, 5, 9)),
            ("JPY", d(2021, 3, 1), 0.009, dt.datetime(2021, 3, 1, 12)),
        ],
        "currency string, rate_date date, usd_per_unit double, published_at timestamp",
    )
    sales = spark.createDataFrame(
        [
            (1, "EUR", d(2021, 3, 1)),
            (2, "EUR", d(2021, 3, 2)),
            (3, "EUR", d(2021, 3, 3)),
            (4, "EUR", d(2021, 3, 4)),
            (5, "EUR", d(2021, 3, 9)),
            (6, "GBP", d(2021, 3, 4)),
            (7, "eur", d(2021, 3, 4)),
            (8, "JPY", d(2021, 3, 9)),
        ],
        "n int, currency string, sale_day date",
    )
    got = {r.n: r.rate for r in rate_as_of(sales, latest_usd_rates(rates), "sale_day").collect()}
    assert got == {1: None, 2: 1.10, 3: 1.10, 4: 1.25, 5: 1.25, 6: None, 7: None, 8: 0.009}
