"""Random text-feed values: Spark's parsing equals the DuckDB statement on the same rows."""

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comparing import assert_same_rows
from marketlake.plans.feeds import FEED_TEXT_TYPED_SQL, feed_text_typed
from marketlake.schemas import SALE_FEED_TEXT

# Made-up feed values around the accepted forms: padding, signs, bare fractions, impossible
# dates and clocks, placeholders and junk.
DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)
DATES = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32),
)
CLOCKS = st.builds(lambda h, mi, s: f"{h:02d}:{mi:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))
TIMES = st.one_of(
    DATES,
    st.builds(lambda d, c: f"{d} {c}", DATES, CLOCKS),
    st.builds(lambda d, c: f"{d}T{c}Z", DATES, CLOCKS),
    st.builds(lambda d, c: f"{d}T{c}", DATES, CLOCKS),
    st.builds(lambda a, b: f"{a}.{b}", DIGITS, DIGITS),
    st.sampled_from(["", " ", "junk", "NA", "1e9", "-5", "+7.", ".25", " 1614556800.5 ", None]),
)
NUMBERS = st.one_of(
    st.builds(lambda a, b: f"{a}.{b}", DIGITS, DIGITS),
    st.sampled_from(["", "NA", "N/A", " 12.00", "12.00 ", "-3", "+4", ".5", "5.", "1,200", "1e3", None]),
)
CODES = st.sampled_from(["US", " DE ", "", "  ", None, "gb", "Ü"])
ROW = st.tuples(TIMES, CODES, NUMBERS, NUMBERS, st.sampled_from(["USD", "usd", " eur ", None]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_feed_parsing_equals_duckdb(spark, rows):
    cols = {f.name: [None] * len(rows) for f in SALE_FEED_TEXT.fields}
    for i, (t, code, price, usd, cur) in enumerate(rows):
        cols["_id"][i] = f"{i}.0&x"
        cols["utc_date"][i], cols["country_code"][i] = t, code
        cols["item_price"][i], cols["amount_paid_usd"][i], cols["currency"][i] = price, usd, cur
        cols["art_id"][i], cols["releases"][i] = price, usd
    table = pa.table(cols, schema=pa.schema([(f.name, pa.string()) for f in SALE_FEED_TEXT.fields]))
    feed = spark.createDataFrame(table.to_pylist(), SALE_FEED_TEXT)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("sale_feed_text", table)
    assert_same_rows(feed_text_typed(feed).collect(), con.execute(FEED_TEXT_TYPED_SQL).fetchall())
