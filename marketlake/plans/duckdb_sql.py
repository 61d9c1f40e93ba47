"""Shared pieces of the DuckDB statements that the tests compare the Spark reports with.

Each report module states its own query as a top-level constant built from these pieces. They
run over the raw tables registered as views under their own names (`sale_events`, ...). The SQL is
a second, independent statement of what each report returns; it is not used by the engine.
"""

# Cleaned rows, unambiguous rows, the country lookup and the published sales.
SALES_CTES = """
clean_sales AS (
  SELECT
    split_part(_id, '&', 1) AS intId,
    _id,
    CAST(DATE '1970-01-01' + CAST(floor(utc_date / 86400) AS INTEGER) AS DATE) AS datetime,
    country_code,
    'slug_type' AS ST,
    'item_type' AS IT,
    item_price,
    amount_paid_usd,
    currency,
    'amount_over_format' AS AOF,
    art_id,
    releases,
    replace(artist_name, '"', '*') AS artist_name,
    replace(album_title, '"', '*') AS album_title
  FROM sale_events
  WHERE _id IS NOT NULL
),
duplicate_ids AS (
  SELECT intId, count(*) AS count FROM clean_sales GROUP BY intId HAVING count(*) > 1
),
unique_sales AS (
  SELECT * FROM clean_sales c
  WHERE NOT EXISTS (SELECT 1 FROM duplicate_ids d WHERE d.intId = c.intId)
),
country_code_ref AS (
  SELECT
    count,
    country_code,
    CAST(row_number() OVER (ORDER BY count DESC, country_code ASC NULLS LAST) - 1 AS BIGINT) AS cc_ref
  FROM (SELECT country_code, count(*) AS count FROM unique_sales GROUP BY country_code) g
),
sales AS (
  SELECT u.intId, u._id, u.datetime, u.country_code, u.ST, u.IT, u.item_price,
         u.amount_paid_usd, u.art_id, u.releases, u.artist_name, u.album_title, r.cc_ref
  FROM unique_sales u JOIN country_code_ref r ON u.country_code = r.country_code
),
raw_unique AS (
  SELECT s.*, split_part(s._id, '&', 1) AS intId FROM sale_events s
  WHERE s._id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM duplicate_ids d WHERE d.intId = split_part(s._id, '&', 1))
)
"""


def money(expr: str) -> str:
    """Exact 9-place decimal of a stored amount."""
    return f"CAST({expr} AS DECIMAL(38,9))"


def money_sum(expr: str) -> str:
    return f"sum({money(expr)})"


def money_mean(expr: str) -> str:
    """Exact mean in billionths, rounded half away from zero, as DECIMAL(38,9); NULL for none.

    DuckDB's avg over decimals returns a double, so the mean is computed on the integer count of
    billionths instead.
    """
    billionths = f"CAST(sum({money(expr)}) * 1000000000 AS HUGEINT)"
    n = f"count({expr})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CASE WHEN {billionths} >= 0 "
        f"THEN (2 * {billionths} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {billionths} + {n}) // (2 * {n})) END AS DECIMAL(38,0)) "
        f"* CAST(0.000000001 AS DECIMAL(10,9)) END"
    )


def with_sales(body: str, extra_ctes: str = "") -> str:
    """A full statement: the shared CTEs, optional extra CTEs, then the body."""
    extra = f",\n{extra_ctes.strip()}" if extra_ctes.strip() else ""
    return f"WITH {SALES_CTES.strip()}{extra}\n{body.strip()}\n"
