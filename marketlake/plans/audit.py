"""What the reports leave out, and what a refresh changes in them.

Both follow from one aggregation by sale id: an id's rows tell together whether the sale is published.
That keeps a few values per id, however many rows share one. Countries are numbered from the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import id_prefix, to_money
from marketlake.operators.dimensions import activity_cutoff, country_number
from marketlake.plans import duckdb_sql as R
from marketlake.plans.models import ACTIVE_COUNTRY_MIN_SALES
from marketlake.schemas import SALE_EVENTS
from marketlake.sources.tables import read_sale_events

#: 2021-05-01 00:00 UTC.
LAST_REFRESH = 1619827200


def unreported_sales_audit(raw: DataFrame, active_min_sales: int = ACTIVE_COUNTRY_MIN_SALES) -> DataFrame:
    """Every raw row by country and outcome: `null_id`, `redelivered` (equal rows share the id),
    `shared_id` (different rows do), `null_country`, `inactive_country` or `reported`.

    `rows` counts all rows; `sales` and `sales_usd` count equal rows once. Rows count as equal if two
    64-bit hashes over all their columns are.
    """
    columns = [F.col(f.name) for f in SALE_EVENTS.fields]
    # The hash passes over NULL, so the second one also takes in which columns are NULL.
    content = F.struct(F.xxhash64(*columns), F.xxhash64(*(c.isNull() for c in columns), *columns))
    rows = raw.select(id_prefix("_id").alias("id"), content.alias("content"), "country_code", to_money("amount_paid_usd").alias("usd"))

    def different(df: DataFrame, *key: str) -> DataFrame:
        return df.groupBy(*key).agg(F.count("*").alias("n"), F.any_value("country_code").alias("country_code"), F.any_value("usd").alias("usd"))

    by_id = rows.where("id IS NOT NULL").groupBy("id").agg(
        F.count("*").alias("n"),
        (F.min("content") != F.max("content")).alias("clash"),
        F.any_value("country_code").alias("country_code"),
        F.any_value("usd").alias("usd"),
    )
    one_sale = F.when(F.col("n") > 1, "redelivered").when(F.col("country_code").isNull(), "null_country").otherwise("reported")
    clashing = rows.join(by_id.where("clash").select("id"), "id", "left_semi")
    parts = [
        (by_id.where("NOT clash"), one_sale),
        (different(clashing, "id", "content"), F.lit("shared_id")),
        (different(rows.where("id IS NULL"), "content"), F.lit("null_id")),
    ]
    sums = reduce(
        DataFrame.unionByName,
        (
            df.groupBy("country_code", outcome.alias("outcome")).agg(F.sum("n").alias("rows"), F.count("*").alias("sales"), F.sum("usd").alias("sales_usd"))
            for df, outcome in parts
        ),
    )
    published = F.when(F.col("outcome").isin("null_country", "reported"), F.col("rows"))
    numbered = sums.withColumn("count", published).withColumn("cc_ref", F.when(published.isNotNull(), country_number("count")))
    inactive = (F.col("outcome") == "reported") & (F.col("cc_ref") > activity_cutoff(numbered, active_min_sales).scalar())
    return numbered.select("country_code", F.when(inactive, "inactive_country").otherwise(F.col("outcome")).alias("outcome"), "rows", "sales", F.col("sales_usd").cast("decimal(38,9)"))


def publication_changes(raw: DataFrame, last_refresh: float = LAST_REFRESH) -> DataFrame:
    """What the published sales of each country gain and lose against the state in which only sales
    before `last_refresh` (epoch seconds) were known. A sale goes when a later row repeats its id."""
    early = F.coalesce(F.col("utc_date") < last_refresh, F.lit(False))
    rows = raw.select(id_prefix("_id").alias("id"), early.alias("early"), F.struct("country_code", to_money("amount_paid_usd").alias("usd")).alias("sale"))
    by_id = rows.where("id IS NOT NULL").groupBy("id").agg(
        (F.count_if("early") == 1).alias("before"),
        (F.count("*") == 1).alias("after"),
        # Of an id that was published before, the row of then.
        F.coalesce(F.max(F.when(F.col("early"), F.col("sale"))), F.max("sale")).alias("sale"),
    )

    def count(condition: Column) -> Column:
        return F.nullif(F.count_if(condition), F.lit(0))

    before, after = F.col("before"), F.col("after")
    sums = by_id.where(before | after).groupBy("sale.country_code").agg(
        F.count_if(after & ~before).alias("sales_added"),
        F.count_if(before & ~after).alias("sales_removed"),
        F.sum(F.when(before, F.col("sale.usd"))).cast("decimal(38,9)").alias("usd_before"),
        F.sum(F.when(after, F.col("sale.usd"))).cast("decimal(38,9)").alias("usd_after"),
        count(before).alias("n_before"),
        count(after).alias("n_after"),
    )
    refs = [F.when(F.col(f"n_{state}").isNotNull(), country_number(f"n_{state}")).alias(f"ref_{state}") for state in ("before", "after")]
    return sums.select("country_code", "sales_added", "sales_removed", "usd_before", "usd_after", *refs).where("country_code IS NOT NULL")


def run_unreported_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    return unreported_sales_audit(read_sale_events(spark, root))


def run_publication_changes(spark: SparkSession, root: str) -> DataFrame:
    return publication_changes(read_sale_events(spark, root))


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

UNREPORTED_SALES_AUDIT_SQL = R.with_sales(
    """
    SELECT country_code, outcome, CAST(sum(n) AS BIGINT) AS rows, count(*) AS sales, sum(CAST(amount_paid_usd AS DECIMAL(38,9))) AS sales_usd
    FROM (
      SELECT e.country_code, e.amount_paid_usd, e.n,
             CASE WHEN e._id IS NULL THEN 'null_id'
                  WHEN g.n > 1 AND g.kinds = 1 THEN 'redelivered'
                  WHEN g.n > 1 THEN 'shared_id'
                  WHEN e.country_code IS NULL THEN 'null_country'
                  WHEN r.cc_ref > (SELECT coalesce(max(cc_ref), 0) FROM country_code_ref WHERE count > 20) THEN 'inactive_country'
                  ELSE 'reported' END AS outcome
      FROM (SELECT *, count(*) AS n FROM sale_events GROUP BY ALL) e
      LEFT JOIN (SELECT split_part(_id, '&', 1) AS id, sum(n) AS n, count(*) AS kinds
                 FROM (SELECT *, count(*) AS n FROM sale_events GROUP BY ALL) GROUP BY 1) g ON split_part(e._id, '&', 1) = g.id
      LEFT JOIN country_code_ref r ON e.country_code = r.country_code
    ) GROUP BY 1, 2
    """
)
PUBLICATION_CHANGES_SQL = """
WITH ids AS (SELECT split_part(_id, '&', 1) AS id, * FROM sale_events WHERE _id IS NOT NULL),
early AS (SELECT * FROM ids WHERE utc_date < 1619827200),
b AS (SELECT * FROM early WHERE id IN (SELECT id FROM early GROUP BY id HAVING count(*) = 1)),
a AS (SELECT * FROM ids WHERE id IN (SELECT id FROM ids GROUP BY id HAVING count(*) = 1)),
rb AS (SELECT country_code, row_number() OVER (ORDER BY count(*) DESC, country_code NULLS LAST) - 1 AS ref,
              sum(CAST(amount_paid_usd AS DECIMAL(38,9))) AS usd, count(*) AS n FROM b GROUP BY 1),
ra AS (SELECT country_code, row_number() OVER (ORDER BY count(*) DESC, country_code NULLS LAST) - 1 AS ref,
              sum(CAST(amount_paid_usd AS DECIMAL(38,9))) AS usd, count(*) AS n FROM a GROUP BY 1),
gone AS (SELECT country_code, count(*) AS n FROM b WHERE id NOT IN (SELECT id FROM a) GROUP BY 1),
come AS (SELECT country_code, count(*) AS n FROM a WHERE id NOT IN (SELECT id FROM b) GROUP BY 1)
SELECT country_code, coalesce(come.n, 0), coalesce(gone.n, 0), rb.usd, ra.usd, rb.ref, ra.ref
FROM rb FULL JOIN ra USING (country_code) LEFT JOIN gone USING (country_code) LEFT JOIN come USING (country_code)
WHERE country_code IS NOT NULL
"""
