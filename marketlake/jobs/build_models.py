"""Building the nine reporting models in a namespace: three views and six tables.

The staging views are SQL over the warehouse tables, so they stay current with them and the
active-country view prunes partitions of `sales_clustered` through its scalar cutoff. The six
fact tables are computed with the model functions and materialized in dependency order; each
later model reads the earlier tables, which are small and so joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.models import (
    ACTIVE_COUNTRY_MIN_SALES,
    LISTED_COUNTRY_MIN_SALES,
    MODEL_NAMES,
    artist_facts,
    artist_max_avg_facts,
    artist_max_sales_facts,
    complete_artist_by_country,
    country_facts,
    country_facts_view,
)
from marketlake.sinks.tables import publish_view, qualified, row_counts, write_table


def staging_view_sql(namespace: str, active_min_sales: int = ACTIVE_COUNTRY_MIN_SALES) -> dict[str, str]:
    """The three staging views as Spark SQL over the warehouse tables of `namespace`."""
    lookup = qualified(namespace, "country_code_ref_external")
    return {
        "stg_country_code_ref": f"SELECT `count`, country_code, cc_ref FROM {lookup}",
        "stg_sales_by_country": (
            "SELECT CAST(cc_ref AS BIGINT) AS cc_ref, "
            "CAST(amount_paid_usd AS DECIMAL(38,9)) AS amount_paid_usd, "
            "CAST(country_code AS STRING) AS country_code "
            f"FROM {qualified(namespace, 'sales_partitioned')}"
        ),
        "stg_higher_activity_countries": (
            "SELECT CAST(cc_ref AS BIGINT) AS cc_ref, CAST(artist_name AS STRING) AS artist_name, "
            "CAST(amount_paid_usd AS DECIMAL(38,9)) AS amount_paid_usd, "
            "CAST(country_code AS STRING) AS country_code "
            f"FROM {qualified(namespace, 'sales_clustered')} "
            f"WHERE cc_ref <= (SELECT CAST(coalesce(max(cc_ref), 0) AS BIGINT) FROM {lookup} "
            f"WHERE `count` > {int(active_min_sales)}) "
            "ORDER BY cc_ref ASC, artist_name ASC, intId ASC"
        ),
    }


def build_sales_models(
    spark: SparkSession,
    namespace: str,
    warehouse_root: str,
    active_min_sales: int = ACTIVE_COUNTRY_MIN_SALES,
    listed_min_sales: int = LISTED_COUNTRY_MIN_SALES,
    names: Iterable[str] = tuple(MODEL_NAMES),
) -> DataFrame:
    """Publish the views and write the tables of `names`, and of the models that they are made from.
    Returns (model, rows) for `names`."""
    root = f"{warehouse_root.rstrip('/')}/{namespace}"
    views = staging_view_sql(namespace, active_min_sales)
    tables = {
        "country_facts": lambda: country_facts(model("stg_sales_by_country")),
        "country_facts_view": lambda: country_facts_view(model("country_facts"), model("stg_country_code_ref"), listed_min_sales),
        "artist_facts": lambda: artist_facts(model("stg_higher_activity_countries")),
        "artist_max_sales_facts": lambda: artist_max_sales_facts(model("artist_facts")),
        "artist_max_avg_facts": lambda: artist_max_avg_facts(model("artist_facts")),
        "complete_artist_by_country": lambda: complete_artist_by_country(
            model("stg_country_code_ref"), model("artist_max_sales_facts"), model("artist_max_avg_facts")
        ),
    }

    @cache
    def model(name: str) -> DataFrame:
        if name in views:
            publish_view(spark, namespace, name, views[name])
        else:
            write_table(tables[name](), namespace, name, f"{root}/{name}")
        return spark.table(qualified(namespace, name))

    for name in names:
        model(name)
    return row_counts(spark, {m: qualified(namespace, m) for m in names}, label="model")
