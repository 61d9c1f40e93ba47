"""The jobs run over a folder of raw tables: sale_events is landed as the lake category of a
fresh lake root under the session's checkpoint folder, then the job runs and its output is read
back. These are the entry points for running the jobs on a given set of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs.build_models import build_sales_models
from marketlake.jobs.model_checks import check_sales_models
from marketlake.jobs.refresh import LAKE_CATEGORY, Layout, refresh_outputs
from marketlake.jobs.transform import publish_sales, read_sales, transform_sales
from marketlake.jobs.warehouse import load_warehouse_tables
from marketlake.plans import layers, models
from marketlake.plans import duckdb_sql as R
from marketlake.schemas import SALES_TABLE
from marketlake.session import scratch_folder
from marketlake.sinks.tables import qualified
from marketlake.sources.csv import read_csv
from marketlake.sources.landing import land
from marketlake.sources.tables import read_country_codes, read_sale_events

DEFAULT_NAMESPACE = "dev"


def landed_lake(spark: SparkSession, root: str) -> Layout:
    """A new lake root holding the raw sales of `root` as its lake category."""
    layout = Layout(scratch_folder(spark, "lake"))
    land(read_sale_events(spark, root), layout.lake_root, LAKE_CATEGORY)
    return layout


def run_transform_sales(spark: SparkSession, root: str) -> DataFrame:
    layout = landed_lake(spark, root)
    return read_sales(spark, transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY))


def run_export_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    layout = landed_lake(spark, root)
    outputs = transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    return read_csv(spark, outputs.sales_csv_path, SALES_TABLE)


def run_load_warehouse_tables(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    layout = landed_lake(spark, root)
    outputs = transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    return load_warehouse_tables(spark, outputs, namespace, layout.warehouse_root)


def run_build_sales_models(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    layout = landed_lake(spark, root)
    outputs = transform_sales(spark, layout.lake_root, layout.out_root, LAKE_CATEGORY)
    load_warehouse_tables(spark, outputs, namespace, layout.warehouse_root)
    return build_sales_models(spark, namespace, layout.warehouse_root)


def run_test_sales_models(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    layout = landed_lake(spark, root)
    refresh_outputs(spark, layout, namespace)
    return check_sales_models(spark, namespace, layout.warehouse_root, read_country_codes(spark, root))


def published_model(spark: SparkSession, root: str, name: str, copy: str | None) -> DataFrame:
    """One of the nine models, left in the catalog, over the copy of the sales that it reads."""
    layout = Layout(scratch_folder(spark, "model"))
    outputs = publish_sales(read_sale_events(spark, root), layout.out_root)
    load_warehouse_tables(spark, outputs, DEFAULT_NAMESPACE, layout.warehouse_root, copies=[copy] if copy else [])
    build_sales_models(spark, DEFAULT_NAMESPACE, layout.warehouse_root, names=[name])
    return spark.table(qualified(DEFAULT_NAMESPACE, name))


def run_stg_country_code_ref(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "stg_country_code_ref", None)


def run_stg_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "stg_sales_by_country", "sales_partitioned")


def run_stg_higher_activity_countries(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "stg_higher_activity_countries", "sales_clustered")


# A table of several files is read in no set order, so the fact tables are sorted again.


def run_country_facts(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "country_facts", "sales_partitioned").orderBy(F.desc("average_sale_usd"))


def run_country_facts_view(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "country_facts_view", "sales_partitioned").orderBy(F.desc("avg_sale_usd"))


def run_artist_facts(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "artist_facts", "sales_clustered").orderBy("cc_ref", F.desc("total_sales_usd"))


def run_artist_max_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "artist_max_sales_facts", "sales_clustered").orderBy("ref")


def run_artist_max_avg_facts(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "artist_max_avg_facts", "sales_clustered").orderBy("ref")


def run_complete_artist_by_country(spark: SparkSession, root: str) -> DataFrame:
    return published_model(spark, root, "complete_artist_by_country", "sales_clustered").orderBy("ref")


# The same reports stated in DuckDB SQL over the raw tables; the tests compare the two.

TRANSFORM_SALES_SQL = layers.SALES_WITH_COUNTRY_REF_SQL
EXPORT_SALES_CSV_SQL = layers.SALES_WITH_COUNTRY_REF_SQL
LOAD_WAREHOUSE_TABLES_SQL = R.with_sales(
    """
    SELECT 'sales_external' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS partitions FROM sales
    UNION ALL SELECT 'country_code_ref_external', count(*), 0 FROM country_code_ref
    UNION ALL SELECT 'sales_partitioned', count(*), count(DISTINCT cc_ref) FROM sales
    UNION ALL SELECT 'sales_clustered', count(*), count(DISTINCT cc_ref) FROM sales
    """
)


def model_counts_sql(label: str = "model") -> str:
    """Rows of each of the nine models, counted over their DuckDB statements."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, count(*) AS rows FROM ({getattr(models, name.upper() + '_SQL')}) t"
        for name in models.MODEL_NAMES
    )


BUILD_SALES_MODELS_SQL = model_counts_sql("model")
TEST_SALES_MODELS_SQL = R.with_sales(
    """
    SELECT 'country_code_ref' AS model, 'unique_country' AS test, (SELECT count(*) FROM (SELECT country_code FROM country_code_ref GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'country_code_ref', 'known_country', (SELECT count(*) FROM country_code_ref r WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.code = r.country_code))
    UNION ALL SELECT 'sales', 'unique_id', (SELECT count(*) FROM (SELECT intId FROM sales GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'sales', 'ref_exists', (SELECT count(*) FROM sales s WHERE NOT EXISTS (SELECT 1 FROM country_code_ref r WHERE r.cc_ref = s.cc_ref))
    UNION ALL SELECT 'sales', 'amount_present', (SELECT count(*) FROM sales WHERE amount_paid_usd IS NULL)
    UNION ALL SELECT 'country_facts', 'count_matches', 0
    UNION ALL SELECT 'artist_facts', 'artist_present',
      (SELECT count(*) FROM (SELECT DISTINCT cc_ref, artist_name FROM sales WHERE coalesce(artist_name, '') = ''
                             AND cc_ref <= (SELECT coalesce(max(cc_ref), 0) FROM country_code_ref WHERE count > 20)))
    """
    + "".join(
        f"UNION ALL SELECT '{name}', 'single_winner', (SELECT count(*) FROM (SELECT ref FROM ({getattr(models, name.upper() + '_SQL')}) GROUP BY 1 HAVING count(*) > 1))\n"
        for name in ("artist_max_sales_facts", "artist_max_avg_facts")
    )
    + f"UNION ALL SELECT 'complete_artist_by_country', 'country_present', (SELECT count(*) FROM ({models.COMPLETE_ARTIST_BY_COUNTRY_SQL}) WHERE country_code IS NULL)"
)
