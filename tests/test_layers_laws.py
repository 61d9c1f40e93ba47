"""Invariants of the id rule and the country lookup on dirty input."""

from comparing import table_dir
from pyspark.sql import functions as F

from marketlake.operators.cleaning import duplicate_ids
from marketlake.plans.models import sales_layers
from marketlake.sources.tables import read_sale_events


def test_lookup_laws(spark):
    raw = read_sale_events(spark, table_dir("odd"))
    layers = sales_layers(raw)
    unique_n = layers.unique.count()
    refs = layers.refs.orderBy("cc_ref").collect()
    assert [r.cc_ref for r in refs] == list(range(len(refs)))
    counts = [r["count"] for r in refs]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == unique_n
    assert layers.unique.groupBy("intId").count().filter("count > 1").count() == 0
    dup_total = duplicate_ids(layers.clean).agg(F.sum("count")).first()[0] or 0
    assert unique_n == layers.clean.count() - dup_total
    assert layers.clean.count() == raw.filter(F.col("_id").isNotNull()).count()


def test_partitioning_does_not_change_results(spark):
    raw = read_sale_events(spark, table_dir("sf0.001"))
    a = sales_layers(raw).refs.collect()
    b = sales_layers(raw.repartition(7, "artist_name")).refs.collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_tags_are_constants_or_copied(spark):
    from marketlake.operators.cleaning import clean_sales

    raw = read_sale_events(spark, table_dir("sf0.001"))
    constant = clean_sales(raw).select("ST", "IT", "AOF").distinct().collect()
    assert [tuple(r) for r in constant] == [("slug_type", "item_type", "amount_over_format")]
    copied = clean_sales(raw, tags_from_source=True).select("ST", "IT", "AOF")
    expected = raw.filter(F.col("_id").isNotNull()).select("slug_type", "item_type", "amount_over_fmt")
    assert sorted(repr(tuple(r)) for r in copied.collect()) == sorted(repr(tuple(r)) for r in expected.collect())
