"""Declared schemas of the raw and published tables.

Raw exports are read with these schemas instead of inference, so every file of a category
parses to the same types and a malformed value becomes NULL instead of widening a column.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
"""Exact money type of every published dollar figure: 9 places, as the reports compare means."""

SALE_EVENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("utc_date", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("track_album_slug_text", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("slug_type", T.StringType()),
        T.StructField("amount_paid_fmt", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("art_id", T.DoubleType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_paid_usd", T.DoubleType()),
        T.StructField("package_image_id", T.DoubleType()),
        T.StructField("amount_over_fmt", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("releases", T.DoubleType()),
        T.StructField("album_title", T.StringType()),
    ]
)

SALE_FEED_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "_id", "utc_date", "country_code", "item_price", "amount_paid_usd", "currency",
            "art_id", "releases", "artist_name", "album_title", "slug_type", "item_type",
        )
    ]
)

COUNTRY_CODES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("eu_member", T.BooleanType()),
    ]
)

USD_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("usd_per_unit", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The ten raw columns the cleaning step reads; any table carrying them can be cleaned.
RAW_SALE_COLUMNS = [
    "_id", "utc_date", "country_code", "item_price", "amount_paid_usd", "currency",
    "art_id", "releases", "artist_name", "album_title",
]

CLEAN_SALES_COLUMNS = [
    "intId", "_id", "datetime", "country_code", "ST", "IT", "item_price", "amount_paid_usd",
    "currency", "AOF", "art_id", "releases", "artist_name", "album_title",
]

# The published sales table: clean columns less currency and AOF, then the country number.
SALES_COLUMNS = [c for c in CLEAN_SALES_COLUMNS if c not in ("currency", "AOF")] + ["cc_ref"]

COUNTRY_REF_COLUMNS = ["count", "country_code", "cc_ref"]

SALES_TABLE = T.StructType(
    [
        T.StructField("intId", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("datetime", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("ST", T.StringType()),
        T.StructField("IT", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("amount_paid_usd", T.DoubleType()),
        T.StructField("art_id", T.DoubleType()),
        T.StructField("releases", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_title", T.StringType()),
        T.StructField("cc_ref", T.LongType()),
    ]
)

COUNTRY_REF_TABLE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("cc_ref", T.LongType()),
    ]
)

CLEAN_SALES_SCHEMA = T.StructType(
    [
        T.StructField("intId", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("datetime", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("ST", T.StringType()),
        T.StructField("IT", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("amount_paid_usd", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("AOF", T.StringType()),
        T.StructField("art_id", T.DoubleType()),
        T.StructField("releases", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_title", T.StringType()),
    ]
)
