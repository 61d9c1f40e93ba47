"""marketlake: a Spark-native batch and streaming analytics engine for music marketplace sales.

The library turns raw sale exports (CSV, gzip CSV, zipped CSV, Parquet) into a Parquet lake,
cleans the records, removes every sale whose id is ambiguous, numbers countries by activity,
publishes partitioned and artist-sorted tables and answers reporting questions: what each country
spends, which artists lead there by revenue and by mean sale, plus trend, quality, currency and
approximate reports. Every step is a function from DataFrames to a DataFrame, so Catalyst plans
each report end to end; jobs only add reads and writes at the edges.
"""

__version__ = "0.1.0"
