"""starmart: a Spark-native incremental star-schema pipeline for published statistical tables.

Report workbooks and landed pipe-delimited files are cleaned into typed raw feeds, and the
feeds into hash-keyed dimensions and facts that are upserted batch by batch and published as
denormalized dashboard views.  Every step is a DataFrame transformation, so Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
