"""End-to-end jobs over the raw tables.

Every job is a function ``job(spark, data_dir) -> DataFrame`` that reads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns its result lazily, apart from
the small summaries (edges, counts, coefficients) that fitting collects.
"""
