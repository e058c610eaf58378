"""End-to-end queries over a folder of tables.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and returns its result lazily, except the streaming queries, which run
their stream to completion into a folder below ``spark.checkpoint.dir``
and return the result read back from there.
"""
