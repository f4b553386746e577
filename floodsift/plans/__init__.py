"""End-to-end jobs, each a function of ``(spark, data_dir)`` that returns its result as a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. A job that writes takes an ``output``
folder, which defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
