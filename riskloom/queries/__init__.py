"""Built-in jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` per input table. Jobs that save outputs write them to a
new directory under ``spark.checkpoint.dir`` and log its path. The ``*_sql`` modules provide
equivalent DuckDB queries to verify the results independently.
"""
