"""Built-in queries that take `(spark, data_dir)`, where `data_dir` holds one `<name>.parquet` per input dataset.

A query that runs a job writes the job's tables to a new directory under `spark.checkpoint.dir`. Where a result can be
expressed in SQL, the DuckDB equivalent is defined next to the query as `<NAME>_SQL`, and the tests compare the two.
"""
