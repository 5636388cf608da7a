"""Predefined queries over a data directory containing the standard tables (see `Dataset`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
outputs to a new directory under `spark.checkpoint.dir` and return the written data; call the job
directly to choose the output paths. The `*_sql` modules define the expected results in DuckDB SQL
for the tests.
"""
