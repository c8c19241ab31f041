"""Batch jobs, organized into one package per domain.

A job is a function `(spark, data_dir, ...) -> DataFrame`. It reads its input tables from
`data_dir`. Any tables it persists are written under `store`, or to a new subdirectory of the
cluster's shared checkpoint directory if `store` is not given. The `.sql` files next to the jobs
are reference implementations in plain DuckDB SQL; the tests compare the results of the two.
"""
