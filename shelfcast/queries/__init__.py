"""Ready-to-run queries that take a Spark session and a directory of Parquet source tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``, unless they
accept an ``output`` path and one is provided. The ``*_SQL`` constants are reference implementations
in DuckDB SQL, and the tests compare each query against its reference.
"""
