"""Predefined queries over a directory of land-cover tables, each taking ``(spark, sf_dir)``.

Where DuckDB can compute the same result, the equivalent SQL is defined next to the query as ``..._SQL`` and
the tests compare the two. Queries that write tables or reports use a new directory under
``spark.checkpoint.dir``; call the underlying plan directly to choose the output path.
"""
