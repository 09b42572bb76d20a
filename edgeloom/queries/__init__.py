"""All jobs exposed as queries with the signature ``(spark, sf_dir) -> DataFrame``.

``sf_dir`` contains the tables defined in ``edgeloom.sources.tables``. Queries that write output use
a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant, written in DuckDB's
dialect against views named after the tables. The tests compare the Spark and SQL results.
"""
