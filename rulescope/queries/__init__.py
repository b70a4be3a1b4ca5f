"""Named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries derive everything from the inputs, so they do not need an existing warehouse. Any tables they
write go to a new folder under ``spark.checkpoint.dir``. The ``sql`` folder contains unoptimized
DuckDB reference implementations that the tests compare against.
"""
