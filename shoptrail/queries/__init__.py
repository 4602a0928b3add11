"""Built-in queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, which reads
from views named after the tables. The tests compare the two results.
"""
