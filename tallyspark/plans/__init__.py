"""End-to-end jobs.

Each module holds three layers for one family of data:

* job functions that take DataFrames and return DataFrames (no I/O);
* table queries ``name(spark, base)`` that read the Parquet tables under the
  folder ``base`` and run a job over the whole table;
* file-to-file jobs ``run_*(spark, input, output)`` for the command line.

Reference SQL beside a query states its result for DuckDB, with the tables
registered as views under their names.
"""
