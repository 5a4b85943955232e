"""tallyspark: batch and streaming analytics over text, web access logs and
delimited tables, written as composable PySpark DataFrame operations.

Modules:

* ``functions``  Column -> Column helpers (tokenizing, log parsing, numbers).
* ``operators``  DataFrame -> DataFrame building blocks (aggregates, top-k,
  sketches, filters).
* ``sources``    readers and writers for text, CSV and tab-separated partials.
* ``plans``      the end-to-end jobs: word counts, grep, URL rankings, means.
* ``streaming``  the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
