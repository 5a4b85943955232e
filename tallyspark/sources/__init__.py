"""Readers and writers.  Each one is a plain Spark data source call, so scans
split files across tasks and writes run on the executors."""

from tallyspark.sources.text import read_lines, read_lines_with_folder, write_lines
from tallyspark.sources.delimited import (
    read_csv,
    read_delimited,
    write_csv,
)
from tallyspark.sources.partials import (
    COUNT_FIELDS,
    MEAN_FIELDS,
    read_partials,
    write_partials,
)
from tallyspark.sources.records import python_literal, record_lines, write_records

__all__ = [
    "read_lines",
    "read_lines_with_folder",
    "write_lines",
    "read_csv",
    "read_delimited",
    "write_csv",
    "COUNT_FIELDS",
    "MEAN_FIELDS",
    "read_partials",
    "write_partials",
    "python_literal",
    "record_lines",
    "write_records",
]
