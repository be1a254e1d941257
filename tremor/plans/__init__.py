"""Runnable jobs and reports.

Every public function here takes ``(spark, root)`` and optional parameters, where ``root`` is
the folder holding the tables as ``<name>.parquet``. Reports return lazy DataFrames; jobs that
write tables return the table as read back after the write.

Some reports carry a DuckDB statement of the same result as a module constant ending in
``_SQL``. It is an independent statement of what the report computes, written against views
named after the tables, and the tests compare the two.
"""

DEFAULT_START = "2022-03-01"
DEFAULT_END = "2022-03-31"
