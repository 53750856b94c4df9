"""landfall: turn landing folders of messy customer and order CSV files into typed,
joined rows with Spark DataFrames and Structured Streaming.

Sub-packages:

* ``functions``  column expressions (line cleaning, CSV field splitting, number parsing)
* ``sources``    landing logs, counted lines, folder streams, job settings
* ``operators``  DataFrame -> DataFrame steps: ingestion, the latest-value join, reports
* ``sinks``      idempotent table writers and the JDBC append
* ``streaming``  the stateful stream join and the continuous job
* ``plans``      one function per named job, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
