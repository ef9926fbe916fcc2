"""rowsmith: turn messy operational extracts into clean tables and reports on Spark.

The package is organised by what a piece of code is:

* ``functions``  - Column expressions (parsing, banding, JSON, dates).
* ``operators``  - DataFrame -> DataFrame building blocks (change-log pivots,
  distributed ordered scans, profiles, graph components, ...).
* ``sources``    - readers and writers (CSV, workbooks, JDBC, partitioned
  parquet stores with overwrite / append / merge semantics).
* ``plans``      - end-to-end jobs over named input tables, one module per
  business domain (tickets, loans, bookings, weather, ...).
* ``streaming``  - Structured Streaming versions of the jobs that must keep a
  target current as new files land.
"""

__version__ = "0.1.0"
