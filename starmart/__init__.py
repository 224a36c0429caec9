"""starmart: a star-schema warehouse of US arrivals, its reports, checks and streams, on Spark.

Packages: `functions` (column expressions), `operators` (table-level building
blocks), `sources` (files and catalog tables), `plans` (the warehouse tables
and reports as DataFrame transforms), `jobs` (the file-to-warehouse
pipeline), `streaming` (incremental jobs); `queries` runs each of them on a
folder of raw tables.
"""
