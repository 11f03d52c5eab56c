"""strata: change-data layers on Apache Spark.

Raw clickstream change records land as files; ``strata`` turns them into an
append-only Bronze change log, resolves inserts, updates, deletes and late
arrivals into a partitioned Silver current-state table, and builds dated
per-user Gold feature snapshots, with quality reports, freshness measures and
an audit record of each run.  Everything is expressed with the DataFrame API so
Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``functions``  column expressions (time parsing, hashing, change ordering)
* ``sources``    readers and writers for input tables, raw JSON and layers
* ``operators``  DataFrame -> DataFrame transforms
* ``plans``      jobs and reports composed from the operators
* ``streaming``  Structured Streaming versions of the ingest and state jobs
"""

__version__ = "0.1.0"
