"""strata: a Spark-native medallion lakehouse.

Raw trip feeds, crawled web pages and free text land in bronze; Spark jobs clean
them into silver tables and aggregate them into gold tables that analysts query
with SQL.  Every step is a DataFrame transformation, so the work is partitioned,
shuffled and recovered by Spark rather than run on one machine.

Sub-packages:

* ``sources``   -- readers for lake tables, bronze CSV uploads, object files and web fetches
* ``sinks``     -- writers: Parquet/CSV datasets, per-object files, partitioned tables
* ``functions`` -- Column expressions (text cleanup, reply parsing, URL hosts, UTC time)
* ``operators`` -- DataFrame -> DataFrame building blocks (dedupe, latest-per-key,
  near-duplicate search, label clustering, classifiers, model calls)
* ``plans``     -- the queries and jobs of the trips and text tracks
* ``streaming`` -- Structured Streaming versions of the ingest and load jobs
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
