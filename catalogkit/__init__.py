"""catalogkit: catalog cleaning, star-schema loading, lookups and topic analytics on Spark.

Every operator is a plain function over DataFrames built from Spark's own
primitives (joins, aggregates, windows, Structured Streaming), so the same
code runs on a laptop in local mode and on a cluster over the full catalog.

Layout:

* ``sources``   reading and writing tables: declared-schema CSV, a versioned
  tables published in whole parts, JDBC helpers.
* ``functions`` column expressions: unit parsing, text splitting, keyed hashes,
  tag lists.
* ``operators`` DataFrame-to-DataFrame operators: cleaning, name matching,
  lookups, profiling, reports, star-schema loading, corruption, topics, models.
* ``plans``     end-to-end jobs that read the named tables from a folder and
  return the result DataFrame.
* ``streaming`` Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
