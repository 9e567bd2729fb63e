"""tessera: loading and reshaping of semi-structured data on Spark.

The library reads landing folders of text files (whole files, JSON Lines,
headerless CSV typed by a column spec), flattens arrays, JSON objects and
place hierarchies, pivots, nests and merges grouped values, extracts tokens
and regex matches, builds hashed keys, pairs tables by row position, compares
column lists, and writes files, upsert tables and checkpointed streams.

Layout:

* ``tessera.sources``   readers, views and sinks
* ``tessera.functions`` column expressions (pure, JVM-side)
* ``tessera.operators`` ``DataFrame -> DataFrame`` transforms
* ``tessera.plans``     named jobs over the landing and master-data tables
* ``tessera.streaming`` Structured Streaming ingestion jobs

Every operator is made from Spark's built-in expressions so that Catalyst can
push filters and prune columns through it; none sends rows through Python.
"""

__version__ = "0.1.0"
