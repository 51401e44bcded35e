"""ratingkit: ratings analytics and batch recommendation on Spark DataFrames.

The package loads rating logs into typed tables, splits them by row index,
trains and evaluates matrix-factorisation models against a mean baseline,
publishes each user's top items, and runs set-based lookup, merge, delete,
search and JSON conversion jobs over a keyed document table.

Layout:

- ``schemas``    the declared record types
- ``config``     where jobs keep work tables and checkpoints
- ``functions``  column expressions (line parsing, JSON codecs, dot products)
- ``sources``    table readers, writers and the ratings store
- ``operators``  DataFrame-in, DataFrame-out building blocks
- ``plans``      end-to-end jobs that read a folder of tables
- ``streaming``  Structured Streaming versions of the ingest and replay jobs
"""

__version__ = "0.1.0"
