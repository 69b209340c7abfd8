"""deltafeed: incremental extract, reshape and publish jobs on Spark.

The library picks out the rows of landed source tables that changed since a
cursor, joins case reports to their child tables, rolls child ids up into
arrays, nests hierarchies, normalises yes/no flags, extracts lookup tables
with declared columns, and publishes the results as bounded JSON
envelopes, as batch jobs or through Structured Streaming.

Every function takes and returns DataFrames; nothing passes rows through the
Spark driver.
"""

__version__ = "0.1.0"
