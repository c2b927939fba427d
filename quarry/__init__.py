"""quarry: a library of Spark DataFrame jobs for everyday analytics.

The jobs cover people and purchase tables, weather observations, word
frequencies in a book, a co-appearance graph, movie ratings (popularity,
item-item similarity, recommendations and evaluation splits) and web access
logs, in batch and with Structured Streaming.

Layout:

* ``quarry.sources``   readers for text, delimited files and parquet tables, and text sinks
* ``quarry.functions`` Column-level helpers (scalar expressions only)
* ``quarry.operators`` DataFrame -> DataFrame operators
* ``quarry.streaming`` Structured Streaming queries built from the same operators
* ``quarry.plans``     ready-made jobs over a folder of input tables
"""

__version__ = "0.1.0"
