"""Readers and writers.

``tables`` loads the parquet input tables with declared schemas; ``text``
and ``delimited`` read the same data from plain text files (lines, CSV, TSV,
pipe-separated, '::'-separated and quoted-name files); ``sinks``
writes text reports and tables.
"""
