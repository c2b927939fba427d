"""Lookup through a caller's own Python dict.

Tables are joined (``DataFrame.join``) so that Spark plans and sizes the
lookup.  When the mapping only exists as a dict in the calling program, it
is shipped once per executor as a broadcast variable and applied with an
Arrow-batched pandas UDF, one vectorised ``map`` per batch of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def dict_lookup(spark: SparkSession, mapping: dict, return_type: str = "string"):
    """A Column function giving ``mapping[key]`` for each key, or NULL if absent.

    ``mapping`` already lives in the driver's memory, which bounds its size.
    """
    shared = spark.sparkContext.broadcast(dict(mapping))

    @F.pandas_udf(return_type)
    def lookup(keys: pd.Series) -> pd.Series:
        values = keys.map(shared.value)
        return values.astype(object).where(values.notna(), None)

    return lookup
