"""Exact token totals for every context limit from one length histogram.

Documents are counted by encoded length, which leaves one row per length
however large the corpus is.  Sums over the lengths from the longest down
then answer, for each length taken as context limit, how many documents it
truncates and how many tokens are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Lengths are summed within blocks of this many, then over the blocks.
BLOCK = 1024


def length_histogram(counts: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs; NULL lengths count as 0.

    * ``documents``, ``tokens``: of exactly this length
    * ``documents_longer``, ``tokens_longer``: of all longer documents
    * ``truncated_total``: tokens left when every document is cut to this length
    * ``quantile``: share of documents of at most this length

    An empty input gives no rows.
    """
    checkpoint_root(counts.sparkSession)
    zero = F.lit(0).cast("bigint")
    by_length = (counts.groupBy(F.coalesce(F.col(length), zero).cast("bigint").alias("length"))
                 .agg(F.count(F.lit(1)).alias("documents"))
                 .withColumn("tokens", F.col("length") * F.col("documents"))
                 .withColumn("_block", F.floor(F.col("length") / BLOCK)).checkpoint())
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (by_length.groupBy("_block")
              .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("_block", F.sum("d").over(whole).alias("_documents"),
                      F.sum("t").over(whole).alias("_tokens"),
                      F.coalesce(F.sum("d").over(longer), zero).alias("_d"),
                      F.coalesce(F.sum("t").over(longer), zero).alias("_t")).checkpoint())
    within = (Window.partitionBy("_block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (by_length.join(blocks, "_block")
            .withColumn("documents_longer",
                        F.col("_d") + F.coalesce(F.sum("documents").over(within), zero))
            .withColumn("tokens_longer",
                        F.col("_t") + F.coalesce(F.sum("tokens").over(within), zero))
            .withColumn("truncated_total", F.col("_tokens") - F.col("tokens_longer")
                        + F.col("length") * F.col("documents_longer"))
            .withColumn("quantile", 1 - F.col("documents_longer") / F.col("_documents"))
            .select("length", "documents", "tokens", "documents_longer", "tokens_longer",
                    "truncated_total", "quantile"))
