"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the one before kept and returns them in the
same columns; the last returns token ids.  Results are written between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, mixing, quality, secrets, simhash
from quarry.llm.jobs import MIX, MIX_KEEP, tokenizer_definition
from quarry.session import fresh_folder


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return (secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(docs.columns))


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sample whose token shares by source, language and topic meet the mix."""
    return mixing.with_sampling(docs, MIX, keep=MIX_KEEP).filter("_sampled").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): token ids as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, tokenizer_definition())


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mix", sample_mix),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is saved."""
    out = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
