"""Ready-made corpus jobs ``(spark, folder) -> DataFrame`` over a folder of tables.

``folder`` holds ``documents``, ``pages`` and ``labels`` as parquet.  Jobs that need a
tokenizer read its definition from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, language, lengths, mixing, quality, repeats, resampling, secrets, simhash,
                        toxicity, warc)
from quarry.session import checkpoint_root

# Exponents on present token shares: below 1 they lift rare categories.
MIX = {"source": 0.7, "lang": 0.7, "topic": 0.9}
# Least share of all tokens that the mixed sample holds, however rare a category is.
MIX_KEEP = 0.4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its sampling probability and whether the mixed sample holds it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    # The texts are read once; the table of categories is small.
    tagged = mixing.with_categories(docs).drop("text", "lang", "source").checkpoint()
    return mixing.sampled(tagged, MIX, keep=MIX_KEEP).select(
        "doc_id", *[F.col(f"_{c}").alias(c) for c in (*mixing.MARGINS, "tokens", "probability",
                                                      "sampled")])


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    model = language.fit(_table(spark, folder, "documents"))
    return language.identify(_table(spark, folder, "pages"), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = toxicity.training_labels(_table(spark, folder, "labels").filter(~held_out))
    # The labels are bounded in number.
    model = toxicity.fit(docs.join(F.broadcast(labels), "doc_id", "left"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.SCORE_AT_BAR).cast("int").alias("predicted"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    pages = _table(spark, folder, "pages")
    index = warc.write_archives(pages, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_records(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all findings."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kinds = [r.kind for r in secrets.RULES]
    base = [kinds.index(k) for k in secrets.BASE_KINDS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(F.array(*[F.lit(k) for k in kinds]), s["order"]), s["start"], s["end"])), ",")

    def count(order):
        # The function takes one argument, as Spark gives a second one the place in the array.
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("bigint")

    found = secrets.find_secrets(docs)
    return found.select(
        "doc_id", *[count(n).alias(f"n_{kinds[n]}") for n in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["order"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    definition = tokenizer_definition()
    encoded = bpe.encode(_table(spark, folder, "documents"), definition, with_decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    found = quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "lang", "junk_rate", "cutoff")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and truncated totals for every encoded length as context limit."""
    counts = bpe.token_counts(_table(spark, folder, "documents"), tokenizer_definition())
    return lengths.length_histogram(counts)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's texts, and the 5% drawn by it."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document keeps once passages of 20 words or more stay in one place only."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
