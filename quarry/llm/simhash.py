"""Near-duplicate groups from SimHash fingerprints.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles; texts link when their fingerprints differ in few bits.

Fingerprints are cut into ``BLOCKS`` blocks.  ``d`` differing bits spoil at most
``d`` blocks, so two linked fingerprints agree on at least ``BLOCKS - d`` of
them: joining on every choice of that many blocks misses no link.  Equal
fingerprints are merged before, and a bucket reports only enough verified links
to connect its members, never all pairs.  Buckets over ``CHUNK`` members are cut
into chunks that are compared two at a time, each pair of chunks a task's work
of its own.

NULL texts count as empty; a text without words has fingerprint zero and links
like any other.  Rows with a NULL id take the group of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import checkpoint_root

SEED = 42
BLOCKS = 6
CHUNK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) word shingles of ``text``."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes))
    return int(bits.view(">i8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, fp) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    return docs.select(F.col(key).cast("bigint").alias("id"), F.col(text)).mapInArrow(
        run, "id bigint, fp bigint")


def block_keys(fp: Column, max_bits: int) -> Column:
    """One key per choice of ``BLOCKS - max_bits`` blocks, holding their bits and the choice."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def connecting_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs within ``max_bits`` that connect all members that reach each other."""
    links, frontier, left = [], [0], np.arange(1, len(fps))
    while left.size:
        if not frontier:
            frontier, left = [int(left[0])], left[1:]
        i = frontier.pop()
        near = np.bitwise_count(fps[left] ^ fps[i]) <= max_bits
        if near.any():
            found = left[near].tolist()
            links += [(i, j) for j in found]
            frontier += found
            left = left[~near]
    return links


def _bucket_links(max_bits: int):
    """Reads rows sorted by bucket; gives the connecting links of each bucket."""
    columns = ("choice", "bits", "low", "high")

    def links_of(held: pa.Table) -> pa.RecordBatch:
        keys = np.stack([held[c].to_numpy() for c in columns])
        # Unsigned, as bits of a negative number would be counted in its absolute value.
        fps, ids = held["fp"].to_numpy().view(np.uint64), held["id"].to_numpy()
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(fps)]
        src, dst = [], []
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            for i, j in connecting_links(fps[a:b], max_bits):
                src.append(ids[a + i])
                dst.append(ids[a + j])
        return pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                               names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            # The last bucket may go on in the next batch.
            keys = np.stack([held[c].to_numpy() for c in columns])
            ended = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            if ended.size:
                yield links_of(held.slice(0, int(ended[-1]) + 1))
                held = held.slice(int(ended[-1]) + 1)
        if held is not None:
            yield links_of(held)

    return run


def find_links(members: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect every two of ``members`` (id, fp) within ``max_bits``."""
    keyed = members.select("id", "fp", F.inline(block_keys(F.col("fp"), max_bits)))
    crowded = (keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("size"))
               .filter(F.col("size") > CHUNK))
    parts = F.coalesce(F.ceil(F.col("size") / CHUNK), F.lit(1)).cast("int")
    chunk = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    spread = (keyed.join(crowded, ["choice", "bits"], "left").withColumn("parts", parts)
              .withColumn("chunk", chunk)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("choice", "bits", F.least("chunk", "other").alias("low"),
                      F.greatest("chunk", "other").alias("high"), "fp", "id"))
    bucket = ["choice", "bits", "low", "high"]
    return (spread.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInArrow(_bucket_links(max_bits), "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(key, fp, component_id) per row: the smallest id reachable over links."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, key, text, shingle).checkpoint()
    members = prints.groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    known = members.filter(F.col("id").isNotNull())
    groups = connected_components(find_links(known, max_bits), known.select("id"))
    labelled = members.join(groups, "id", "left").select("fp", "component_id")
    return prints.join(labelled, "fp").select(F.col("id").alias(key), "fp", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text",
             shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id.

    Rows that repeat an id count as one document.  Rows without an id stay.
    """
    kept = (near_duplicates(docs, key, text, shingle, max_bits)
            .filter(F.col(key) == F.col("component_id")).select(key).distinct())
    named = docs.filter(F.col(key).isNotNull()).join(kept, key, "left_semi").dropDuplicates([key])
    return named.select(docs.columns).unionByName(docs.filter(F.col(key).isNull()))
