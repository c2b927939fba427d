"""Hard negatives: rows of another label that score just below an anchor's positives.

Every anchor is compared with all rows, in blocks: rows and anchors are dealt into
parts of bounded size, and each pair of parts is one group of work.  Within a group,
one-bit codes say which pairs need an exact score.  A vector is turned by a fixed
random rotation and keeps only the signs of its components, its length and its
alignment: the cosine between the turned vector and its code (Gao and Long,
"RaBitQ", SIGMOD 2024).  Counting common bits of the code and the anchor's bit planes
gives the anchor's cosine with the code; by the Cauchy-Schwarz inequality the part of
the vector that its code leaves out moves the score by a bounded amount.  So each pair
has an interval that surely holds its score, and only intervals that can matter are
scored, in whole numbers.

Rows with a NULL label or vector, or with any NULL or non-finite component, take no
part.  Shorter vectors count as filled up with zeros.  Of rows that repeat an id, the
smallest by label and vector counts.  An anchor without positives has no negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Rows and anchors in one part.
PART_ROWS = 1024
PART_ANCHORS = 4096
ANCHORS_AT_ONCE = 512
# Bits per component of a turned anchor.
PLANES = 6
# Scores below this are exact as doubles, and leave bits of a 64-bit number for a row's place.
EXACT = 2.0**47
PLACE_BITS = 16
# What single precision may add to or take from a cosine.
SLACK = 1e-3
# In place of a score.
NONE = np.iinfo(np.int64).min
ROTATION_SEED = 7


def whole_vectors(rows: DataFrame, is_anchor: Column, key: str, label: str, vector: str,
                  scale: int) -> DataFrame:
    """(id, label, v, anchor) of the rows that take part; v holds floor(scale * x)."""
    x = F.col("v")
    usable = F.forall(x, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return (rows.select(F.col(key).alias("id"), F.col(label).alias("label"),
                        F.col(vector).cast("array<double>").alias("v"), is_anchor.alias("anchor"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
            .groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
            .select("id", "row.label", F.transform("row.v", lambda c: F.floor(c * scale)).alias("v"),
                    "row.anchor"))


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(size, size)))
    return turned


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` whole numbers, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def with_codes(rows: DataFrame, width: int) -> DataFrame:
    """Add ``code``, ``size`` and ``alignment`` to rows (id, label, v, anchor)."""
    padded = -(-max(width, 1) // 64) * 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch["v"], padded) @ rotation(padded)
            size = np.linalg.norm(turned, axis=1)
            aligned = np.abs(turned).sum(axis=1) / np.maximum(size, 1e-300) / padded**0.5
            codes = np.packbits(turned > 0, axis=1)
            yield pa.record_batch(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(size), pa.array(aligned)],
                names=[*batch.schema.names, "code", "size", "alignment"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, code binary, size double, alignment double")


def intervals(anchors: np.ndarray, codes: np.ndarray, size: np.ndarray,
              alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor with each coded row."""
    padded = codes.shape[1] * 64
    turned = np.pad(anchors, ((0, 0), (0, padded - anchors.shape[1]))) @ rotation(padded)
    length = np.linalg.norm(turned, axis=1)
    turned /= np.maximum(length, 1e-300)[:, None]
    # Each component becomes one of 2^PLANES levels, written as bit planes.
    top = np.abs(turned).max(axis=1, keepdims=True)
    step = np.maximum(2 * top / (2**PLANES - 1), 1e-300)
    levels = np.rint((turned + top) / step).astype(np.int64)
    off = np.linalg.norm(turned - (levels * step - top), axis=1)[:, None]
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    common = np.zeros((len(anchors), len(codes)), np.int32)
    for p in range(PLANES):
        plane = np.packbits(levels >> p & 1, axis=1).view(np.uint64)
        for w in range(codes.shape[1]):
            common += np.left_shift(np.bitwise_count(plane[:, w, None] & codes[:, w]), p, dtype=np.int32)
    # The anchor's cosine with the code, from sums of levels where the code has ones.
    root = padded**0.5
    cosine = common * (2 * step / root).astype(np.float32)
    cosine -= ((step * levels.sum(axis=1)[:, None] - top * padded) / root).astype(np.float32)
    cosine -= (2 * top / root).astype(np.float32) * ones.astype(np.float32)
    aligned, off = alignment.astype(np.float32), off.astype(np.float32)
    rest = np.sqrt(np.maximum(1 - alignment**2, 0)).astype(np.float32)
    low, high = np.clip(cosine - off, -1, 1), np.clip(cosine + off, -1, 1)
    highest = np.where(high >= aligned, 1, aligned * high + rest * np.sqrt(1 - high * high))
    lowest = np.where(low <= -aligned, -1, aligned * low - rest * np.sqrt(1 - low * low))
    scale = (length[:, None] * size).astype(np.float32)
    return (lowest - SLACK) * scale - 1, (highest + SLACK) * scale + 1


def _ranked(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole scores of the wanted pairs from high to low, with their rows; ``NONE`` after the last.

    Rows come in order of their ids, so equal scores do as well.  Scores must fit 64 bits.
    """
    used = np.flatnonzero(wanted.any(axis=0))
    x, y = anchors.astype(float), rows[used].astype(float)
    longest = np.linalg.norm(x, axis=1).max(initial=0) * np.linalg.norm(y, axis=1).max(initial=0)
    if longest < EXACT and len(used) < 2**PLACE_BITS:
        # Score and place in one number sort fastest; a smaller place counts as more.
        last = 2**PLACE_BITS - 1
        packed = (x @ y.T).astype(np.int64) << PLACE_BITS | last - np.arange(len(used))
        packed = -np.sort(-np.where(wanted[:, used], packed, NONE + 1), axis=1)
        none = packed == NONE + 1
        return np.where(none, NONE, packed >> PLACE_BITS), used[np.where(none, 0, last - (packed & last))]
    scores = np.where(wanted[:, used], anchors @ rows[used].T, NONE)
    order = np.argsort(~scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), used[order]


def _grid(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Rows and anchors grouped so that each pair of parts meets once."""
    row_parts, anchor_parts = -(-n_rows // PART_ROWS), -(-n_anchors // PART_ANCHORS)

    def dealt(df, own, parts, other, others):
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {max(others, 1) - 1}L)"))))

    left = dealt(anchors, "anchor_part", anchor_parts, "row_part", row_parts)
    right = dealt(rows, "row_part", row_parts, "anchor_part", anchor_parts)
    keys = ["anchor_part", "row_part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


class _Block:
    """The rows of one part, in order of their ids, and their codes."""

    def __init__(self, table: pa.Table, width: int):
        table = table.combine_chunks().sort_by("id")
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _matrix(table["v"].combine_chunks(), width)
        self.codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)
        self.size, self.alignment = table["size"].to_numpy(), table["alignment"].to_numpy()

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return intervals(anchors, self.codes, self.size, self.alignment)


def _positives(width: int, k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            block = _Block(rows, width)
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.slice(start, ANCHORS_AT_ONCE).combine_chunks()
                ids, vectors = some["id"].to_numpy(), _matrix(some["v"].combine_chunks(), width)
                same = ((some["label"].to_numpy()[:, None] == block.labels)
                        & (ids[:, None] != block.ids))
                low, high = block.intervals(vectors)
                low[~same] = -np.inf
                # A row below k others for certain can't be among the first k.
                bar = np.partition(low, -k, axis=1)[:, -k, None] if low.shape[1] > k else -np.inf
                scores, at = _ranked(vectors, block.vectors, same & (high >= bar))
                a, place = np.nonzero(scores[:, :k] != NONE)
                out.append((ids[a], block.ids[at[a, place]], scores[a, place]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))

    return run


def _negatives(width: int, k: int, least: int, most: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            block = _Block(rows, width)
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.slice(start, ANCHORS_AT_ONCE).combine_chunks()
                ids, vectors = some["id"].to_numpy(), _matrix(some["v"].combine_chunks(), width)
                positives = some["positives"].to_pylist()
                bars = [[p["positive_score"] for p in row] for row in positives]
                bottom = np.array([min(least * p for p in row) for row in bars]) / 100
                top = np.array([max(most * p for p in row) for row in bars]) / 100
                low, high = block.intervals(vectors)
                wanted = ((some["label"].to_numpy()[:, None] != block.labels)
                          & (high >= bottom[:, None]) & (low <= top[:, None]))
                scores, at = _ranked(vectors, block.vectors, wanted)
                for nth in range(max(map(len, positives), default=0)):
                    has = np.flatnonzero([len(p) > nth for p in positives])
                    bar = np.array([bars[i][nth] for i in has], np.int64)
                    # The first k scores that aren't too high, unless they are too low.
                    first = (scores[has] > (most * bar // 100)[:, None]).sum(axis=1)
                    place = first[:, None] + np.arange(k)
                    inside = place < scores.shape[1]
                    place[~inside] = 0
                    held = scores[has[:, None], place] if scores.shape[1] else np.zeros(place.shape, int)
                    a, nearest = np.nonzero(inside & (held >= -(-least * bar // 100)[:, None]))
                    i, place = has[a], place[a, nearest]
                    chosen = np.array([positives[j][nth]["positive_id"] for j in i], np.int64)
                    out.append((ids[i], chosen, bar[a], block.ids[at[i, place]], scores[i, place]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id",
                                  "negative_score"), columns)))

    return run


def _first(df: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256, key: str = "vec_id",
                   label: str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best rows of the same label; each positive's negatives
    the best rows of other labels that score ``least`` to ``most`` percent of the positive.
    Ties go to the smaller id.  ``key`` is a whole number.
    """
    checkpoint_root(rows.sparkSession)
    whole = whole_vectors(rows, is_anchor, key, label, vector, scale).checkpoint()
    size = whole.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"),
                     F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width")).first()
    coded = with_codes(whole, size.width).drop("anchor").checkpoint()
    asking = whole.filter("anchor").drop("anchor")
    found = _grid(coded, asking, size.rows, size.anchors).applyInArrow(
        _positives(size.width, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(
        F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = asking.join(best, "id").checkpoint()
    near = _grid(coded, asking, size.rows, size.anchors).applyInArrow(
        _negatives(size.width, negatives, least, most),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, "
        "negative_score bigint")
    return _first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
