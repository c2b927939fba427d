"""Sampling documents so that token shares meet targets for several categories.

Documents are grouped into cells by source, language and topic.  Iterative
proportional fitting scales the cells' token weights to the target share of
every source, then of every language, then of every topic, and repeats until
all three hold.  A document's sampling probability is its cell's fitted share
over the cell's present share, scaled so that the sample is the largest one that
meets the targets without repeating a document.

A rare category must not shrink the whole sample.  The sample holds at least the
share ``keep`` of all tokens: no category's target exceeds what its own tokens can
supply at that size, and the others take up the rest.  Cells that run short all the
same are sampled whole, and the other cells fill their place.  Above that size, cells
may run short by SHORT of the sample, so that a few stray documents change little.

Whether a document is sampled depends only on a hash of its id and the seed, so
a repeated computation selects the same documents and repeated rows stay
together.  NULL categories form a category of their own.  Texts without words
carry no tokens and are sampled at their cell's rate.

All steps are DataFrame functions.  Only the table of cells is iterated on; it
has one row for each combination of categories that occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

# Topic of a text: that whose words it holds most often, the first on a tie.
TOPICS = {
    "legal": ("license", "licensed", "copyright", "rights", "reserved", "warranty"),
    "accounts": ("password", "account", "email", "login", "token", "phone"),
    "shopping": ("price", "order", "buy", "cart", "shipping", "sale"),
}
NO_TOPIC = "general"
UNKNOWN = "unknown"
MARGINS = ("source", "lang", "topic")
ROUNDS = 12
TOLERANCE = 1e-3
# Least share of the tokens that a sample holds, unless the caller names another.
KEEP = 0.2
# Share of the sample by which rare cells may miss their targets for a larger sample.
SHORT = 0.002


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The topic with most of its words in ``text``; NO_TOPIC if there is none."""
    counts = [F.regexp_count(text, F.lit(rf"(?i)\b(?:{'|'.join(w)})\b")) for w in topics.values()]
    most = F.greatest(*counts, F.lit(0))
    chosen = F.when(most == 0, F.lit(NO_TOPIC))
    for name, count in zip(topics, counts):
        chosen = chosen.when(count == most, F.lit(name))
    return chosen


def with_categories(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_source``, ``_lang``, ``_topic`` and ``_tokens`` (words) to ``docs``."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumn("_source", F.coalesce("source", F.lit(UNKNOWN)))
            .withColumn("_lang", F.coalesce("lang", F.lit(UNKNOWN)))
            .withColumn("_topic", topic_of(body))
            .withColumn("_tokens", F.regexp_count(body, F.lit(r"\S+")).cast("bigint")))


def whole_table():
    """The window of all rows."""
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def within_supply(rows: DataFrame, wanted: str, supply: str) -> DataFrame:
    """``wanted`` in proportion, but at most ``supply``, so that all rows add up to 1.

    The rows that want most for their supply run short first.  What they lack goes
    to the others: these share one factor, the largest that the sums below give.
    """
    order = Window.orderBy(F.desc_nulls_last(F.try_divide(wanted, supply)), wanted)
    used = F.coalesce(F.sum(supply).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum(wanted).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (rows.withColumn("_factor", F.try_divide(1 - used, others))
            .withColumn("_factor", F.max("_factor").over(whole_table()))
            .withColumn(wanted, F.least(F.col(wanted) * F.col("_factor"), F.col(supply)))
            .drop("_factor"))


def tempered_targets(cells: DataFrame, margin: str, power: float, keep: float = KEEP) -> DataFrame:
    """(margin, target): present token shares raised to ``power``, which lifts rare categories.

    No target exceeds the category's supply for a sample of the share ``keep``.
    """
    present = (cells.groupBy(margin).agg(F.sum("tokens").alias("t")).filter(F.col("t") > 0)
               .withColumn("supply", F.col("t") / F.sum("t").over(whole_table()) / keep)
               .withColumn("target", F.pow("t", F.lit(power))))
    return within_supply(present, "target", "supply").select(margin, "target")


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``share`` to ``cells``: token shares fitted to the targets of every margin.

    Categories without a target get no share, and targets of absent categories
    are spread over the present ones.
    """
    fitted = cells
    for margin, target in targets.items():
        fitted = (fitted.join(target.select(margin, F.col("target").alias(f"t_{margin}")),
                              margin, "left").fillna(0.0, [f"t_{margin}"]))
    fitted = fitted.withColumn("share", F.col("tokens").cast("double")).checkpoint()
    for _ in range(ROUNDS):
        before = F.col("share")
        step = fitted.withColumn("_before", before)
        for margin in targets:
            held = F.sum("share").over(Window.partitionBy(margin))
            step = step.withColumn("share", F.when(held > 0, F.col("share") * F.col(f"t_{margin}") / held)
                                   .otherwise(F.lit(0.0)))
        fitted = step.checkpoint()
        moved = fitted.agg(F.max(F.abs(F.col("share") - F.col("_before")) / F.col("share"))).first()[0]
        fitted = fitted.drop("_before")
        if moved is None or moved < TOLERANCE:
            break
    return fitted.withColumn("share", F.col("share") / F.sum("share").over(whole_table()))


def sample_rates(tagged: DataFrame, powers: dict[str, float], keep: float = KEEP) -> DataFrame:
    """(source, lang, topic, tokens, share, probability) of every cell of ``with_categories``."""
    checkpoint_root(tagged.sparkSession)
    cells = (tagged.groupBy(*[F.col(f"_{m}").alias(m) for m in MARGINS])
             .agg(F.sum("_tokens").alias("tokens")).checkpoint())
    fitted = rake(cells, {m: tempered_targets(cells, m, p, keep) for m, p in powers.items()})
    # Cells by how soon they run short: with the first of them used up, a sample of
    # tokens / (share - SHORT) lacks SHORT of its tokens.
    first = (Window.orderBy(F.desc_nulls_last(F.try_divide("share", "tokens")), *MARGINS)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lacking = F.sum("share").over(first) - SHORT
    total = F.sum("tokens").over(whole_table())
    sized = (fitted.withColumn("_size", F.when(lacking > 0, F.try_divide(F.sum("tokens").over(first), lacking)))
             .withColumn("_size", F.greatest(keep * total, F.least(total, F.min("_size").over(whole_table()))))
             .withColumn("_supply", F.try_divide("tokens", "_size")))
    return (within_supply(sized, "share", "_supply")
            .select(*MARGINS, "tokens", "share", F.coalesce(
                F.try_divide("share", "_supply"), F.lit(1.0)).alias("probability"))
            .checkpoint())


def with_sampling(docs: DataFrame, powers: dict[str, float], seed: int = 0, key: str = "doc_id",
                  text: str = "text", keep: float = KEEP) -> DataFrame:
    """``docs`` with ``_source``, ``_lang``, ``_topic``, ``_tokens``, ``_probability``, ``_sampled``."""
    return sampled(with_categories(docs, text), powers, seed, key, keep)


def sampled(tagged: DataFrame, powers: dict[str, float], seed: int = 0,
            key: str = "doc_id", keep: float = KEEP) -> DataFrame:
    """``_probability`` and ``_sampled`` added to rows that have their categories."""
    rates = sample_rates(tagged, powers, keep).select(
        *[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("probability").alias("_probability"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    return (tagged.join(rates, [f"_{m}" for m in MARGINS])
            .withColumn("_sampled", place < F.col("_probability")))
