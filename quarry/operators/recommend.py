"""Item-item collaborative filtering over (user, item, rating) rows.

Similarity is cosine over co-raters only: for items i < j, every pair of
one user's rows on i and j contributes ``x = rating_i`` and ``y = rating_j``,
and ``score = sum(xy) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))`` over those
contributions alone (not whole-item norms, no mean-centring).  Duplicate
rows contribute once per copy.

Rows are first reduced to per-(user, item) statistics, which give exactly
the same sums (see ``item_stats``); the all-pairs form then pairs
the rows of each user, and its output grows with the square of a user's distinct items.
A heavy user's items are cut into blocks, and each pair of blocks is taken on
its own (see ``user_item_pairs``).  Questions about one item avoid all this: one
side is first restricted to the item, so the join is linear in its raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import guarded_cosine
from quarry.operators.ordering import top_k, top_k_per_group
from quarry.session import checkpoint_root

# Distinct items of a user that are paired in one piece.
BLOCK_ITEMS = 256
# Rows that are summed or paired in one task, and ratings whose votes are counted in one.
PAIRED_ROWS = 500_000
PART_RATINGS = 150_000
# Pairs of items, one for each user who rated both, that are formed or merged in one task.
MERGED_PAIRS = 1_500_000
# Users with many items that are sent to every task; more of them are joined by a shuffle.
MOST_BROADCAST = 500_000
# Co-raters at which a similarity counts half; fewer count for less.
SHRINKAGE = 50

# Ranking for similar items: score rounded to six places (so 1 and
# 0.9999999999999998 tie), then support, then the item id.
def similar_order(item_col: str) -> list:
    return [F.desc(F.round("score", 6)), F.desc("num_pairs"), F.asc(item_col)]


def rated(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
          rating: str = "rating") -> DataFrame:
    """Rows with a rating, reduced to the three columns the similarity uses."""
    return (ratings.filter(F.col(rating).isNotNull())
            .select(F.col(user).alias("user_id"), F.col(item).alias("item"),
                    F.col(rating).alias("rating")))


def parts_for(saved: DataFrame, rows: int) -> int:
    """Partitions that take about ``rows`` rows of a table each, so that tasks don't grow with it."""
    usual = int(saved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-saved.count() // rows))


def item_stats(r: DataFrame, keys: tuple[str, ...] = ("user_id", "item"),
               parts: int | None = None) -> DataFrame:
    """Per ``keys``: row count ``c``, rating sum ``s`` and sum of squares ``q``.

    Every sum the similarity needs is bilinear in a user's rows on the two
    items, so for items i and j one user contributes ``s_i * s_j`` to
    sum(xy), ``q_i * c_j`` to sum(x^2), ``c_i * q_j`` to sum(y^2) and
    ``c_i * c_j`` pairs.  Joining these per-(user, item) rows instead of
    raw rows gives the same totals, while a user's pair count is bounded by
    the square of their distinct items, however often rows repeat.

    Few rows repeat, so sums formed before the shuffle would only hold all keys of a task's
    files in memory.  The rows are dealt over ``parts`` partitions first, which by default
    follow their number (this counts them).
    """
    parts = parts_for(r, PAIRED_ROWS) if parts is None else parts
    return r.repartition(parts, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("q"))


def _contribution(a: str, b: str) -> list:
    return [(F.col(f"{a}.s") * F.col(f"{b}.s")).alias("xy"),
            (F.col(f"{a}.q") * F.col(f"{b}.c")).alias("xx"),
            (F.col(f"{a}.c") * F.col(f"{b}.q")).alias("yy"),
            (F.col(f"{a}.c") * F.col(f"{b}.c")).alias("n")]


def _score(contributions: DataFrame, keys: list[str]) -> DataFrame:
    sums = contributions.groupBy(*keys).agg(
        F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.sum("yy").alias("yy"),
        F.sum("n").alias("num_pairs"))
    return sums.select(*keys, guarded_cosine("xy", "xx", "yy").alias("score"), "num_pairs")


def user_item_pairs(st: DataFrame, least_parts: int = 1) -> DataFrame:
    """Rows of one user on two items, as ``a`` (smaller item) and ``b``, from a saved table.

    The items of users with more than ``BLOCK_ITEMS`` are cut into blocks of about that
    many, and a pair meets under the key (user, its two blocks, smaller first).  The key spreads
    a heavy user's pairs over many tasks.  Tasks take ``PAIRED_ROWS`` rows each, or fewer to make
    ``least_parts`` tasks: with those of ``merging_parts``, the sums that a task forms are bounded
    too, however many items users have.  ``part`` is the task's number: what is grouped by it stays there.
    """
    heavy = (st.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).cast("int").alias("blocks"))
             .filter("blocks > 1").checkpoint())
    if heavy.count() <= MOST_BROADCAST:
        heavy = F.broadcast(heavy)
    blocks = F.coalesce("blocks", F.lit(1))
    parts = max(least_parts, parts_for(st, PAIRED_ROWS))
    piece = ["part", "user_id", "low", "high"]
    cut = (st.filter("user_id IS NOT NULL AND item IS NOT NULL").join(heavy, "user_id", "left")
           .withColumn("block", F.pmod(F.xxhash64("item"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .withColumn("part", F.pmod(F.xxhash64("user_id", "low", "high"), F.lit(parts)).cast("int"))
           .drop("blocks", "other").repartitionById(parts, "part"))
    # Lists instead of a join, as a join would deal the rows out by all of its keys.
    lists = cut.groupBy(*piece).agg(F.collect_list(F.struct(
        "block", *[c for c in st.columns if c != "user_id"])).alias("rows"))
    partners = F.filter("rows", lambda b: (b["item"] > F.col("a.item"))
                        & (b["block"] + F.col("a.block") == F.col("low") + F.col("high")))
    return (lists.select(*piece, "rows", F.explode("rows").alias("a"))
            .select("part", "user_id", "a", F.explode(partners).alias("b")))


def merging_parts(st: DataFrame) -> int:
    """Partitions that form, or merge the sums of, about ``MERGED_PAIRS`` pairs of ``user_item_pairs`` each."""
    n = F.col("n").cast("double")
    pairs = (st.filter("user_id IS NOT NULL AND item IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.sum(n * (n - 1) / 2)).first()[0] or 0)
    usual = int(st.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, int(pairs // MERGED_PAIRS) + 1)


def partial_sums(pairs: DataFrame, parts: int, terms: list, *by: str) -> DataFrame:
    """Sums of ``terms`` over the pairs of each task, with all rows of two items in one partition.

    Columns: item1, item2, ``by`` and the terms.  Grouping the result by the items moves no row.
    """
    named = pairs.select("part", F.col("a.item").alias("item1"), F.col("b.item").alias("item2"), *by, *terms)
    keys = named.columns[:len(named.columns) - len(terms)]
    sums = [F.sum(c).alias(c) for c in named.columns[len(keys):]]
    return named.groupBy(*keys).agg(*sums).drop("part").repartition(parts, "item1", "item2")


def well_supported(st: DataFrame, min_pairs: float) -> DataFrame:
    """``st`` without the items that can't have more than ``min_pairs`` pairs with any other.

    A user adds to the pairs of two items their rows on the one times those on the other, so
    an item's support is at most the sum, over its raters, of their rows on it times the most
    rows they have on any item.  In a long-tailed catalogue this drops most items before they
    are paired.
    """
    most = st.groupBy("user_id").agg(F.max("c").alias("most"))
    able = (st.join(most, "user_id").groupBy("item").agg(F.sum(F.col("c") * F.col("most")).alias("bound"))
            .filter(F.col("bound") > min_pairs))
    return st.join(able, "item", "left_semi")


def co_rating_pairs(r: DataFrame, min_pairs: float = 0) -> DataFrame:
    """Contribution sums of item pairs (smaller item first), over some of the users in each row.

    Complete for all pairs with a support above ``min_pairs``.
    """
    checkpoint_root(r.sparkSession)
    st = item_stats(r).checkpoint(eager=True)
    if min_pairs > 0:
        st = well_supported(st, min_pairs).checkpoint(eager=True)
    parts = merging_parts(st)
    return partial_sums(user_item_pairs(st, parts), parts, _contribution("a", "b"))


def pair_similarity(ratings: DataFrame, min_pairs: float = 0, **cols) -> DataFrame:
    """``(item1, item2, score, num_pairs)``, item1 < item2, of every pair with enough support."""
    scored = _score(co_rating_pairs(rated(ratings, **cols), min_pairs), ["item1", "item2"])
    return scored.filter(F.col("num_pairs") > min_pairs)


def item_similarity(ratings: DataFrame, item: int, **cols) -> DataFrame:
    """``(other, score, num_pairs)`` of every item co-rated with ``item``.

    Equal to the rows of ``pair_similarity`` that contain ``item`` (the score
    is symmetric in x and y), computed from that item's raters only.
    """
    st = item_stats(rated(ratings, **cols))
    mine = st.filter(F.col("item") == item).alias("a")
    others = st.filter(F.col("item") != item).alias("b")
    joined = mine.join(others, F.col("a.user_id") == F.col("b.user_id"))
    return _score(joined.select(F.col("b.item").alias("other"), *_contribution("a", "b")),
                  ["other"])


def similar_items(ratings: DataFrame, item: int, min_score: float = 0.97,
                  min_pairs: int = 50, k: int = 10, **cols) -> DataFrame:
    """Top ``k`` items most similar to ``item`` above both strict thresholds."""
    sims = item_similarity(ratings, item, **cols)
    good = sims.filter((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    best = top_k(good, similar_order("other"), k)
    return best.select(F.col("other").alias("item"), "score", "num_pairs", "position")


def both_directions(pairs: DataFrame, left: str, right: str, *keep: str) -> DataFrame:
    """Each ``(item1, item2)`` row as ``(left=item1, right=item2)`` and ``(left=item2, right=item1)``.

    One pass with ``explode``; a union of the table with its mirror would
    plan (and run) everything upstream of it twice.
    """
    sides = F.array(
        F.struct(F.col("item1").alias(left), F.col("item2").alias(right)),
        F.struct(F.col("item2").alias(left), F.col("item1").alias(right)))
    return (pairs.select(F.explode(sides).alias("__side"), *keep)
            .select(f"__side.{left}", f"__side.{right}", *keep))


def similar_items_all(pairs: DataFrame, min_score: float = 0.97, min_pairs: int = 50,
                      k: int = 10) -> DataFrame:
    """Top ``k`` similar items of every item, from a pair table.

    A qualifying pair appears once from each side.  The per-item limit is
    applied partially before the shuffle, so a popular item ships at most
    ``k`` rows per partition.
    """
    good = pairs.filter((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    both = both_directions(good, "item", "similar", "score", "num_pairs")
    return top_k_per_group(both, ["item"], similar_order("similar"), k)


def latest_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                   rating: str = "rating", time: str = "rated_at") -> DataFrame:
    """One row per (user, item): the most recent non-NULL rating.

    Of ratings given at the same time the largest counts.
    """
    newest = F.max(F.struct(F.col(time), F.col(rating).alias("rating")))
    return (ratings.filter(F.col(rating).isNotNull())
            .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item"))
            .agg(newest.alias("newest")).select("user_id", "item", "newest.rating"))


def item_neighbours(pairs: DataFrame, neighbours: int = 20, min_score: float = 0.0,
                    min_pairs: int = 2) -> DataFrame:
    """``(item, cand, weight)``: each item's ``neighbours`` most similar items.

    Only pairs with score above ``min_score`` and more than ``min_pairs``
    co-raters qualify.  The weight is the score times ``n / (n + SHRINKAGE)`` for
    ``n`` co-raters, so a match of a few users counts little; ties, to nine
    places, go to the smaller id.
    The per-item limit is applied in each partition before the shuffle.
    """
    good = pairs.filter((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    weight = F.round(F.col("score") * F.col("num_pairs") / (F.col("num_pairs") + SHRINKAGE), 9)
    both = both_directions(good.withColumn("weight", weight), "item", "cand", "weight")
    order = [F.desc("weight"), F.asc("cand")]
    return top_k_per_group(both, ["item"], order, neighbours, name="__n").select(
        "item", "cand", "weight")


def recommend_for_users(ratings: DataFrame, pairs: DataFrame, k: int = 10,
                        neighbours: int = 20, min_score: float = 0.0,
                        min_pairs: int = 2) -> DataFrame:
    """Top ``k`` unseen items per user by item-based k-nearest-neighbour scoring.

    Each item's neighbourhood is its ``neighbours`` most similar items
    (``item_neighbours``), as in item-based top-N recommendation
    (Deshpande and Karypis, ACM TOIS 2004).  An unseen item j is scored by
    the sum of weight times latest rating over the user's items whose
    neighbourhood contains j, so evidence adds up: many good matches beat a
    single perfect one.  ``support`` counts those items.  The work is at most
    ``neighbours`` votes per (user, item) rating, whatever the popularity of
    the items.

    The votes of a user are counted where the user's ratings lie: users are dealt
    over parts, and each part gets the neighbourhoods of the items rated in it, once.
    So no vote is moved, which would take up to ``neighbours`` rows per rating.  A seen
    item marks itself in the same aggregation instead of being removed with a join.
    """
    seen = latest_ratings(ratings).checkpoint(eager=True)
    parts = parts_for(seen, PART_RATINGS)
    seen = seen.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)))
    links = (item_neighbours(pairs, neighbours, min_score, min_pairs).groupBy("item")
             .agg(F.collect_list(F.struct("cand", "weight")).alias("near")))
    near = seen.select("part", "item").distinct().join(links, "item")
    # A window looks up the neighbourhoods, as a join would deal the rows out by item once more.
    ahead = Window.partitionBy("part", "item").orderBy(F.col("near").isNull())
    dealt = (seen.withColumn("rated", F.lit(True)).unionByName(near, allowMissingColumns=True)
             .repartition(parts, "part")
             .withColumn("near", F.first("near", ignorenulls=True).over(ahead)).filter("rated"))
    itself = F.array(F.struct(F.col("item").alias("cand"), F.lit(None).cast("double").alias("weight")))
    votes = dealt.select("part", "user_id", "rating", F.inline(
        F.concat(itself, F.coalesce("near", F.array().cast("array<struct<cand:bigint,weight:double>>")))))
    scored = (votes.groupBy("part", "user_id", "cand")
              .agg(F.round(F.sum(F.col("weight") * F.col("rating")), 6).alias("predicted"),
                   F.count("weight").alias("support"), F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") == F.col("support")).drop("rows"))
    order = [F.desc("predicted"), F.desc("support"), F.asc("cand")]
    return top_k_per_group(scored, ["part", "user_id"], order, k, name="rank").drop("part")


def bought_together(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Rules (item_id, also_item_id, customers, confidence, lift) of items the same customers buy.

    At least ``min_share`` of all customers must have bought both items, and more than chance
    would have it.  Rows with negative amounts are refunds and don't count.  An item with too
    few buyers is in no rule, so it is left out before items are paired.
    """
    checkpoint_root(purchases.sparkSession)
    bought = (purchases.filter(F.col("amount").isNull() | (F.col("amount") >= 0))
              .select(F.col("customer_id").alias("user_id"), F.col("item_id").alias("item"))
              .distinct().checkpoint())
    everyone = bought.select("user_id").distinct().count()
    share = F.lit(float(max(everyone, 1)))
    buyers = (bought.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
              .filter(F.col("buyers") / share >= min_share))
    able = bought.join(buyers, "item", "left_semi").checkpoint()
    parts = merging_parts(able)
    pairs = (partial_sums(user_item_pairs(able, parts), parts, [F.lit(1).alias("customers")])
             .groupBy("item1", "item2").agg(F.sum("customers").alias("customers"))
             .filter(F.col("customers") / share >= min_share))
    rules = (both_directions(pairs, "item_id", "also_item_id", "customers")
             .join(buyers.select(F.col("item").alias("item_id"), F.col("buyers").alias("own")), "item_id")
             .join(buyers.select(F.col("item").alias("also_item_id"), F.col("buyers").alias("other")),
                   "also_item_id"))
    # In whole numbers, as quotients could round to equal values.
    whole = "decimal(19,0)"
    lifted = (F.col("customers").cast(whole) * F.lit(everyone).cast(whole)
              > F.col("own").cast(whole) * F.col("other").cast(whole))
    confidence = F.col("customers") / F.col("own")
    return rules.filter(lifted).select("item_id", "also_item_id", "customers", confidence.alias("confidence"),
                                       (confidence / (F.col("other") / share)).alias("lift"))
