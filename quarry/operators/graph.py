"""Graph operators over adjacency lines: ``<vertex> <neighbour> <neighbour> ...``.

A vertex may span many lines (hub vertices do), so everything keyed by
vertex is computed with aggregations that combine partial results before
the shuffle.  Iterative searches move only the frontier, keep the links
persisted once, and save their state with a reliable checkpoint at every
level so that a lost executor costs one level, not the whole search.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, fresh_folder


def adjacency_pieces(c="value") -> Column:
    """Non-empty pieces of a line split at runs of spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, " +"), lambda t: t != "")


def parse_adjacency_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per non-blank line: ``src`` and the ``neighbors`` array of its tokens."""
    pieces = lines.select(adjacency_pieces(col).alias("__p")).filter(F.size("__p") > 0)
    return pieces.select(
        F.get("__p", 0).try_cast("bigint").alias("src"),
        F.transform(F.slice("__p", 2, F.greatest(F.size("__p") - 1, F.lit(0))),
                    lambda t: t.try_cast("bigint")).alias("neighbors"))


def edge_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """The directed edge multiset: one ``(src, dst)`` row per neighbour token."""
    parsed = parse_adjacency_lines(lines, col)
    return parsed.select("src", F.explode("neighbors").alias("dst"))


def edge_multiset(lines: DataFrame, col: str = "value") -> DataFrame:
    """Distinct directed edges with ``n``, their number of tokens."""
    return edge_tokens(lines, col).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def vertex_degrees(lines: DataFrame, col: str = "value") -> DataFrame:
    """Edge tokens of every vertex that starts a line, zero included.

    Each line contributes its token count, so no explode and no join is
    needed, and a vertex spanning many lines is combined map-side.
    """
    parsed = parse_adjacency_lines(lines, col)
    return (parsed.groupBy(F.col("src").alias("id"))
            .agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree")))


def neighbor_lists(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line-starting vertex with the sorted array of its distinct neighbours.

    Pairs are made distinct first (a shuffle on both ids, which spreads a
    hub's edges), then collected per vertex.  The array of a hub is one
    output value and has to be built in one place.
    """
    parsed = parse_adjacency_lines(lines, col)
    starts = parsed.select(F.col("src").alias("id")).distinct()
    pairs = (parsed.select(F.col("src").alias("id"), F.explode("neighbors").alias("dst"))
             .distinct())
    lists = pairs.groupBy("id").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    return (starts.join(lists, "id", "left")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>"))
                    .alias("neighbors")))


# A vertex's links are dealt over parts of about this many, so that those of a hub lie
# in several partitions.
PART_LINKS = 100_000


def _parts(links: Column) -> Column:
    """The number of parts of a vertex with so many links; 0 without links."""
    return F.ceil(links / PART_LINKS).cast("int")


def saved_links(edges: DataFrame) -> DataFrame:
    """Distinct links (src, part, dst, dst_parts) as a table bucketed by source and part.

    ``dst_parts`` is the number of parts that hold the target's own links.  As the table keeps
    its partitioning, a search joins it level after level without moving a link.
    """
    spark = edges.sparkSession
    links = (edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")
             .distinct().checkpoint())
    parts = links.groupBy(F.col("src").alias("id")).agg(_parts(F.count(F.lit(1))).alias("parts"))
    own = parts.select(F.col("id").alias("src"), F.col("parts").alias("src_parts"))
    onward = parts.select(F.col("id").alias("dst"), F.col("parts").alias("dst_parts"))
    dealt = (links.join(own, "src").join(onward, "dst", "left")
             .select("src", F.pmod(F.xxhash64("dst"), F.col("src_parts")).cast("int").alias("part"),
                     "dst", F.coalesce("dst_parts", F.lit(0)).alias("dst_parts")))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"links_{uuid.uuid4().hex}"
    (dealt.repartition(buckets, "src", "part").write.bucketBy(buckets, "src", "part")
     .option("path", fresh_folder(spark, "links")).saveAsTable(name))
    return spark.table(name)


def _asked(vertices: DataFrame, *columns: str) -> DataFrame:
    """A row of ``vertices`` (id, parts) for every part of their links, to be hashed in joins."""
    return (vertices.filter("parts > 0").select(
        F.col("id").alias("src"), *columns, F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
        .hint("shuffle_hash"))


def expand(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """(id, parts) of the targets of the frontier's links; only the frontier is shuffled."""
    return (links.join(_asked(frontier), ["src", "part"])
            .select(F.col("dst").alias("id"), F.col("dst_parts").alias("parts")).distinct())


def _first_level(links: DataFrame, source: int) -> DataFrame:
    """The source itself, with the number of parts of its links."""
    return links.filter(F.col("src") == source).agg(
        F.lit(source).cast("bigint").alias("id"), F.coalesce(F.max("part") + 1, F.lit(0)).alias("parts"),
        F.lit(0).alias("distance")).checkpoint()


class Search:
    """Breadth-first search from one vertex, a level at a time.

    ``levels[d]`` holds (id, parts, distance) of the vertices ``d`` hops away and ``visited``
    those of all levels.  Each level is checkpointed when it is found, so a lost executor
    costs at most the level in progress.
    """

    # Levels after which the visited set is saved as one table again.
    CONSOLIDATE_EVERY = 8

    def __init__(self, links: DataFrame, source: int):
        self.links = links
        self.visited = _first_level(links, source)
        self.levels, self.size = [self.visited], 1

    def advance(self) -> bool:
        """Find the next level; false if there is none."""
        depth = len(self.levels)
        fresh = (expand(self.levels[-1], self.links).join(self.visited.select("id"), "id", "left_anti")
                 .withColumn("distance", F.lit(depth)).checkpoint())
        self.size = fresh.count()
        if self.size:
            self.levels.append(fresh)
            self.visited = self.visited.unionByName(fresh)
            if depth % self.CONSOLIDATE_EVERY == 0:
                self.visited = self.visited.checkpoint()
        return self.size > 0


def bfs_levels(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """(id, distance) of every vertex within ``max_depth`` hops along edges as written."""
    checkpoint_root(edges.sparkSession)
    search = Search(saved_links(edges), source)
    while len(search.levels) <= max_depth and search.advance():
        pass
    return search.visited.select("id", "distance")


def last_steps(edges: DataFrame, source: int, target: int,
               max_depth: int = 10) -> tuple[int, DataFrame] | None:
    """Hops from ``source`` to another vertex, and the vertices (id) just before it on shortest paths.

    Searches from both ends, always on from the end whose last level is smaller, until the two
    searches meet; that expands far fewer vertices than one search over the whole distance.
    None if the target is further than ``max_depth``.
    """
    checkpoint_root(edges.sparkSession)
    links = saved_links(edges)
    ahead = Search(links, source)
    back = Search(saved_links(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), target)
    going = back.advance()
    while going:
        hops = len(ahead.levels) + len(back.levels) - 2
        met = ahead.levels[-1].join(back.levels[-1].select("id"), "id", "left_semi")
        if hops <= max_depth and not met.isEmpty():
            # From where they met, go on within the levels around the target.
            for level in back.levels[-2:0:-1]:
                met = expand(met, links).join(level.select("id"), "id", "left_semi").checkpoint()
            return hops, met.select("id")
        going = hops < max_depth and min(ahead, back, key=lambda s: s.size).advance()
    return None


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and two combinations of their hashes."""
    digest = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(20,0)")),
                           F.bit_xor(digest)).first())


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Component of every vertex, with links taken as undirected.

    ``component_id`` is the smallest id in the component.  Uses the
    alternating large-star / small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converge in O(log^2 n) rounds whatever the diameter; each round is a
    few aggregations and joins, and the edge set is checkpointed after
    every round, so lineage never spans more than one round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (edges.filter(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
         .distinct().checkpoint(eager=True))
    before = _digest(e)
    while True:
        # Large star: every neighbour larger than u links to the smallest id around u.
        sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (sym.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        # Small star: u and its smaller neighbours all link to the smallest of them.
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low2 = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(low2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low2.select("u", F.col("m").alias("v")))
                 .filter(F.col("u") != F.col("v"))
                 .distinct().checkpoint(eager=True))
        e, after = small, _digest(small)
        if after == before:
            break
        before = after
    pointers = (e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
                .groupBy("u").agg(F.min("v").alias("m")))
    return (vertices.select("id").distinct()
            .join(pointers, vertices["id"] == pointers["u"], "left")
            .select("id", F.least(F.col("id"), F.coalesce("m", F.col("id")))
                    .alias("component_id")))


def clustering(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, neighbors, triangles, clustering) of every vertex, with links taken as undirected.

    ``clustering`` is the share of a vertex's pairs of neighbours that are linked.  Every link
    points from the vertex with fewer neighbours to that with more.  Then no vertex, hubs
    included, points to more than the square root of twice the number of links, and each
    triangle is found once, from its vertex with the fewest neighbours.
    """
    checkpoint_root(edges.sparkSession)
    ends = F.array("src", "dst")
    links = (edges.filter("src <> dst").select(F.array_min(ends).alias("u"), F.array_max(ends).alias("v"))
             .distinct().checkpoint())
    degrees = (links.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id")
               .agg(F.count(F.lit(1)).alias("neighbors")).checkpoint())
    low, high = (degrees.select(F.col("id").alias(c), F.struct("neighbors", "id").alias(f"rank_{c}"))
                 for c in ("u", "v"))
    ranked = links.join(low, "u").join(high, "v").select(
        F.least("rank_u", "rank_v").alias("few"), F.greatest("rank_u", "rank_v").alias("many"))
    pointed = ranked.select(F.col("few.id").alias("src"), F.col("many").alias("dst")).checkpoint()
    x, y = pointed.alias("x"), pointed.alias("y")
    open_ = x.join(y, (F.col("x.src") == F.col("y.src")) & (F.col("x.dst") < F.col("y.dst"))).select(
        F.col("x.src").alias("first"), F.col("x.dst.id").alias("second"), F.col("y.dst.id").alias("third"))
    closing = pointed.select(F.col("src").alias("second"), F.col("dst.id").alias("third"))
    triangles = (open_.join(closing, ["second", "third"], "left_semi")
                 .select(F.explode(F.array("first", "second", "third")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    n, t = F.coalesce("neighbors", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return (vertices.select("id").distinct().join(degrees, "id", "left").join(triangles, "id", "left")
            .select("id", n.alias("neighbors"), t.alias("triangles"),
                    F.when(n > 1, t / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering")))


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85,
             tolerance: float = 5e-5, max_rounds: int = 200) -> DataFrame:
    """``(id, rank)`` of every vertex; the ranks sum to 1.

    Links to the vertex itself and repeated links don't count.  Vertices without
    links give their rank to all vertices alike.  Rounds go on until no rank
    moves by more than ``tolerance`` of its value; each round's ranks are
    checkpointed.

    Where ranks settle slowly, as in graphs whose links go both ways, rounds also look at the
    ranks before the last (Chebyshev iteration), which takes about a third of the rounds.  If that
    makes ranks move more instead, plain rounds go on from there.
    """
    checkpoint_root(edges.sparkSession)
    links = saved_links(edges.filter(F.col("src") != F.col("dst")))
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    known = vertices.select("id").distinct().join(out, "id", "left").checkpoint()
    size, linking = known.agg(F.count(F.lit(1)), F.count("out")).first()
    even = F.lit(1.0 / max(size, 1))
    if size == 0 or max_rounds < 1:
        return known.select("id", even.alias("rank"))
    ranks = known.select("id", "out", even.alias("rank"), even.alias("before"))
    loose = loose_before = 1 - linking / size
    weight, fast, previous, least = 1.0, None, float("inf"), float("inf")
    for done in range(1, max_rounds + 1):
        shared = (1 - damping + damping * loose) / size
        giving = ranks.select("id", _parts(F.col("out")).alias("parts"),
                              (F.col("rank") / F.col("out")).alias("gain"))
        gains = links.join(_asked(giving, "gain"), ["src", "part"]).select(F.col("dst").alias("id"), "gain")
        summed = (gains.unionByName(ranks, True).groupBy("id")
                  .agg(F.sum("gain").alias("gain"), *[F.max(c).alias(c) for c in ("out", "rank", "before")]))
        following = summed.withColumn(
            "next", F.lit(shared) + damping * F.coalesce("gain", F.lit(0.0))).drop("gain").checkpoint()
        moved, loose_next = following.agg(
            F.max(F.abs(F.col("next") - F.col("rank")) / F.abs("next")),
            F.sum(F.when(F.col("out").isNull(), F.col("next")))).first()
        if moved <= tolerance:
            break
        if fast is None and done > 5 and moved > 0.8 * previous:
            fast = True
        elif fast:
            fast = moved <= 5 * least
            weight = 1 / (1 - damping ** 2 * (0.5 if weight == 1 else weight / 4)) if fast else 1.0
        previous = moved
        least = min(least, moved) if fast else moved
        ranks = following.select(
            "id", "out", (F.col("before") + weight * (F.col("next") - F.col("before"))).alias("rank"),
            F.col("rank").alias("before"))
        loose, loose_before = loose_before + weight * ((loose_next or 0.0) - loose_before), loose
    return following.select("id", F.col("next").alias("rank"))
