"""Jobs over the co-appearance graph (``hero_links``) and its names (``hero_names``).

``hero_links`` holds adjacency lines: a vertex id followed by the ids it
co-appears with.  ``hero_names`` maps ids to display names; names are
copied unchanged and a vertex without a name gets NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.ordering import top_k
from quarry.session import fresh_folder
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The adjacency file as lines of text."""
    return read_table(spark, folder, "hero_links").select("value")


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hero_names").select(
        F.col("hero_id").alias("id"), "name")


def parse_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges with their number of tokens ``n``."""
    return graph.edge_multiset(_lines(spark, folder))


def hero_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edge tokens of every line-starting vertex, zero included."""
    return graph.vertex_degrees(_lines(spark, folder))


def most_popular_hero(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex with the most edge tokens (smallest id on ties), with its name."""
    best = top_k(hero_degrees(spark, folder), [F.desc("degree"), F.asc("id")], 1)
    return best.join(_names(spark, folder), "id", "left").select("id", "name", "degree")


def least_connected_heroes(spark: SparkSession, folder: str) -> DataFrame:
    """Every named vertex whose degree equals the smallest degree in the graph."""
    degrees = hero_degrees(spark, folder)
    lowest = degrees.agg(F.min("degree").alias("degree"))
    at_min = degrees.join(F.broadcast(lowest), "degree", "left_semi")
    return at_min.join(_names(spark, folder), "id").select("id", "name", "degree")


def hero_neighbors(spark: SparkSession, folder: str, vertex: int = 20,
                   out_dir: str | None = None) -> DataFrame:
    """Distinct neighbours of ``vertex``, also written as a text file of ids."""
    edges = graph.edge_tokens(_lines(spark, folder))
    found = (edges.filter(F.col("src") == vertex)
             .select(F.col("src").alias("id"), F.col("dst").alias("neighbor")).distinct())
    path = out_dir or fresh_folder(spark, f"neighbors-{vertex}")
    found.write.mode("errorifexists").parquet(path + "/rows")
    written = spark.read.parquet(path + "/rows")
    write_lines(written.select(F.col("neighbor").cast("string").alias("line"))
                .coalesce(1), path + "/list")
    return written


def hero_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every line-starting vertex with its sorted distinct neighbours."""
    return graph.neighbor_lists(_lines(spark, folder))


def hero_name_lookup(spark: SparkSession, folder: str, id: int = 1) -> DataFrame:
    """The name of one vertex id (no rows when the id is unknown)."""
    return _names(spark, folder).filter(F.col("id") == id)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.edge_multiset(_lines(spark, folder))


def bfs_distances(spark: SparkSession, folder: str, source: int = 20,
                  max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reached within ``max_depth``."""
    return graph.bfs_levels(_edges(spark, folder), source, max_depth)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def degrees_of_separation(spark: SparkSession, folder: str, source: int = 20,
                          target: int = 45, max_depth: int = 10) -> DataFrame:
    """Hops to ``target`` and the edge tokens that reach it at that level."""
    schema = "distance int, hits bigint"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    edges = _edges(spark, folder)
    found = graph.last_steps(edges, source, target, max_depth)
    if not found:
        return _empty(spark, schema)
    hops, before = found
    return _last_edges(edges, before, target).agg(
        F.lit(hops).cast("int").alias("distance"), F.sum("n").cast("bigint").alias("hits"))


def _last_edges(edges: DataFrame, before: DataFrame, target: int) -> DataFrame:
    """The edges into ``target`` from the vertices in ``before``."""
    return edges.filter(F.col("dst") == target).join(before, F.col("src") == F.col("id"), "left_semi")


def bfs_intermediaries(spark: SparkSession, folder: str, source: int = 20,
                       target: int = 45, max_depth: int = 10) -> DataFrame:
    """Vertices one hop before ``target`` on shortest paths, with edge tokens."""
    schema = "via bigint, hits bigint"
    if source == target:
        return _empty(spark, schema)
    edges = _edges(spark, folder)
    found = graph.last_steps(edges, source, target, max_depth)
    if not found:
        return _empty(spark, schema)
    return _last_edges(edges, found[1], target).select(F.col("src").alias("via"), F.col("n").alias("hits"))


def bfs_level_stats(spark: SparkSession, folder: str, source: int = 20,
                    max_depth: int = 10) -> DataFrame:
    """Vertices per breadth-first level and the edge tokens they expand."""
    lines = _lines(spark, folder)
    visited = graph.bfs_levels(graph.edge_multiset(lines), source, max_depth)
    degrees = graph.vertex_degrees(lines)
    return (visited.join(degrees, "id", "left")
            .groupBy(F.col("distance").cast("int").alias("level"))
            .agg(F.count(F.lit(1)).alias("frontier_size"),
                 F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("edges_expanded")))


def hero_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected component (smallest member id) of every vertex, links undirected."""
    parsed = graph.parse_adjacency_lines(_lines(spark, folder))
    edges = parsed.select("src", F.explode("neighbors").alias("dst"))
    vertices = parsed.select(F.explode(F.concat(F.array("src"), "neighbors")).alias("id"))
    return graph.connected_components(edges, vertices)


_PIECES = """
pieces AS (
  SELECT list_filter(string_split(value, ' '), lambda t: t <> '') AS p FROM hero_links),
lines AS (
  SELECT CAST(p[1] AS BIGINT) AS src, p[2:] AS nb FROM pieces WHERE len(p) > 0),
tokens AS (SELECT src, CAST(unnest(nb) AS BIGINT) AS dst FROM lines)"""

PARSE_ADJACENCY_SQL = f"""
WITH {_PIECES}
SELECT src, dst, count(*) AS n FROM tokens GROUP BY src, dst
"""

HERO_DEGREES_SQL = f"""
WITH {_PIECES}
SELECT src AS id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM lines GROUP BY src
"""

MOST_POPULAR_HERO_SQL = f"""
WITH {_PIECES},
d AS (SELECT src AS id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM lines GROUP BY src),
best AS (SELECT * FROM d ORDER BY degree DESC, id LIMIT 1)
SELECT best.id, hero_names.name, best.degree
FROM best LEFT JOIN hero_names ON hero_names.hero_id = best.id
"""

LEAST_CONNECTED_HEROES_SQL = f"""
WITH {_PIECES},
d AS (SELECT src AS id, CAST(sum(len(nb)) AS BIGINT) AS degree FROM lines GROUP BY src)
SELECT d.id, hero_names.name, d.degree
FROM d JOIN hero_names ON hero_names.hero_id = d.id
WHERE d.degree = (SELECT min(degree) FROM d)
"""

HERO_NEIGHBORS_SQL = f"""
WITH {_PIECES}
SELECT DISTINCT src AS id, dst AS neighbor FROM tokens WHERE src = 20
"""

HERO_NEIGHBOR_LISTS_SQL = f"""
WITH {_PIECES},
starts AS (SELECT DISTINCT src AS id FROM lines),
lists AS (SELECT src AS id, list_sort(list(DISTINCT dst)) AS neighbors FROM tokens GROUP BY src)
SELECT starts.id, coalesce(lists.neighbors, []::BIGINT[]) AS neighbors
FROM starts LEFT JOIN lists USING (id)
"""

HERO_NAME_LOOKUP_SQL = """
SELECT hero_id AS id, name FROM hero_names WHERE hero_id = 1
"""

_WALK = f"""
WITH RECURSIVE {_PIECES.strip()},
links AS (SELECT DISTINCT src, dst FROM tokens),
walk(id, distance) AS (
  SELECT CAST(20 AS BIGINT), 0
  UNION
  SELECT links.dst, walk.distance + 1 FROM walk JOIN links ON links.src = walk.id
  WHERE walk.distance < 10),
dist AS (SELECT id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY id)"""

BFS_DISTANCES_SQL = f"""
{_WALK}
SELECT id, distance FROM dist
"""

BFS_LEVEL_STATS_SQL = f"""
{_WALK},
deg AS (SELECT src AS id, sum(len(nb)) AS degree FROM lines GROUP BY src)
SELECT distance AS level, count(*) AS frontier_size,
       CAST(coalesce(sum(deg.degree), 0) AS BIGINT) AS edges_expanded
FROM dist LEFT JOIN deg USING (id) GROUP BY distance
"""

DEGREES_OF_SEPARATION_SQL = f"""
{_WALK},
t AS (SELECT distance FROM dist WHERE id = 45),
e AS (SELECT src, dst, count(*) AS n FROM tokens GROUP BY src, dst)
SELECT t.distance, CAST(sum(e.n) AS BIGINT) AS hits
FROM t, dist JOIN e ON e.src = dist.id AND e.dst = 45
WHERE dist.distance = t.distance - 1
GROUP BY t.distance
"""

BFS_INTERMEDIARIES_SQL = f"""
{_WALK},
t AS (SELECT distance FROM dist WHERE id = 45),
e AS (SELECT src, dst, count(*) AS n FROM tokens GROUP BY src, dst)
SELECT e.src AS via, e.n AS hits
FROM t, dist JOIN e ON e.src = dist.id AND e.dst = 45
WHERE dist.distance = t.distance - 1
"""

HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE {_PIECES.strip()},
verts AS (SELECT src AS id FROM lines UNION SELECT dst FROM tokens),
und AS (SELECT src AS a, dst AS b FROM tokens UNION SELECT dst, src FROM tokens),
reach(id, other) AS (
  SELECT id, id FROM verts
  UNION
  SELECT reach.id, und.b FROM reach JOIN und ON und.a = reach.other)
SELECT id, min(other) AS component_id FROM reach GROUP BY id
"""


def hero_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every vertex by that of the vertices linking to it, with its name."""
    lines = _lines(spark, folder)
    ids = graph.parse_adjacency_lines(lines).select(
        F.explode(F.concat(F.array("src"), "neighbors")).alias("id")).filter("id IS NOT NULL")
    ranks = graph.pagerank(graph.edge_tokens(lines), ids)
    return ranks.join(_names(spark, folder), "id", "left").select("id", "name", "rank")


def hero_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of every vertex's neighbours know each other, with its name."""
    parsed = graph.parse_adjacency_lines(_lines(spark, folder))
    ids = parsed.select(F.explode(F.concat(F.array("src"), "neighbors")).alias("id")).filter("id IS NOT NULL")
    found = graph.clustering(graph.edge_tokens(_lines(spark, folder)), ids)
    return found.join(_names(spark, folder), "id", "left").select(
        "id", "name", "neighbors", "triangles", "clustering")


HERO_CLUSTERING_SQL = f"""
WITH {_PIECES},
verts AS (SELECT src AS id FROM lines UNION SELECT dst FROM tokens),
e AS (SELECT src AS a, dst AS b FROM tokens WHERE src <> dst UNION SELECT dst, src FROM tokens WHERE src <> dst),
d AS (SELECT a AS id, count(*) AS neighbors FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM e x JOIN e y ON x.a = y.a AND x.b < y.b
      JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT verts.id, name, coalesce(neighbors, 0) AS neighbors, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbors > 1 THEN coalesce(triangles, 0) / (neighbors * (neighbors - 1) / 2) ELSE 0.0 END
       AS clustering
FROM verts LEFT JOIN d USING (id) LEFT JOIN t USING (id) LEFT JOIN hero_names ON hero_id = verts.id
"""
