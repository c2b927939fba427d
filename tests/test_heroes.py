"""Graph jobs against SQL run by DuckDB, and against brute force on small graphs."""

import pytest

from quarry.operators import graph
from quarry.plans import heroes
from tests.oracle import check_against_sql

CASES = [
    (heroes.parse_adjacency, heroes.PARSE_ADJACENCY_SQL),
    (heroes.hero_degrees, heroes.HERO_DEGREES_SQL),
    (heroes.most_popular_hero, heroes.MOST_POPULAR_HERO_SQL),
    (heroes.least_connected_heroes, heroes.LEAST_CONNECTED_HEROES_SQL),
    (heroes.hero_neighbors, heroes.HERO_NEIGHBORS_SQL),
    (heroes.hero_neighbor_lists, heroes.HERO_NEIGHBOR_LISTS_SQL),
    (heroes.hero_name_lookup, heroes.HERO_NAME_LOOKUP_SQL),
    (heroes.bfs_distances, heroes.BFS_DISTANCES_SQL),
    (heroes.bfs_level_stats, heroes.BFS_LEVEL_STATS_SQL),
    (heroes.degrees_of_separation, heroes.DEGREES_OF_SEPARATION_SQL),
    (heroes.bfs_intermediaries, heroes.BFS_INTERMEDIARIES_SQL),
    (heroes.hero_components, heroes.HERO_COMPONENTS_SQL),
    (heroes.hero_clustering, heroes.HERO_CLUSTERING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql, allow_empty=True)


# Made-up adjacency lines: doubled spaces, a blank line, an id-only line,
# a repeated neighbour, a self-link and a vertex spanning two lines.
LINES = ["1 2 3 ", "2  3 1 ", "", "4 ", "3 4 4 ", "1 5 1 ", "7 8 ", "9 9 "]


def _lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_degrees_and_multiset(spark):
    deg = {r.id: r.degree for r in graph.vertex_degrees(_lines(spark)).collect()}
    assert deg == {1: 4, 2: 2, 3: 2, 4: 0, 7: 1, 9: 1}
    multi = {(r.src, r.dst): r.n for r in graph.edge_multiset(_lines(spark)).collect()}
    assert multi[(3, 4)] == 2 and multi[(1, 1)] == 1 and multi[(9, 9)] == 1
    assert sum(multi.values()) == sum(deg.values())


def test_neighbor_lists(spark):
    lists = {r.id: list(r.neighbors) for r in graph.neighbor_lists(_lines(spark)).collect()}
    assert lists == {1: [1, 2, 3, 5], 2: [1, 3], 3: [4], 4: [], 7: [8], 9: [9]}


def test_bfs_follows_edges_as_written(spark):
    edges = graph.edge_multiset(_lines(spark))
    visited = graph.bfs_levels(edges, 4, 10)
    assert {(r.id, r.distance) for r in visited.collect()} == {(4, 0)}
    visited = graph.bfs_levels(edges, 1, 10)
    assert dict((r.id, r.distance) for r in visited.collect()) == {1: 0, 2: 1, 3: 1, 5: 1, 4: 2}
    visited = graph.bfs_levels(edges, 1, 1)
    assert dict((r.id, r.distance) for r in visited.collect()) == {1: 0, 2: 1, 3: 1, 5: 1}


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_match_union_find_on_a_long_chain(spark):
    # A path 0-1-2-...-199 written in shuffled order plus a separate triangle:
    # label propagation would need ~200 rounds, star contraction needs few.
    import random
    rng = random.Random(7)
    pairs = [(i, i + 1) for i in range(199)] + [(500, 501), (501, 502), (502, 500)]
    rng.shuffle(pairs)
    verts = {v for p in pairs for v in p} | {900}
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(v,) for v in verts], "id bigint")
    got = {r.id: r.component_id for r in graph.connected_components(edges, vertices).collect()}
    assert got == _union_find(pairs, verts)


def test_deep_search_on_a_chain(spark):
    # A made-up directed chain 0 -> 1 -> ... -> 40 plus a back edge 5 -> 0.
    pairs = [(i, i + 1) for i in range(40)] + [(5, 0)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    visited = graph.bfs_levels(edges, 0, 30)
    assert {(r.id, r.distance) for r in visited.collect()} == {(i, i) for i in range(31)}
    hops, before = graph.last_steps(edges, 0, 25, 30)
    assert hops == 25 and [r.id for r in before.collect()] == [24]
    assert graph.last_steps(edges, 0, 25, 24) is None
    assert graph.last_steps(edges, 7, 3, 30) is None


def _tree(spark):
    """Made-up links from each vertex to three others, and back from some."""
    pairs = [(v, 3 * v + k) for v in range(400) for k in (1, 2, 3)] + [(v, v // 7) for v in range(1, 1200, 5)]
    return pairs, spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_search_from_both_ends_expands_fewer_vertices(spark, monkeypatch):
    pairs, edges = _tree(spark)
    asked = []
    expand = graph.expand

    def counted(frontier, links):
        asked.append(frontier.count())
        return expand(frontier, links)

    monkeypatch.setattr(graph, "expand", counted)
    distances = {r.id: r.distance for r in graph.bfs_levels(edges, 0, 10).collect()}
    one_sided = sum(asked)
    for target in (1199, 1000, 2):
        asked.clear()
        hops, before = graph.last_steps(edges, 0, target)
        assert hops == distances[target]
        assert {r.id for r in before.collect()} == {
            a for a, b in pairs if b == target and distances[a] == hops - 1}
        assert sum(asked) < one_sided / 10


def test_links_stay_in_place_during_a_search(spark, monkeypatch):
    # So few links in a part that vertices with more have several.
    monkeypatch.setattr(graph, "PART_LINKS", 2)
    pairs, edges = _tree(spark)
    links = graph.saved_links(edges)
    assert links.groupBy("src").agg({"part": "max"}).filter("`max(part)` > 0").count() > 0
    frontier = links.select("src", "dst_parts").toDF("id", "parts").distinct().checkpoint()
    plan = graph.expand(frontier, links)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(src") == 1
    assert plan.count("Join") == 1
    reached = graph.bfs_levels(edges, 0, 2).collect()
    assert {r.id for r in reached} == set(range(13))
