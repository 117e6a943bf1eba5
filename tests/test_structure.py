"""Reach, components, clusters, layers, personal ranks and journeys against plain Python on made-up graphs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from linkrank.operators import density as D
from linkrank.operators import personal
from linkrank.operators import reach as RE
from linkrank.operators.personal import personal_ranks
from linkrank.operators.timetable import earliest_arrivals
from linkrank.plans import routes, wiki, wiki_structure
from linkrank.session import shared_dir
from tests.conftest import table_dir


def random_links(seed: int, n: int, m: int) -> list[tuple[str, str]]:
    """Links of a made-up graph with a hub, a long chain, self-links, repeats and red links."""
    rng = random.Random(seed)
    names = [f"p{i:02d}é" for i in range(n)]
    links = [(rng.choice(names), rng.choice(names)) for _ in range(m)]
    links += [(name, names[0]) for name in names[::2]] + [(f"c{i}", f"c{i + 1}") for i in range(8)] + [("c8", "red"), names[:2]]
    return [tuple(link) for link in links] + links[:3]


def graph_of(spark, links) -> tuple[RE.NumberedGraph, dict[str, set[str]]]:
    df = spark.createDataFrame(links, "src string, dst string")
    pages = {s for s, _ in links}
    after = {p: set() for p in pages}
    for s, d in links:
        if d in pages and s != d:
            after[s].add(d)
    return RE.NumberedGraph.build(df.select(df["src"].alias("page")).distinct(), df), after


def reached(after: dict[str, set[str]], start: str, steps: int = 10 ** 6) -> set[str]:
    seen = newest = {start}
    while newest and steps:
        newest = {v for u in newest for v in after[u]} - seen
        seen, steps = seen | newest, steps - 1
    return seen


def plain_regions(after: dict[str, set[str]]) -> dict[str, str]:
    ahead = {p: reached(after, p) for p in after}
    groups = {frozenset(q for q in ahead[p] if p in ahead[q]) for p in after}
    core = min(groups, key=lambda g: (-len(g), min(g)))
    some = next(iter(core))
    return {p: "core" if p in core else "in" if some in ahead[p] else "out" if p in ahead[some] else "other" for p in after}


@pytest.mark.parametrize(("seed", "n", "m"), [(1, 30, 35), (2, 25, 60), (3, 40, 20)])
def test_regions_equal_a_search_from_every_page(spark, seed, n, m):
    graph, after = graph_of(spark, random_links(seed, n, m))
    assert {r.page: r.region for r in RE.bow_tie(graph).collect()} == plain_regions(after)


def test_components_are_found_whole(spark):
    rings = [(10 * r + i, 10 * r + (i + 1) % size) for r, size in enumerate([2, 5, 9, 3]) for i in range(size)]
    bridges = [(0, 10), (12, 20), (20, 99), (98, 30)]
    found = defaultdict(set)
    for r in RE.strong_components(spark.createDataFrame(rings + bridges, "src long, dst long")).collect():
        found[r.component].add(r.node)
    assert sorted(map(sorted, found.values())) == [[0, 1], [10, 11, 12, 13, 14], [*range(20, 29)], [30, 31, 32]]
    assert RE.strong_components(spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")).collect() == []


def test_without_cycles_the_first_page_is_the_core(spark):
    graph, _ = graph_of(spark, [("b", "c"), ("c", "red"), ("a", "b"), ("d", "d")])
    assert {r.page: r.region for r in RE.bow_tie(graph).collect()} == {"a": "core", "b": "out", "c": "out", "d": "other"}


def test_clicks_are_estimated_within_their_error(spark):
    base = table_dir("sf0.1")
    edges = wiki.link_edges(spark, base).distinct().collect()
    pages = {e.src for e in edges}
    after = {p: set() for p in pages}
    for e in edges:
        if e.dst in pages:
            after[e.src].add(e.dst)
    rows = wiki_structure.links_within_clicks(spark, base).collect()
    assert len(rows) == 5 * len(pages)
    errors, last = [], {}
    for r in sorted(rows, key=lambda r: r.clicks):
        errors.append(abs(r.pages_estimate / len(reached(after, r.page, r.clicks)) - 1))
        assert r.pages_estimate >= last.get(r.page, 1)
        last[r.page] = r.pages_estimate
    assert max(errors) <= 0.2 and sorted(errors)[int(0.95 * len(errors))] <= 0.1


def plain_neighbours(after):
    around = defaultdict(set)
    for u, targets in after.items():
        for v in targets:
            around[u].add(v)
            around[v].add(u)
    return around


def plain_layers(around, pages):
    layer, live, k = {}, {p: set(around[p]) for p in pages}, 0
    while live:
        low = [p for p, near in live.items() if len(near) <= k]
        k += not low
        for p in low:
            layer[p] = k
            for q in live.pop(p):
                live[q].discard(p) if q in live else None
    return layer


@pytest.mark.parametrize(("seed", "n", "m"), [(4, 25, 90), (5, 40, 40)])
def test_clusters_and_layers_equal_plain_counts(spark, seed, n, m):
    graph, after = graph_of(spark, random_links(seed, n, m))
    around = plain_neighbours(after)
    pairs = D.neighbour_pairs(graph.links)
    found = {r.page: (r.neighbours or 0, r.triangles or 0) for r in graph.named(D.triangles(pairs)).collect()}
    assert found == {p: (len(around[p]), sum(b in around[a] for a, b in combinations(around[p], 2))) for p in after}
    assert {r.page: r.layer or 0 for r in graph.named(D.core_layers(pairs)).collect()} == plain_layers(around, after)


def test_a_hub_forms_no_pairs_of_its_neighbours(spark):
    star = spark.range(1, 20_001).selectExpr("0L AS a", "id AS b")
    ring = spark.range(1, 20_000).selectExpr("id AS a", "id + 1 AS b")
    found = D.triangles(star.unionByName(ring)).orderBy("node").limit(3).collect()
    assert [tuple(r) for r in found] == [(0, 20_000, 19_999), (1, 2, 1), (2, 3, 2)]


def test_clustering_of_a_table_keeps_its_laws(spark):
    rows = wiki_structure.page_clustering(spark, table_dir("sf0.01")).collect()
    assert sum(r.triangles for r in rows) % 3 == 0
    assert all(r.clustering is None if r.neighbours < 2 else 0 <= r.clustering <= 1 for r in rows)


def test_personal_ranks_are_within_tolerance_of_full_iteration(spark):
    rng = random.Random(9)
    out = {u: [rng.randrange(33) for _ in range(rng.randrange(1, 6))] + [0] for u in range(30)}  # 30 to 32 are no pages
    rows = [(u, v, targets.count(v) / len(targets)) for u, targets in out.items() for v in set(targets) if v < 30]
    nodes = spark.range(30).withColumnRenamed("id", "node")
    found = {(r.start, r.node): r["rank"] for r in
             personal_ranks(nodes, spark.createDataFrame(rows, "src long, dst long, weight double"), 0.0008).collect()}
    for start in range(30):
        rank = dict.fromkeys(range(30), 0.0)
        for _ in range(150):
            new = {v: 0.15 * (v == start) for v in range(30)}
            for u, v, weight in rows:
                new[v] += 0.85 * rank[u] * weight
            rank = new
        for v, exact in rank.items():
            assert abs(found.get((start, v), 0.0004) - exact) <= 0.0004 + 1e-12


def test_personal_ranks_keep_only_their_result_on_disk(spark, monkeypatch):
    ring = spark.range(12).selectExpr("id AS src", "(id + 1) % 12 AS dst", "1.0D AS weight")
    nodes = ring.selectExpr("src AS node")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    whole = {(r.start, r.node): r["rank"] for r in personal_ranks(nodes, ring, 0.4).collect()}
    assert len(set(os.listdir(folder)) - before) == 1
    assert all(abs(rank - 0.15 * 0.85 ** ((v - s) % 12) / (1 - 0.85 ** 12)) <= 0.2 + 1e-12 for (s, v), rank in whole.items())
    monkeypatch.setattr(personal, "GROUP_PAGES", 6)
    in_groups = {(r.start, r.node): r["rank"] for r in personal_ranks(nodes, ring, 0.4, least=0.3).collect()}
    assert in_groups == {pair: rank for pair, rank in whole.items() if rank >= 0.3}
    assert personal_ranks(nodes.limit(0), ring, 0.4).collect() == []


def test_personal_ranks_of_a_table_start_with_the_leader_itself(spark):
    base = table_dir("sf0.01")
    rows = wiki_structure.personal_page_ranks(spark, base).collect()
    leaders = {r.page for r in wiki.dump_to_topic_leaders(spark, base).collect()}
    own = {r.leader: r["rank"] for r in rows if r.leader == r.page}
    assert own.keys() == leaders == {r.leader for r in rows}
    assert min(own.values()) >= 0.149 and min(r["rank"] for r in rows) >= 0.009


def sweep(legs, start):
    """Takes the legs in order of departure, again until nothing changes (legs can depart and arrive at once)."""
    at, best = {start: dt.datetime.min}, {}
    changed = True
    while changed:
        changed = False
        for leg_id, origin, dest, departed, arrived in sorted(legs, key=lambda leg: leg[3]):
            if at.get(origin, dt.datetime.max) <= departed and arrived < at.get(dest, dt.datetime.max):
                at[dest], changed = arrived, True
    for leg_id, origin, dest, departed, arrived in legs:
        if dest != start and at.get(origin, dt.datetime.max) <= departed and arrived == at[dest]:
            best[dest] = (arrived, min(leg_id, best.get(dest, (arrived, leg_id))[1]))
    return best


def test_arrivals_equal_a_sorted_sweep(spark):
    rng, began = random.Random(6), dt.datetime(2024, 3, 1)
    for hours in (0, 3):
        legs = []
        for i in range(300):
            departed = began + dt.timedelta(hours=rng.randrange(60))
            legs.append((i, rng.randrange(25), rng.randrange(25), departed, departed + dt.timedelta(hours=hours)))
        df = spark.createDataFrame(legs, "leg_id long, origin_id long, dest_id long, departed_at timestamp, arrived_at timestamp")
        assert {r.airport_id: (r.arrived_at, r.leg_id) for r in earliest_arrivals(df, 3).collect()} == sweep(legs, 3)
        assert earliest_arrivals(df, 77).collect() == []


def test_journeys_of_a_table_equal_a_sorted_sweep(spark):
    base = table_dir("sf0.01")
    flown = routes.legs(spark, base, "origin_id", "dest_id", "departed_at").where("dest_id IS NOT NULL").collect()
    legs = [(r.leg_id, r.origin_id, r.dest_id, r.departed_at, r.departed_at + dt.timedelta(hours=3)) for r in flown]
    found = {r.airport_id: (r.arrived_at, r.leg_id) for r in routes.route_earliest_arrival(spark, base).collect()}
    assert found == sweep(legs, routes.HUB_AIRPORT)
