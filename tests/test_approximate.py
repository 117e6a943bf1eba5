"""Approximate, sampled and convergence jobs stay within their stated error bounds.

Exact values come from DuckDB over the same tables.
"""

from __future__ import annotations

import math

import pytest

from linkrank.plans import points, routes, routes_sql, wiki, wiki_sql
from linkrank.plans.rank_sql import rank_steps_ctes, with_ctes
from tests.conftest import table_dir
from tests.frames import duckdb_rows

BASE = table_dir("sf0.01")


@pytest.fixture(scope="module")
def edges():
    return duckdb_rows(wiki_sql.LINK_EDGES_SQL, BASE)


def test_distinct_link_targets_within_two_percent(spark, edges):
    exact = edges["dst"].nunique()
    estimate = wiki.approx_distinct_link_targets(spark, BASE).first()["targets_estimate"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_top_linked_targets_cover_every_heavy_target(spark, edges):
    m = len(edges)
    counts = edges["dst"].value_counts()
    found = {r.target: r.count_estimate for r in wiki.approx_top_linked_targets(spark, BASE).collect()}
    assert len(found) <= 100
    for target, count in counts.items():
        if count > 0.005 * m:
            assert target in found
    for target, estimate in found.items():
        assert abs(estimate - counts.get(target, 0)) <= 0.001 * m


def test_rank_quantiles_are_ranks_with_small_rank_error(spark):
    ranks = duckdb_rows(wiki_sql.DUMP_TO_RANKING_SQL, BASE)["rank"].tolist()
    n = len(ranks)
    rows = sorted((r.q, r.rank) for r in wiki.approx_rank_quantiles(spark, BASE).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99, 0.999]
    assert [v for _, v in rows] == sorted(v for _, v in rows)
    for q, value in rows:
        assert any(math.isclose(value, r, rel_tol=1e-9) for r in ranks)
        share = sum(r <= value * (1 + 1e-12) for r in ranks) / n
        assert abs(share - q) <= 0.01


def test_distinct_route_pairs_within_five_percent(spark):
    exact = duckdb_rows(
        "SELECT count(*) AS n FROM (SELECT DISTINCT origin_id, dest_id FROM route_legs WHERE dest_id IS NOT NULL)",
        BASE,
    )["n"][0]
    estimate = routes.approx_distinct_route_pairs(spark, BASE).first()["pairs_estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_hub_airports(spark):
    shares = duckdb_rows(
        """SELECT origin_id, count(*) / sum(count(*)) OVER () AS share
           FROM (SELECT DISTINCT * FROM route_legs) GROUP BY origin_id""", BASE)
    true = dict(zip(shares["origin_id"], shares["share"]))
    found = {r.airport_id: r.share_estimate for r in routes.approx_hub_airports(spark, BASE).collect()}
    assert {a for a, s in true.items() if s >= 0.05} <= set(found)
    for airport, estimate in found.items():
        assert true[airport] >= 0.04
        assert abs(estimate - true[airport]) <= 0.005


def test_sampled_hit_ratio_within_bounds(spark):
    exact = duckdb_rows(
        """SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(x * x + y * y <= 1.0, false)) AS hits
           FROM (SELECT DISTINCT point_id, x, y FROM sample_points)""", BASE)
    n, hits = int(exact["n"][0]), int(exact["hits"][0])
    p = hits / n
    row = points.sampled_point_hit_ratio(spark, BASE).first()
    assert abs(row.total - 0.01 * n) <= 5 * math.sqrt(0.01 * n)
    assert abs(row.estimate - 4 * p) <= 20 * math.sqrt(p * (1 - p) / row.total)


def test_sample_is_the_same_on_every_run(spark):
    first = points.sampled_point_hit_ratio(spark, BASE).first()
    again = points.sampled_point_hit_ratio(spark, BASE).first()
    assert first == again


def test_rank_to_tolerance_reaches_the_fixed_point(spark):
    # 150 steps shrink the distance to the fixed point by 0.85 ** 150 < 1e-10.
    steps, last = rank_steps_ctes("fx", "start", "graph", "edges", 150)
    fixed = duckdb_rows(with_ctes(wiki_sql.GRAPH_CTES + [wiki_sql.START_CTE] + steps,
                                  f"SELECT page, rank FROM {last}"), BASE)
    expected = dict(zip(fixed["page"], fixed["rank"]))
    rows = wiki.pagerank_to_tolerance(spark, BASE).collect()
    assert {r.page for r in rows} == set(expected)
    assert len({r.steps for r in rows}) == 1 and rows[0].steps < 500
    for r in rows:
        assert math.isclose(r.rank, expected[r.page], rel_tol=1e-6)


def test_route_rank_to_tolerance_reaches_the_fixed_point(spark):
    steps, last = rank_steps_ctes("fx", "rstart", "rgraph", "redges", 150)
    fixed = duckdb_rows(with_ctes(routes_sql.ROUTE_GRAPH_CTES + steps,
                                  f"SELECT page AS airport_id, rank FROM {last}"), BASE)
    expected = dict(zip(fixed["airport_id"], fixed["rank"]))
    rows = routes.route_rank_to_tolerance(spark, BASE).collect()
    assert {r.airport_id for r in rows} == set(expected)
    assert len({r.steps for r in rows}) == 1
    for r in rows:
        assert math.isclose(r.rank, expected[r.airport_id], rel_tol=1e-6)
