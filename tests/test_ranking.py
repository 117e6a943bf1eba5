"""Rank steps and topic peeling on small graphs, against plain Python and against laws."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank as R
from linkrank.operators import topics as TP
from tests import brute

STATE_SCHEMA = "page STRING, rank DOUBLE, links ARRAY<STRING>"


def _random_state(seed: int, pages: int = 60, red: bool = True):
    rng = random.Random(seed)
    names = [f"p{i:03d}" for i in range(pages)]
    state = []
    for name in names:
        links = [rng.choice(names) for _ in range(rng.randint(0, 6))]
        if red and rng.random() < 0.3:
            links.append(f"red{rng.randint(0, 5)}")
        state.append((name, 1.0, sorted(links)))
    return state


def _ranks(df):
    return {r.page: r.rank for r in df.collect()}


def _assert_close(actual: dict, expected: dict):
    assert actual.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(actual[k], v, rel_tol=1e-9, abs_tol=1e-12), (k, actual[k], v)


@pytest.mark.parametrize("seed", [1, 2])
def test_ten_steps_match_plain_python(spark, seed):
    state = _random_state(seed)
    expected = brute.pagerank({p: r for p, r, _ in state}, {p: ls for p, _, ls in state}, 10)
    actual = _ranks(R.pagerank_state(spark.createDataFrame(state, STATE_SCHEMA), 10))
    _assert_close(actual, expected)
    assert min(actual.values()) >= 0.15 - 1e-12


def test_single_step_operator_keeps_pages_and_links(spark):
    state = _random_state(3)
    df = spark.createDataFrame(state, STATE_SCHEMA)
    stepped = R.pagerank_step(df).collect()
    assert sorted((r.page, r.links) for r in stepped) == sorted((p, ls) for p, _, ls in state)
    expected = brute.pagerank({p: r for p, r, _ in state}, {p: ls for p, _, ls in state}, 1)
    _assert_close({r.page: r.rank for r in stepped}, expected)


def test_steps_compose(spark):
    df = spark.createDataFrame(_random_state(4), STATE_SCHEMA)
    three = R.pagerank_state(df, 3)
    links = df.select("page", "links")
    then_four = R.pagerank_state(three.join(links, "page"), 4)
    _assert_close(_ranks(then_four), _ranks(R.pagerank_state(df, 7)))


def test_rank_is_conserved_without_red_links_or_dead_ends(spark):
    names = [f"n{i}" for i in range(30)]
    state = [(n, 1.0, sorted([names[(i + 1) % 30], names[(i * 7) % 30]])) for i, n in enumerate(names)]
    ranked = _ranks(R.pagerank_state(spark.createDataFrame(state, STATE_SCHEMA), 10))
    assert math.isclose(sum(ranked.values()), 30.0, rel_tol=1e-12)


def test_result_does_not_depend_on_partition_count(spark):
    df = spark.createDataFrame(_random_state(5), STATE_SCHEMA)
    before = _ranks(R.pagerank_state(df, 5))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _ranks(R.pagerank_state(df.repartition(5), 5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    _assert_close(after, before)


def test_a_hub_source_with_most_edges_ranks_like_any_other(spark):
    # One source owns 30,000 of the edges, far above |E| / partitions.
    hub_links = [f"t{i % 500}" for i in range(30_000)] + ["hub", "missing"]
    small = [(f"t{i}", 1.0, [f"t{(i * 3 + 1) % 500}", "hub"]) for i in range(500)]
    state = [("hub", 1.0, sorted(hub_links))] + small
    expected = brute.pagerank({p: r for p, r, _ in state}, {p: ls for p, _, ls in state}, 4)
    actual = _ranks(R.pagerank_state(spark.createDataFrame(state, STATE_SCHEMA), 4))
    _assert_close(actual, expected)


def test_integer_keys(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 9)], "src BIGINT, dst BIGINT")
    ranks0 = edges.groupBy(F.col("src").alias("page")).agg(
        F.lit(1.0).alias("rank"), F.count(F.lit(1)).cast("int").alias("out_degree"))
    got = {r.page: r.rank for r in R.pagerank(ranks0, edges, 2).collect()}
    expected = brute.pagerank({1: 1.0, 2: 1.0, 3: 1.0}, {1: [2], 2: [1, 3], 3: [9]}, 2)
    _assert_close(got, expected)


@pytest.mark.parametrize("seed", [6, 7])
def test_peeling_matches_plain_python(spark, seed):
    state = _random_state(seed, pages=50)
    expected = brute.peel({p: r for p, r, _ in state}, {p: ls for p, _, ls in state})
    leaders = TP.peel_state(spark.createDataFrame(state, STATE_SCHEMA)).collect()
    assert sorted((r.round, r.page) for r in leaders) == sorted((rnd, p) for rnd, p, _ in expected)
    ranks = {(rnd, p): rank for rnd, p, rank in expected}
    for r in leaders:
        assert math.isclose(r.rank, ranks[(r.round, r.page)], rel_tol=1e-9)
    pages = [r.page for r in leaders]
    assert len(pages) == len(set(pages))
    first = [r for r in leaders if r.round == 0]
    assert first, "a round on a non-empty graph has a leader"


def test_equal_ranks_are_decided_by_name(spark):
    # A ring a -> b -> c -> a with equal ranks: a is beaten by nobody (c sorts after a),
    # b is beaten by a, and c by b.
    state = [("a", 1.0, ["b"]), ("b", 1.0, ["c"]), ("c", 1.0, ["a"])]
    top = TP.select_top_pages(spark.createDataFrame(state, STATE_SCHEMA)).collect()
    assert [r.page for r in top] == ["a"]


def test_remove_and_select_partition_the_pages(spark):
    df = spark.createDataFrame(_random_state(8), STATE_SCHEMA)
    top = TP.select_top_pages(df)
    rest = TP.remove_top_pages(df, top)
    pages = [r.page for r in top.collect()] + [r.page for r in rest.collect()]
    assert sorted(pages) == sorted(r.page for r in df.collect())


def test_best_in_neighbour_breaks_ties_by_name(spark):
    neighbours = spark.createDataFrame(
        [("v", "b", 2.0), ("v", "a", 2.0 + 1e-13), ("v", "c", 1.0), ("w", "z", 0.5)],
        "page STRING, neighbour STRING, neighbour_rank DOUBLE",
    )
    best = {r.page: r.neighbour for r in TP.best_in_neighbour(neighbours).collect()}
    assert best == {"v": "a", "w": "z"}


def test_ranking_order_is_ascending_with_ties_by_name(spark):
    ranking = spark.createDataFrame(
        [("b", 0.5), ("a", 0.5), ("c", 2.0), ("Z", 0.15), ("ä", 0.5)], "page STRING, rank DOUBLE")
    rows = [(r.page, r.rank) for r in R.order_by_rank(ranking.repartition(3)).collect()]
    assert rows == [("Z", 0.15), ("a", 0.5), ("b", 0.5), ("ä", 0.5), ("c", 2.0)]
    best_first = [r.page for r in R.order_by_rank(ranking, ascending=False).collect()]
    assert best_first == ["c", "a", "b", "ä", "Z"]


def test_dump_ranking_rows_come_in_rank_order(spark):
    from linkrank.plans import wiki
    from tests.conftest import table_dir

    rows = [(r.rank, r.page) for r in wiki.dump_to_ranking(spark, table_dir("sf0.001")).collect()]
    assert rows == sorted(rows)


def test_counted_links_allow_out_degrees_beyond_32_bits(spark):
    many = 3_000_000_000
    ranks = spark.createDataFrame([("a", 1.0, many), ("b", 1.0, 1)], "page string, rank double, out_degree long")
    links = spark.createDataFrame([("a", "b", many - 1), ("a", "red", 1), ("b", "a", 1)], "src string, dst string, n long")
    found = {r["page"]: r["rank"] for r in R.pagerank(ranks, links, steps=1).collect()}
    assert found["a"] == pytest.approx(1.0)
    assert found["b"] == pytest.approx(0.15 + 0.85 * (many - 1) / many)


def test_stable_ranks_are_reached_in_few_steps(spark):
    # Every page has out-links and none is red, so plain steps shrink changes by 0.85 only: about 140 steps.
    rng = random.Random(4)
    links = [(u, rng.randrange(40)) for u in range(40) for _ in range(12)]
    ranks = spark.range(40).selectExpr("id AS page", "1.0D + (id % 3) AS rank", "12L AS out_degree")
    found, steps = R.pagerank_until_stable(ranks, spark.createDataFrame(links, "src long, dst long"))
    exact = dict.fromkeys(range(40), 1.0)
    for _ in range(250):
        new = dict.fromkeys(range(40), 0.15)
        for u, v in links:
            new[v] += 0.85 * exact[u] / 12
        exact = new
    assert steps <= 50
    assert all(math.isclose(r["rank"], exact[r.page], rel_tol=1e-8) for r in found.collect())
