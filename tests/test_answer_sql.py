"""Each job with an exact answer equals its answer SQL run in DuckDB.

The comparison is on the multiset of rows; doubles may differ in the last
bits because the engines add in different orders.
"""

from __future__ import annotations

import os

import pytest

from linkrank.plans import points, points_sql, routes, routes_sql, saved_state, saved_state_sql, wiki, wiki_sql
from tests.conftest import table_dir
from tests.frames import assert_same_rows, duckdb_rows

# Jobs that run a few queries each: checked on the dirty copy and at sf0.01.
SINGLE_PASS = {
    "extract_pages": (wiki.extract_pages, wiki_sql.EXTRACT_PAGES_SQL),
    "extract_link_tokens": (wiki.extract_link_tokens, wiki_sql.EXTRACT_LINK_TOKENS_SQL),
    "filter_article_links": (wiki.filter_article_links, wiki_sql.FILTER_ARTICLE_LINKS_SQL),
    "link_edges": (wiki.link_edges, wiki_sql.LINK_EDGES_SQL),
    "dump_block_quality": (wiki.dump_block_quality, wiki_sql.DUMP_BLOCK_QUALITY_SQL),
    "dump_file_summary": (wiki.dump_file_summary, wiki_sql.DUMP_FILE_SUMMARY_SQL),
    "title_block_counts": (wiki.title_block_counts, wiki_sql.TITLE_BLOCK_COUNTS_SQL),
    "dump_to_link_state": (wiki.dump_to_link_state, wiki_sql.DUMP_TO_LINK_STATE_SQL),
    "most_linked_pages": (wiki.most_linked_pages, wiki_sql.MOST_LINKED_PAGES_SQL),
    "orphan_pages": (wiki.orphan_pages, wiki_sql.ORPHAN_PAGES_SQL),
    "dead_end_pages": (wiki.dead_end_pages, wiki_sql.DEAD_END_PAGES_SQL),
    "out_degree_histogram": (wiki.out_degree_histogram, wiki_sql.OUT_DEGREE_HISTOGRAM_SQL),
    "self_linking_pages": (wiki.self_linking_pages, wiki_sql.SELF_LINKING_PAGES_SQL),
    "mutual_links": (wiki.mutual_links, wiki_sql.MUTUAL_LINKS_SQL),
    "red_link_targets": (wiki.red_link_targets, wiki_sql.RED_LINK_TARGETS_SQL),
    "red_link_share": (wiki.red_link_share, wiki_sql.RED_LINK_SHARE_SQL),
    "parse_link_state": (saved_state.parse_link_state, saved_state_sql.PARSE_LINK_STATE_SQL),
    "rank_shares": (saved_state.rank_shares, saved_state_sql.RANK_SHARES_SQL),
    "drop_red_links": (saved_state.drop_red_links, saved_state_sql.DROP_RED_LINKS_SQL),
    "sum_inbound_shares": (saved_state.sum_inbound_shares, saved_state_sql.SUM_INBOUND_SHARES_SQL),
    "pagerank_step": (saved_state.pagerank_step, saved_state_sql.PAGERANK_STEP_SQL),
    "in_neighbour_ranks": (saved_state.in_neighbour_ranks, saved_state_sql.IN_NEIGHBOUR_RANKS_SQL),
    "best_in_neighbour": (saved_state.best_in_neighbour, saved_state_sql.BEST_IN_NEIGHBOUR_SQL),
    "select_top_pages": (saved_state.select_top_pages, saved_state_sql.SELECT_TOP_PAGES_SQL),
    "remove_top_pages": (saved_state.remove_top_pages, saved_state_sql.REMOVE_TOP_PAGES_SQL),
    "route_degree": (routes.route_degree, routes_sql.ROUTE_DEGREE_SQL),
    "route_unknown_airports": (routes.route_unknown_airports, routes_sql.ROUTE_UNKNOWN_AIRPORTS_SQL),
    "route_hub_share": (routes.route_hub_share, routes_sql.ROUTE_HUB_SHARE_SQL),
    "point_hit_ratio": (points.point_hit_ratio, points_sql.POINT_HIT_RATIO_SQL),
    "hit_ratio_by_batch": (points.hit_ratio_by_batch, points_sql.HIT_RATIO_BY_BATCH_SQL),
}

# Iterative jobs (ranking, peeling): checked at sf0.01.
ITERATIVE = {
    "dump_to_ranking": (wiki.dump_to_ranking, wiki_sql.DUMP_TO_RANKING_SQL),
    "dump_to_ranking_literal": (wiki.dump_to_ranking_literal, wiki_sql.DUMP_TO_RANKING_LITERAL_SQL),
    "top_pages": (wiki.top_pages, wiki_sql.TOP_PAGES_SQL),
    "rank_mass_by_step": (wiki.rank_mass_by_step, wiki_sql.RANK_MASS_BY_STEP_SQL),
    "rank_change_by_step": (wiki.rank_change_by_step, wiki_sql.RANK_CHANGE_BY_STEP_SQL),
    "dump_to_topic_leaders": (wiki.dump_to_topic_leaders, wiki_sql.DUMP_TO_TOPIC_LEADERS_SQL),
    "leader_round_sizes": (wiki.leader_round_sizes, wiki_sql.LEADER_ROUND_SIZES_SQL),
    "link_graph_summary": (wiki.link_graph_summary, wiki_sql.LINK_GRAPH_SUMMARY_SQL),
    "link_state_to_ranking": (saved_state.link_state_to_ranking, saved_state_sql.LINK_STATE_TO_RANKING_SQL),
    "resume_ranking_from_saved_step": (saved_state.resume_ranking_from_saved_step,
                                       saved_state_sql.RESUME_RANKING_FROM_SAVED_STEP_SQL),
    "saved_rank_drift": (saved_state.saved_rank_drift, saved_state_sql.SAVED_RANK_DRIFT_SQL),
    "link_state_to_topic_leaders": (saved_state.link_state_to_topic_leaders,
                                    saved_state_sql.LINK_STATE_TO_TOPIC_LEADERS_SQL),
    "resume_topic_peeling": (saved_state.resume_topic_peeling, saved_state_sql.RESUME_TOPIC_PEELING_SQL),
    "route_rank": (routes.route_rank, routes_sql.ROUTE_RANK_SQL),
    "route_rank_top_named": (routes.route_rank_top_named, routes_sql.ROUTE_RANK_TOP_NAMED_SQL),
    "route_rank_by_country": (routes.route_rank_by_country, routes_sql.ROUTE_RANK_BY_COUNTRY_SQL),
    "route_topic_hubs": (routes.route_topic_hubs, routes_sql.ROUTE_TOPIC_HUBS_SQL),
}

DIRTY_COPY = os.path.join(os.path.dirname(table_dir("sf0.01")), "odd")


def _check(spark, job, sql, base_dir):
    assert_same_rows(job(spark, base_dir).toPandas(), duckdb_rows(sql, base_dir))


@pytest.mark.parametrize("name", sorted(SINGLE_PASS))
def test_single_pass_job_at_sf001(spark, name):
    _check(spark, *SINGLE_PASS[name], table_dir("sf0.01"))


@pytest.mark.skipif(not os.path.isdir(DIRTY_COPY), reason="no dirty copy of the tables")
@pytest.mark.parametrize("name", sorted(SINGLE_PASS))
def test_single_pass_job_on_dirty_copy(spark, name):
    _check(spark, *SINGLE_PASS[name], DIRTY_COPY)


@pytest.mark.parametrize("name", sorted(ITERATIVE))
def test_iterative_job_at_sf001(spark, name):
    _check(spark, *ITERATIVE[name], table_dir("sf0.01"))
