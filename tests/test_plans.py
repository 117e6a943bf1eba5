"""Plan guards: no Python evaluation, pruned and pushed-down scans, edges that stay put."""

from __future__ import annotations

import pytest

from linkrank.operators import rank as R
from linkrank.plans import points, routes, saved_state, wiki
from linkrank.session import cut_lineage
from linkrank.sources.dump import scan_tagged_records
from tests.conftest import table_dir

BASE = table_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [wiki.link_edges, wiki.red_link_targets, wiki.mutual_links, wiki.dump_file_summary,
                                 saved_state.parse_link_state, saved_state.pagerank_step,
                                 saved_state.select_top_pages, routes.route_degree, points.point_hit_ratio])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, BASE))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_the_needed_columns(spark):
    plan = _plan(wiki.link_edges(spark, BASE))
    assert "ReadSchema: struct<record_id:bigint,record:string>" in plan
    assert "StringContains(record,</page>)" in plan


def test_point_scan_prunes_columns(spark):
    plan = _plan(points.point_hit_ratio(spark, BASE))
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


def test_rank_steps_do_not_move_the_edges(spark):
    graph = wiki.DumpGraph(spark, BASE, cache=True)
    rank_graph = R.RankGraph.build(graph.ranks0, graph.edges)
    try:
        ranks = cut_lineage(rank_graph.step(rank_graph.ranks))
        step = rank_graph.step(ranks)
        step.collect()
        plan = _plan(step)
        final = plan.split("== Initial Plan ==")[0]
        # The cached edges feed the join directly; the only exchanges of the step
        # carry ranks or partial sums.
        for line in final.splitlines():
            if "Exchange hashpartitioning" in line:
                assert "dst" not in line.split("hashpartitioning(")[1].split(",")[0]
        assert "InMemoryTableScan" in final
    finally:
        rank_graph.close()
        graph.close()


def test_plan_depth_does_not_grow_with_steps(spark):
    graph = wiki.DumpGraph(spark, BASE, cache=True)
    rank_graph = R.RankGraph.build(graph.ranks0, graph.edges)
    try:
        short = rank_graph.run(rank_graph.ranks, 2)
        long = rank_graph.run(rank_graph.ranks, 10)
        assert len(short._jdf.queryExecution().optimizedPlan().toString()) == len(
            long._jdf.queryExecution().optimizedPlan().toString())
    finally:
        rank_graph.close()
        graph.close()


@pytest.mark.parametrize("job", [wiki.link_edges, wiki.extract_link_tokens, wiki.filter_article_links,
                                 wiki.dump_to_link_state])
def test_shuffles_never_carry_page_bodies(spark, job, tmp_path):
    df = job(spark, BASE, str(tmp_path / "out")) if job is wiki.dump_to_link_state else job(spark, BASE)
    df.collect()
    for line in _plan(df).splitlines():
        if "Exchange hashpartitioning" in line:
            assert "record#" not in line and "text#" not in line, line


def test_dump_files_are_read_once(spark, tmp_path):
    (tmp_path / "dump.xml").write_text("<mediawiki><page>a</page></mediawiki>")
    for df in (scan_tagged_records(spark, str(tmp_path)), wiki.build_link_graph(spark, str(tmp_path))):
        assert _plan(df).count("FileScan text") == 1


def test_route_legs_are_read_once(spark):
    assert _plan(routes.route_degree(spark, BASE)).count("route_legs.parquet") == 1
