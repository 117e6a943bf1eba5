"""Redirects, link labels, page history, the search index and topics, on tables and on small made-up graphs."""

from __future__ import annotations

import os

import pytest

from linkrank.operators.chains import follow_pointers, with_positions
from linkrank.plans import wiki, wiki_pages, wiki_pages_sql, wiki_topics
from tests.conftest import table_dir
from tests.frames import assert_same_rows, duckdb_rows

JOBS = {
    "link_label_targets": (wiki_pages.link_label_targets, wiki_pages_sql.LINK_LABEL_TARGETS_SQL),
    "page_link_changes": (wiki_pages.page_link_changes, wiki_pages_sql.PAGE_LINK_CHANGES_SQL),
    "page_rank_history": (wiki_pages.page_rank_history, wiki_pages_sql.PAGE_RANK_HISTORY_SQL),
    "resolve_redirects": (wiki_pages.resolve_redirects, wiki_pages_sql.RESOLVE_REDIRECTS_SQL),
    "ranked_search_index": (wiki_pages.ranked_search_index, wiki_pages_sql.RANKED_SEARCH_INDEX_SQL),
    "rank_by_namespace_share": (wiki.rank_by_namespace_share, wiki_pages_sql.RANK_BY_NAMESPACE_SHARE_SQL),
    "topic_members": (wiki_topics.topic_members, wiki_pages_sql.TOPIC_MEMBERS_SQL),
    "dump_to_topic_tree": (wiki_topics.dump_to_topic_tree, wiki_pages_sql.DUMP_TO_TOPIC_TREE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_its_answer_sql(spark, name):
    job, sql = JOBS[name]
    base = table_dir("sf0.01")
    assert_same_rows(job(spark, base).toPandas(), duckdb_rows(sql, base))


def _dump(spark, folder: str, blocks: list[tuple[str, str | None, str]]) -> str:
    """A made-up dump of ``(title, time stamp, body)`` blocks."""
    def record(title, stamp, body):
        revision = f"<timestamp>{stamp}</timestamp>" if stamp else ""
        return f"<page><title>{title}</title><revision>{revision}<text>{body}</text></revision></page>"

    rows = [(i, "made-up.xml", i, record(*block)) for i, block in enumerate(blocks)]
    (spark.createDataFrame(rows, "record_id long, dump_file string, byte_offset long, record string")
     .selectExpr("record_id", "dump_file", "byte_offset", "timestamp'2024-03-01' AS scanned_at", "record")
     .write.parquet(os.path.join(folder, "wiki_dump.parquet")))
    return folder


def test_redirects_follow_chains_and_report_loops_and_missing_pages(spark, out_dir):
    base = _dump(spark, out_dir, [
        ("A", "2", "#redirect [[B b|x]]"), ("B b", "1", " \n#REDIRECT[[C#part]]"), ("C", "1", "text"),
        ("L", "1", "#REDIRECT [[M]]"), ("M", "1", "#REDIRECT [[L]]"), ("Into", "1", "#REDIRECT [[L]]"),
        ("Self", "1", "#REDIRECT [[Self]]"), ("Gone", "1", "#REDIRECT [[Nowhere]]"),
        ("Was", "1", "#REDIRECT [[C]]"), ("Was", "2", "now an article"), ("Open", None, "#REDIRECT [[C"),
    ])
    rows = {r.page: (r.target, r.final, r.hops, r.status) for r in wiki_pages.resolve_redirects(spark, base).collect()}
    assert rows == {
        "A": ("B_b", "C", 2, "ok"), "B_b": ("C", "C", 1, "ok"), "Gone": ("Nowhere", "Nowhere", 1, "missing"),
        "L": ("M", None, None, "loop"), "M": ("L", None, None, "loop"), "Into": ("L", None, None, "loop"),
        "Self": ("Self", None, None, "loop"),
    }


def test_changes_compare_each_version_with_the_one_before(spark, out_dir):
    base = _dump(spark, out_dir, [
        ("P", "2024", "[[Aa]] [[Bb]]"), ("P", None, "[[Aa]] [[Aa]]"), ("P", "2025", ""), ("Q", "2023", "[[Aa|b]]"),
    ])
    rows = {(r.page, r.record_id, r.target, r.change) for r in wiki_pages.page_link_changes(spark, base).collect()}
    assert rows == {("P", 1, "Aa", "added"), ("P", 0, "Bb", "added"), ("P", 2, "Aa", "removed"), ("P", 2, "Bb", "removed"),
                    ("Q", 3, "Aa", "added")}


def test_links_are_those_of_the_last_version_before_a_date(spark, out_dir):
    base = _dump(spark, out_dir, [
        ("P", None, "[[Old]]"), ("P", "2024-03-07T23:59:59Z", "[[Aa]] [[Aa]]"), ("P", "2024-03-08T00:00:00Z", ""), ("Q", "2024-04-01", "[[P1]]"),
    ])
    found = {(r.as_of, r.page): r.targets for r in wiki_pages.links_as_of(
        wiki.read_dump(spark, base), ["2024-01-01", "2024-03-08", "2024-03-09", "2024-05-01"]).collect()}
    assert found == {("2024-01-01", "P"): ["Old"], ("2024-03-08", "P"): ["Aa", "Aa"], ("2024-03-09", "P"): [], ("2024-05-01", "P"): [],
                     ("2024-05-01", "Q"): ["P1"]}


def test_labels_are_what_a_reader_sees(spark, out_dir):
    base = _dump(spark, out_dir, [("P", "1", "[[A_b|the c]] [[A b#d]] [[Xy| ]] [[Zz|the_c]] [[A b|the c]]")])
    rows = {(r.label, r.target): (r.links, round(r.share, 3)) for r in wiki_pages.link_label_targets(spark, base).collect()}
    assert rows == {("the c", "A_b"): (2, 0.667), ("the c", "Zz"): (1, 0.333), ("A b#d", "A_b"): (1, 1.0)}


def test_members_go_to_the_nearest_leader_and_then_to_the_higher_ranked(spark):
    leaders = spark.createDataFrame([("x", 2.0), ("y", 3.0), ("z", 3.0)], "page string, rank double")
    links = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "b"), ("b", "a"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "c")],
                                  "src string, dst string")
    rows = {(r.page, r.leader, r.distance) for r in wiki_topics.nearest_leaders(leaders, links).collect() if r.distance}
    assert rows == {("a", "x", 1), ("b", "y", 1), ("c", "y", 2), ("d", "y", 3)}


def test_positions_are_gapless_over_many_partitions(spark):
    rows = with_positions(spark.range(0, 5000, 1, 7).selectExpr("id", "id % 3 AS k"), "k", "id").collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.position)] == sorted(range(5000), key=lambda i: (i % 3, i))
    assert sorted(r.position for r in rows) == list(range(5000))


def test_pointers_of_a_long_chain_are_followed_to_the_end(spark):
    chain = spark.range(1, 101).selectExpr("id AS node", "id - 1 AS next")
    assert {(r.node, r.end, r.hops) for r in follow_pointers(chain).collect()} == {(i, 0, i) for i in range(1, 101)}
    assert follow_pointers(chain.limit(0)).collect() == []
