"""Link extraction on small hand-built dump blocks, one odd case per line.

The page texts below are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linkrank.operators import wiki as WK
from linkrank.sources.tables import WIKI_DUMP
from tests import brute


def _block(title: str, *bodies: str) -> str:
    revisions = "".join(f'<revision><text xml:space="preserve">{b}</text></revision>\n' for b in bodies)
    return f"<page>\n<title>{title}</title>\n<ns>0</ns>\n{revisions}</page>"


BODY = "\n".join([
    "See [[Alpha]] and [[Beta|the beta]] and [[Gamma#History]].",
    "Footnote [1] and reference [12].",
    "Namespaced [[Category:Foo]] and external [https://x.org site].",
    "Punctuated [[Paris, Texas]] and [[AT&amp;T]] and [[#Local]].",
    "Short [[a]] and spaced [[Multi word]] and tripled [[[Triple]]].",
    "Broken [[Across",
    "Lines]] and unicode [[Über Straße]] and [['quoted]] [[-dash]] [[{tmpl]] [[.dot]].",
    "Empty target [[|x]] and label hash [[Delta|no#1]] and long [[" + "x" * 99 + "]].",
])

# The inner part keeps the closing bracket, so [1] and [[a]] have two characters and count.
EXPECTED_TARGETS = ["Alpha", "Beta", "Gamma", "1", "12", "a", "Multi_word", "[Triple", "Über_Straße", "Delta"]


def _dump(spark, rows):
    return spark.createDataFrame(rows, WIKI_DUMP)


def _row(record_id, record, dump_file="a.xml"):
    import datetime as dt
    return (record_id, dump_file, record_id * 100, dt.datetime(2024, 3, 1, 0, 0, record_id % 60), record)


def test_targets_of_every_kind_of_markup(spark):
    dump = _dump(spark, [_row(1, _block("My Page", BODY))])
    edges = WK.link_edges(dump).collect()
    assert {r.src for r in edges} == {"My_Page"}
    assert sorted(r.dst for r in edges) == sorted(EXPECTED_TARGETS)


def test_tokens_keep_one_closing_bracket_and_never_span_lines(spark):
    dump = _dump(spark, [_row(1, _block("T", "x [[A]] y [[B\nC]] [1]"))])
    tokens = [r.token for r in WK.extract_link_tokens(WK.extract_pages(dump)).collect()]
    assert tokens == ["[[A]", "[1]"]


def test_only_the_first_revision_body_counts(spark):
    dump = _dump(spark, [_row(1, _block("T", "[[First]]", "[[Second]]"))])
    assert [r.dst for r in WK.link_edges(dump).collect()] == ["First"]


def test_unusable_blocks_and_copies(spark):
    rows = [
        _row(1, _block("Good", "[[Target]] [[Target]]")),
        _row(1, _block("Good", "[[Target]] [[Target]]")),  # a repeated delivery of block 1
        _row(2, "<page><ns>0</ns><revision><text>[[NoTitle]]</text></revision></page>"),
        _row(3, "<page><title>Cut</title><revision><text>[[Lost]]"),  # cut off before </page>
        _row(4, "<page><title>Open</title><revision><text>[[Unclosed]]</revision></page>"),
        _row(5, '<page><title>Empty</title><revision><text bytes="0" /></revision></page>'),
    ]
    dump = _dump(spark, rows)
    assert Counter((r.src, r.dst) for r in WK.link_edges(dump).collect()) == Counter({("Good", "Target"): 2})
    pages = {r.record_id: r.text for r in WK.extract_pages(dump).collect()}
    assert sorted(pages) == [1, 4, 5]
    assert pages[4] == "" and pages[5] == ""


def test_blocks_sharing_a_title_merge_into_one_state_row(spark):
    rows = [_row(1, _block("Same", "[[B]] [[A]]")), _row(2, _block("Same", "[[A]] [[Same]]"))]
    state = WK.build_adjacency(WK.link_edges(_dump(spark, rows))).collect()
    assert [(r.page, r.rank, r.links) for r in state] == [("Same", 1.0, ["A", "A", "B", "Same"])]


def test_literal_titles_keep_spaces(spark):
    rows = [_row(1, _block("Two Words", "[[Other]]"))]
    edges = WK.link_edges(_dump(spark, rows), normalize_titles=False).collect()
    assert [(r.src, r.dst) for r in edges] == [("Two Words", "Other")]


def test_matches_plain_python_rules_on_the_dirty_copy(spark):
    import os
    from tests.conftest import table_dir
    base = os.path.join(os.path.dirname(table_dir("sf0.01")), "odd")
    if not os.path.isdir(base):
        base = table_dir("sf0.01")
    dump = spark.read.parquet(f"{base}/wiki_dump.parquet")
    rows = [r.asDict() for r in dump.select("record_id", "record").collect()]
    expected = Counter(brute.edges_of_blocks(brute.distinct_blocks(rows)))
    actual = Counter((r.src, r.dst) for r in WK.link_edges(dump).collect())
    assert actual == expected
    assert sum(actual.values()) > 0


def test_record_with_nested_markup_is_one_row(spark):
    body = "[[File:X.png|thumb|see [[Inner]] here]] then [[Outer]]"
    dump = _dump(spark, [_row(1, _block("T", body))])
    tokens = [r.token for r in WK.extract_link_tokens(WK.extract_pages(dump)).collect()]
    assert tokens[0].startswith("[[File:X.png")
    assert [r.dst for r in WK.link_edges(dump).where(F.col("dst") == "Outer").collect()] == ["Outer"]


def test_step_by_step_operators_equal_the_fused_edge_extraction(spark):
    dump = _dump(spark, [_row(1, _block("My Page", BODY)), _row(2, _block("Other Page", "[[My Page]] [[x|y]]"))])
    tokens = WK.filter_article_links(WK.extract_link_tokens(WK.extract_pages(dump)))
    stepwise = Counter((r.src, r.dst) for r in WK.resolve_link_targets(tokens).collect())
    fused = Counter((r.src, r.dst) for r in WK.link_edges(dump).collect())
    assert stepwise == fused
    literal = Counter((r.src, r.dst) for r in WK.resolve_link_targets(tokens, normalize_titles=False).collect())
    assert ("Other Page", "My_Page") in literal
