"""Text sources and sinks: the tagged-record scan, state lines, ranking and leader lines.

All lines and dump text below are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkrank.sources import state_lines as SL
from linkrank.sources.dump import scan_tagged_records


def _blocks(n: int) -> list[str]:
    return [f"<page>\n  <title>P{i}</title>\n  <text>[[P{(i + 1) % n}]] body {i}\n</text>\n</page>" for i in range(n)]


def test_scan_keeps_every_complete_block_across_many_splits(spark, tmp_path):
    blocks = _blocks(200)
    folder = tmp_path / "dumps"
    folder.mkdir()
    # One file with a header, text between blocks, and a last block cut off.
    (folder / "one.xml").write_text(
        "<mediawiki>\n" + "\nstray text\n".join(blocks[:150]) + "\n<page><title>Cut</title><text>[[X]]",
        encoding="utf-8",
    )
    (folder / "two.xml").write_text("<mediawiki>\n" + "\n".join(blocks[150:]) + "\n</mediawiki>\n",
                                    encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        scanned = scan_tagged_records(spark, str(folder))
        assert scanned.rdd.getNumPartitions() > 10
        rows = scanned.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r.record for r in rows) == sorted(blocks)
    assert {r.file for r in rows} == {"one.xml", "two.xml"}
    assert sum(r.file == "two.xml" for r in rows) == 50


def test_state_line_parsing_rules(spark):
    lines = [
        "!3!A\t1.5\tB ,  C, , D ",
        "!!!\t1.0\tX",
        '"Q"\t2.0\tB ',
        "Lone\t9.5E-5",
        "Empty\t1.0\t\r",
        "Bad\tn/a\tB",
        "",
        "NoTab",
        "\t1.0\tB",
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id INT, line STRING")
    rows = {r.id: r for r in SL.parse_state_lines(df).collect()}
    assert (rows[0].page, rows[0].rank, rows[0].links, rows[0].round, rows[0].ok) == ("A", 1.5, ["B", "C", "D"], 3, True)
    assert (rows[1].page, rows[1].round, rows[1].links) == ("!!!", 0, ["X"])
    assert (rows[2].page, rows[2].links) == ('"Q"', ["B"])
    assert (rows[3].rank, rows[3].links) == (9.5e-5, [])
    assert (rows[4].page, rows[4].links, rows[4].ok) == ("Empty", [], True)
    for i in (5, 6, 7, 8):
        assert rows[i].ok is False and rows[i].page is None and rows[i].rank is None


def test_state_lines_round_trip(spark, out_dir):
    state = spark.createDataFrame(
        [("A", 1.25, ["B", "B", "A"]), ("B", 0.15, []), ("C d", 3.0e-7, ["Red"])],
        "page STRING, rank DOUBLE, links ARRAY<STRING>",
    )
    SL.write_link_state(state, f"{out_dir}/state")
    text = [r.value for r in spark.read.text(f"{out_dir}/state").collect()]
    assert "B\t0.15\t" in text and not any(line.endswith(" ") for line in text)
    back = SL.read_link_state(spark, f"{out_dir}/state").where("ok")
    assert sorted((r.page, r.rank, r.links) for r in back.collect()) == sorted(
        (r.page, r.rank, r.links) for r in state.collect())


def test_leader_lines_carry_the_round(spark, out_dir):
    leaders = spark.createDataFrame([(1, "B", 2.5), (0, "A", 1.0)], "round INT, page STRING, rank DOUBLE")
    SL.write_topic_leaders(leaders, f"{out_dir}/leaders")
    lines = sorted(r.value for r in spark.read.text(f"{out_dir}/leaders").collect())
    assert lines == ["@0\tA\t1.0", "@1\tB\t2.5"]


def test_ranking_lines_are_globally_sorted_in_part_file_order(spark, out_dir):
    ranking = spark.range(5000).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("page"),
        (F.rand(7) * 10).alias("rank"),
    ).repartition(8)
    SL.write_ranking(ranking, f"{out_dir}/ranking")
    folder = f"{out_dir}/ranking"
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    values = []
    for part in parts:
        with open(os.path.join(folder, part), encoding="utf-8") as handle:
            values.extend(float(line.split("\t")[0]) for line in handle)
    assert len(values) == 5000
    assert values == sorted(values)


def test_link_graph_from_dump_files_equals_the_graph_of_the_same_blocks(spark, tmp_path):
    from linkrank.operators import wiki as WK
    from linkrank.plans.wiki import build_link_graph

    blocks = _blocks(120) + ["<page><title>Two Words</title><text>[[P1]] [[P1|again]] [[Missing]]</text></page>"]
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "all.xml").write_text("<mediawiki>\n" + "\n".join(blocks) + "\n</mediawiki>\n", encoding="utf-8")
    graph = {r.page: r.links for r in build_link_graph(spark, str(folder)).collect()}
    table = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "record_id BIGINT, record STRING")
    expected = {r.page: r.links for r in WK.build_adjacency(WK.link_edges(table)).collect()}
    assert graph == expected
    assert graph["Two_Words"] == ["Missing", "P1", "P1"]


def test_malformed_blocks_and_lines_go_to_quarantine(spark, tmp_path):
    from linkrank.plans import saved_state, wiki
    from tests.conftest import table_dir

    base = table_dir("sf0.01")
    quality = wiki.dump_block_quality(spark, base, quarantine_dir=str(tmp_path / "blocks"))
    bad_blocks = {r.record_id for r in quality.where("status != 'ok'").collect()}
    held = spark.read.parquet(str(tmp_path / "blocks"))
    assert bad_blocks and {r.record_id for r in held.collect()} == bad_blocks
    assert held.where("status = 'ok' OR record IS NULL").count() == 0

    parsed = saved_state.parse_link_state(spark, base, quarantine_dir=str(tmp_path / "lines"))
    bad_lines = {r.line_id for r in parsed.where("NOT ok").collect()}
    lines = spark.read.parquet(str(tmp_path / "lines"))
    assert bad_lines and {r.line_id for r in lines.collect()} == bad_lines
    assert lines.where("line IS NULL").count() == 0


def test_scan_drops_the_rest_of_a_block_that_began_in_another_file(spark, tmp_path):
    # Made-up dump files; the first two start inside a block.
    blocks = [f"<page><title>T{i}</title>{'x' * 50}</page>" for i in range(200)]
    (tmp_path / "a.xml").write_text("tail of a block</text></page>" + "\n".join(blocks))
    (tmp_path / "b.xml").write_text("</page>")
    (tmp_path / "c.xml").write_text(blocks[0] + "<page>cut off")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = sorted((r["file"], r["record"]) for r in scan_tagged_records(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted([*(("a.xml", b) for b in blocks), ("c.xml", blocks[0])])
