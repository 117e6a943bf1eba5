"""Jobs over a wiki dump that describe single pages: their words, link labels, redirects and history.

Each job takes the Spark session and the folder holding ``wiki_dump``, and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import wikitext as W
from linkrank.functions.ranking import tie_key
from linkrank.operators.chains import follow_pointers, with_positions
from linkrank.operators.rank import pagerank
from linkrank.operators.wiki import explode_entries
from linkrank.plans.wiki import DumpGraph, filter_article_links, read_dump
from linkrank.session import cut_lineage

#: Days on which the link graph is looked at.
HISTORY_DATES = ("2024-03-08", "2024-03-15", "2024-03-22", "2024-03-29", "2024-04-05")

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _page_name() -> Column:
    return W.title_to_name(W.block_title("record"))


def link_label_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary of link labels: the pages each visible link text leads to, and how often.

    ``share`` is the part of a label's links that lead to the target.
    """
    links = filter_article_links(spark, base_dir).select(
        W.link_label("token").alias("label"), W.link_target("token").alias("target"))
    counts = cut_lineage(links.where("label != '' and target != ''").groupBy("label", "target")
                         .agg(F.count(F.lit(1)).alias("links")))
    totals = counts.groupBy("label").agg(F.sum("links").alias("total"))
    return counts.join(totals, "label").select("label", "target", "links", (F.col("links") / F.col("total")).alias("share"))


def page_link_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article links that each version of a page added or removed, against the version before it.

    Versions are ordered by their first time stamp, a missing one first, and
    then by ``record_id``; a first version adds all its links.  Each version is
    joined to the one at the place before its own, so a page with very many
    versions is spread over many tasks.
    """
    versions = read_dump(spark, base_dir).where(W.is_usable_block("record")).select(
        "record_id", _page_name().alias("page"), W.first_timestamp("record").alias("stamp"),
        F.array_distinct(W.link_targets(W.block_body("record"))).alias("targets"),
    ).distinct()
    placed = cut_lineage(with_positions(versions, "page", F.col("stamp").asc_nulls_first(), "record_id"))
    before = placed.select((F.col("position") + 1).alias("position"), F.col("page").alias("old_page"),
                           F.col("targets").alias("old_targets"))
    old = F.when(F.col("page") == F.col("old_page"), F.col("old_targets")).otherwise(F.array().cast("array<string>"))
    compared = placed.join(before, "position", "left").select("page", "record_id", "targets", old.alias("old"))

    def marked(targets: Column, change: str) -> Column:
        return F.transform(targets, lambda t: F.struct(t.alias("target"), F.lit(change).alias("change")))

    changes = F.concat(marked(F.array_except("targets", "old"), "added"), marked(F.array_except("old", "targets"), "removed"))
    return explode_entries(compared, changes, "entry", "page", "record_id").select("page", "record_id", "entry.*")


def links_as_of(dump: DataFrame, dates: Sequence[str]) -> DataFrame:
    """``(as_of, page, targets)``: the links of every page as they stood at the start of each date.

    In force is a page's latest version from before the date; versions without a
    time stamp are older than all others.  Each task keeps one version per page
    and date, so a page that is dumped again on every edit stays cheap.
    """
    stamp = F.col("stamp")
    seen = F.filter(F.array(*map(F.lit, dates)), lambda date: stamp.isNull() | (stamp < F.concat(date, F.lit("T00:00:00Z"))))
    versions = dump.where(W.is_usable_block("record")).select(
        "record_id", _page_name().alias("page"), W.first_timestamp("record").alias("stamp"), W.link_targets(W.block_body("record")).alias("targets"))
    latest = F.max(F.struct("stamp", "record_id", "targets"))["targets"]
    return versions.select("*", F.explode(seen).alias("as_of")).groupBy("as_of", "page").agg(latest.alias("targets"))


def page_rank_history(spark: SparkSession, base_dir: str, dates: Sequence[str] = HISTORY_DATES) -> DataFrame:
    """Rank of every page in the link graph as it stood at the start of each date.

    The graphs of all dates are ranked together as one graph whose names begin
    with the date, so no link leads from one date to another.
    """
    def dated(name: str) -> Column:
        return F.concat("as_of", F.lit("/"), name)

    linked = cut_lineage(links_as_of(read_dump(spark, base_dir), dates).where(F.size("targets") > 0))
    ranks = linked.select(dated("page").alias("page"), F.lit(1.0).alias("rank"), F.size("targets").cast("long").alias("out_degree"))
    links = explode_entries(linked, F.col("targets"), "target", "as_of", "page").select(
        dated("page").alias("src"), dated("target").alias("dst"))
    return pagerank(ranks, links).select(F.substring_index("page", "/", 1).cast("date").alias("as_of"),
                                         F.expr("substr(page, 12)").alias("page"), "rank")


def resolve_redirects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page each redirect finally leads to: ``ok``, or ``missing`` from the dump, or a ``loop``.

    The newest block of a name decides whether it is a redirect.
    """
    newest = F.max(F.struct("stamp", "record_id", "target"))["target"]
    names = cut_lineage(read_dump(spark, base_dir).where(W.is_usable_block("record")).select(
        _page_name().alias("page"), W.first_timestamp("record").alias("stamp"), "record_id",
        W.redirect_target(W.block_body("record")).alias("target"),
    ).groupBy("page").agg(newest.alias("target")))
    redirects = names.where(F.col("target").isNotNull())
    ends = follow_pointers(redirects.select(F.col("page").alias("node"), F.col("target").alias("next")))
    known = names.select(F.col("page").alias("end"), F.lit(True).alias("known"))
    status = F.when(F.col("end").isNull(), "loop").when(F.col("known"), "ok").otherwise("missing")
    return (redirects.join(ends.withColumnRenamed("node", "page"), "page").join(known, "end", "left")
            .select("page", "target", F.col("end").alias("final"), F.col("hops").cast("int").alias("hops"),
                    status.alias("status")))


def ranked_search_index(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each word of the dump, the ``k`` most important pages that hold it.

    ``matches`` counts all ranked pages with the word.  Spark keeps no more than
    ``k`` pages per word and task before the shuffle, so a word that every
    page holds stays cheap.
    """
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranked = graph.ranked().select("page", "rank")
    finally:
        graph.close()
    content = F.concat_ws(" ", W.block_title("record"), W.block_body("record"))
    words = F.transform(F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0), F.lower)
    blocks = read_dump(spark, base_dir).where(W.is_usable_block("record")).select(
        _page_name().alias("page"), F.array_distinct(words).alias("words"))
    held = explode_entries(blocks, F.col("words"), "word", "page").distinct()
    found = cut_lineage(held.join(ranked, "page"))
    best_first = Window.partitionBy("word").orderBy(tie_key(F.col("rank")).desc(), "page")
    best = found.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    matches = found.groupBy("word").agg(F.count(F.lit(1)).alias("matches"))
    return best.join(matches, "word").select("word", "position", "page", "rank", "matches")
