"""Jobs over a wiki dump table: link extraction, graph profiling, ranking and peeling.

Every job takes the Spark session and the folder holding the tables, reads
``wiki_dump`` with its fixed schema, and returns a DataFrame.  Jobs that the
data team runs as batch steps also write their sink (state lines, ranking
lines, leader lines, quarantine tables) into ``out_dir`` — by default a new
folder below the session's shared checkpoint folder.

The graph: vertices are the distinct source names of the accepted links, so a
titled page with no accepted link is not a vertex and links to it are red.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import wikitext as W
from linkrank.operators import rank as R
from linkrank.operators import sketches as S
from linkrank.operators import wiki as WK
from linkrank.operators.topics import peel_topics
from linkrank.session import cut_lineage, fresh_dir
from linkrank.sources import state_lines as SL
from linkrank.sources.dump import scan_tagged_records
from linkrank.sources.tables import read_table

RANK_STEPS = 10
LATE_AFTER = "2 days"


def read_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wiki_dump")


# ---------------------------------------------------------------------------
# Extraction
# ---------------------------------------------------------------------------

def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and first-revision body of every distinct usable block."""
    return WK.extract_pages(read_dump(spark, base_dir))


def extract_link_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bracketed token of each usable body, before link filtering."""
    return WK.block_tokens(read_dump(spark, base_dir))


def filter_article_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the tokens that are links to articles."""
    return WK.filter_article_links(extract_link_tokens(spark, base_dir))


def link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted article link as a ``(src, dst)`` edge, repeats kept."""
    return WK.link_edges(read_dump(spark, base_dir))


# ---------------------------------------------------------------------------
# The link graph
# ---------------------------------------------------------------------------

class DumpGraph:
    """Edges and vertices of one dump, parsed once and cached for several uses."""

    def __init__(self, spark: SparkSession, base_dir: str, normalize_titles: bool = True,
                 cache: bool = False):
        blocks = WK.block_links(read_dump(spark, base_dir))
        self.blocks = blocks.persist() if cache else blocks
        src = F.col("src") if normalize_titles else F.col("title")
        self.edges = WK.explode_entries(self.blocks, F.col("targets"), "dst", src.alias("src"))
        self.ranks0 = WK.graph_ranks(self.edges)

    def vertices(self) -> DataFrame:
        return self.ranks0.select("page")

    def ranked(self, steps: int = RANK_STEPS) -> DataFrame:
        """``(page, rank, out_degree)`` after ``steps`` steps, checkpointed."""
        return R.pagerank(self.ranks0, self.edges, steps)

    def close(self) -> None:
        self.blocks.unpersist()


def dump_to_link_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Initial link graph of the dump: one ``(page, 1.0, sorted links)`` row per page.

    Saves the state as text lines ``page<TAB>rank<TAB>link, link, …``.
    """
    state = cut_lineage(WK.build_adjacency(WK.link_edges(read_dump(spark, base_dir))))
    SL.write_link_state(state, out_dir or fresh_dir(spark, "dump_to_link_state"))
    return state


def build_link_graph(spark: SparkSession, path: str, normalize_titles: bool = True) -> DataFrame:
    """Initial link graph straight from dump XML files: ``(page, 1.0, sorted links)``.

    The files at ``path`` are scanned in parallel into ``<page>`` blocks
    (see :func:`~linkrank.sources.dump.scan_tagged_records`); each scanned
    block is one block, so it gets an id from its position in the scan.  The
    rest is the same plan as :func:`dump_to_link_state`: parse, explode,
    one aggregation by page.
    """
    blocks = scan_tagged_records(spark, path).select(
        F.monotonically_increasing_id().alias("record_id"), "record"
    )
    return WK.build_adjacency(WK.link_edges(blocks, normalize_titles=normalize_titles))


def _ranking(spark: SparkSession, base_dir: str, normalize_titles: bool, out_dir: str | None,
             purpose: str) -> DataFrame:
    graph = DumpGraph(spark, base_dir, normalize_titles, cache=True)
    try:
        ranked = graph.ranked().select("page", "rank")
    finally:
        graph.close()
    SL.write_ranking(ranked, out_dir or fresh_dir(spark, purpose))
    return R.order_by_rank(ranked)


def dump_to_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank of every page after ten steps, lowest first; saves ranking lines."""
    return _ranking(spark, base_dir, True, out_dir, "dump_to_ranking")


def dump_to_ranking_literal(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranking where page names keep their spaces but link targets get underscores.

    Reproduces the legacy behaviour in which a title with a space can never
    receive rank (it ends at 0.15 after any step).
    """
    return _ranking(spark, base_dir, False, out_dir, "dump_to_ranking_literal")


def top_pages(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important pages after ten steps, best first, with 1-based positions.

    The whole graph is ranked; only the report is cut to ``k`` rows (a
    top-k sort, no global ordering of all pages).
    """
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranked = graph.ranked()
    finally:
        graph.close()
    best = ranked.orderBy(F.col("rank").desc(), F.col("page").asc()).limit(k)
    return best.select(
        F.row_number().over(_rank_order_window()).cast("int").alias("position"), "page", "rank"
    )


def _rank_order_window():
    return Window.orderBy(F.col("rank").desc(), F.col("page").asc())


def rank_mass_by_step(spark: SparkSession, base_dir: str, steps: int = RANK_STEPS) -> DataFrame:
    """Total and largest rank after each step 0 … ``steps``: how much rank leaks away."""
    graph = DumpGraph(spark, base_dir, cache=True)
    rank_graph = R.RankGraph.build(graph.ranks0, graph.edges)
    current = rank_graph.ranks
    parts = []
    try:
        for k in range(0, steps + 1):
            if k > 0:
                current = rank_graph.step(current)
                if k % R.DEFAULT_CHECKPOINT_EVERY == 0 or k == steps:
                    current = cut_lineage(current)
            parts.append(current.agg(
                F.lit(k).alias("step"), F.count(F.lit(1)).alias("pages"),
                F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"),
            ))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return cut_lineage(result)
    finally:
        rank_graph.close()
        graph.close()


def rank_by_namespace_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages and rank of names with a namespace prefix (any colon), and of all others, after ten steps.

    Always two rows; ``share`` is null when no page is ranked.
    """
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranked = graph.ranked()
    finally:
        graph.close()
    sums = ranked.groupBy(F.col("page").contains(":").alias("namespaced")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"))
    both = spark.range(2).select((F.col("id") == 1).alias("namespaced")).join(sums, "namespaced", "left")
    none = F.lit(0.0)
    # Two rows, so the unpartitioned total is bounded.
    total = F.sum("rank_sum").over(Window.partitionBy())
    return both.select("namespaced", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                       F.coalesce("rank_sum", none).alias("rank_sum"), (F.coalesce("rank_sum", none) / total).alias("share"))


def rank_change_by_step(spark: SparkSession, base_dir: str, steps: int = RANK_STEPS) -> DataFrame:
    """Largest and total absolute rank change of each step 1 … ``steps`` on the dump graph.

    Shows how fast the ranking settles, to choose a step count or a tolerance.
    Each step carries every page's previous rank through its own aggregation,
    so the change needs no extra join; only one small row per step is kept.
    """
    graph = DumpGraph(spark, base_dir, cache=True)
    rank_graph = R.RankGraph.build(graph.ranks0, graph.edges)
    current = rank_graph.ranks
    parts = []
    try:
        for k in range(1, steps + 1):
            stepped = cut_lineage(rank_graph.step(current, keep_previous=True))
            change = F.abs(F.col("rank") - F.col("previous"))
            parts.append(stepped.agg(
                F.lit(k).alias("step"), F.max(change).alias("max_change"), F.sum(change).alias("total_change"),
            ))
            current = stepped.drop("previous")
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return cut_lineage(result)
    finally:
        rank_graph.close()
        graph.close()


def pagerank_to_tolerance(spark: SparkSession, base_dir: str, tolerance: float = 1e-10,
                          max_steps: int = 500) -> DataFrame:
    """Rank the dump graph until no rank moves more than ``tolerance`` in a step."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranks, steps = R.pagerank_until_stable(graph.ranks0, graph.edges, tolerance, max_steps)
    finally:
        graph.close()
    return ranks.select("page", "rank", F.lit(steps).cast("int").alias("steps"))


def dump_to_topic_leaders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten rounds of peeling locally top-ranked pages off the dump graph; saves leader lines."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        leaders = cut_lineage(peel_topics(graph.ranks0, graph.edges))
    finally:
        graph.close()
    SL.write_topic_leaders(leaders, out_dir or fresh_dir(spark, "dump_to_topic_leaders"))
    return leaders


def leader_round_sizes(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Leaders per round 0 … 9 and the pages still unpicked after each round."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranks0 = cut_lineage(graph.ranks0)
        leaders = cut_lineage(peel_topics(ranks0, graph.edges, rounds=rounds))
    finally:
        graph.close()
    pages = ranks0.count()
    per_round = leaders.groupBy("round").agg(F.count(F.lit(1)).alias("leaders"))
    all_rounds = spark.range(rounds).select(F.col("id").cast("int").alias("round"))
    sizes = all_rounds.join(per_round, "round", "left").select(
        "round", F.coalesce("leaders", F.lit(0)).cast("long").alias("leaders")
    )
    # ``sizes`` has exactly ``rounds`` rows, so this unpartitioned running sum is bounded.
    picked = F.sum("leaders").over(Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0))
    return sizes.select("round", "leaders", (F.lit(pages) - picked).cast("long").alias("left"))


# ---------------------------------------------------------------------------
# Graph profiles
# ---------------------------------------------------------------------------

def _profile(spark: SparkSession, base_dir: str, describe: Callable[[DumpGraph], DataFrame]) -> DataFrame:
    """What ``describe`` says of the dump's graph, with the dump parsed only once."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        return cut_lineage(describe(graph))
    finally:
        graph.close()


def _in_link_stats(edges: DataFrame) -> DataFrame:
    """Per target: in_edges (occurrences), in_pages (distinct sources), from_other (any u != v)."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sum("n").alias("in_edges"),
        F.count(F.lit(1)).alias("in_pages"),
        F.max((F.col("src") != F.col("dst")).cast("int")).alias("from_other"),
    )


def most_linked_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-links of every page: by occurrences and by distinct linking pages."""
    graph = DumpGraph(spark, base_dir)
    stats = _in_link_stats(graph.edges)
    return graph.vertices().join(stats, "page", "left").select(
        "page",
        F.coalesce("in_edges", F.lit(0)).cast("long").alias("in_edges"),
        F.coalesce("in_pages", F.lit(0)).cast("long").alias("in_pages"),
    )


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that no other page links to (self-links do not count), with their out-degree."""
    def describe(graph: DumpGraph) -> DataFrame:
        # Distinct first, so that a page linked from everywhere is one row of the join.
        linked = graph.edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("page")).distinct()
        return graph.ranks0.join(linked, "page", "left_anti").select(
            "page", F.col("out_degree").cast("int").alias("out_links")
        )

    return _profile(spark, base_dir, describe)


def out_degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pages have each out-degree."""
    graph = DumpGraph(spark, base_dir)
    return graph.ranks0.groupBy(F.col("out_degree").cast("int").alias("out_degree")).agg(
        F.count(F.lit(1)).alias("pages")
    )


def self_linking_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that link to themselves, with the number of such links."""
    edges = WK.link_edges(read_dump(spark, base_dir))
    return edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("page")).agg(
        F.count(F.lit(1)).alias("self_links")
    )


def mutual_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct pages linking to each other, with link counts each way.

    Each edge is keyed by its unordered pair, so one aggregation (with partial
    map-side counts) sees both directions; no self-join of the edge table.
    """
    edges = WK.link_edges(read_dump(spark, base_dir)).where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    counts = edges.groupBy(a.alias("page_a"), b.alias("page_b")).agg(
        F.count_if(forward).cast("long").alias("a_to_b"),
        F.count_if(~forward).cast("long").alias("b_to_a"),
    )
    return counts.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def red_link_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted pages: link targets that are not pages, with occurrences and distinct sources.

    Links are counted per target before the join, so each target is one row of it.
    """
    return _profile(spark, base_dir, lambda graph: (
        _in_link_stats(graph.edges).join(graph.vertices(), "page", "left_anti").select(
            F.col("page").alias("target"), F.col("in_edges").cast("long").alias("edges"),
            F.col("in_pages").alias("sources"),
        )
    ))


def red_link_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all link occurrences that point to no page of the graph."""
    def describe(graph: DumpGraph) -> DataFrame:
        linked = graph.edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n"))
        flagged = linked.join(graph.vertices().withColumn("is_page", F.lit(True)), "page", "left")
        none = F.lit(0).cast("long")
        sums = flagged.agg(
            F.coalesce(F.sum(F.when(F.col("is_page").isNull(), F.col("n"))), none).alias("hits"),
            F.coalesce(F.sum("n"), none).alias("total"),
        )
        return sums.withColumn("estimate", F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double")))

    return _profile(spark, base_dir, describe)


def dead_end_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titled pages without any accepted link: not vertices, yet possibly linked to."""
    def describe(graph: DumpGraph) -> DataFrame:
        names = graph.blocks.groupBy(F.col("src").alias("page")).agg(
            F.count(F.lit(1)).alias("blocks")
        )
        dead = names.join(graph.vertices(), "page", "left_anti")
        linked = graph.edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("linked_from"))
        return dead.join(linked, "page", "left").select(
            "page", "blocks", F.coalesce("linked_from", F.lit(0)).cast("long").alias("linked_from")
        )

    return _profile(spark, base_dir, describe)


def link_graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile: edges, vertices, repeats, self-links, red links, orphans, top rank."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranked = graph.ranked()
        pairs = graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        pages = ranked.select(F.col("page").alias("dst"), F.lit(True).alias("is_page"))
        pair_rows = pairs.join(pages, "dst", "left").select(
            F.col("n"), (F.col("src") == F.col("dst")).alias("is_self"),
            F.col("is_page").isNull().alias("is_red"),
            F.lit(None).cast("double").alias("rank"), F.lit(None).cast("boolean").alias("orphan"),
        )
        in_other = graph.edges.where(F.col("src") != F.col("dst")).select(
            F.col("dst").alias("page"), F.lit(True).alias("has_in")
        ).distinct()
        vertex_rows = ranked.join(in_other, "page", "left").select(
            F.lit(None).cast("long").alias("n"), F.lit(None).cast("boolean").alias("is_self"),
            F.lit(None).cast("boolean").alias("is_red"), F.col("rank"),
            F.col("has_in").isNull().alias("orphan"),
        )
        rows = pair_rows.unionByName(vertex_rows)
        summary = rows.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("edges"),
            F.count("rank").cast("long").alias("vertices"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.count("n")).cast("long").alias("repeated_edges"),
            F.coalesce(F.sum(F.when(F.col("is_self"), F.col("n"))), F.lit(0)).cast("long").alias("self_links"),
            F.coalesce(F.sum(F.when(F.col("is_red"), F.col("n"))), F.lit(0)).cast("long").alias("red_links"),
            F.count_if(F.col("orphan")).cast("long").alias("orphans"),
            F.max("rank").alias("top_rank"),
        )
        return cut_lineage(summary)
    finally:
        graph.close()


# ---------------------------------------------------------------------------
# Block-level checks
# ---------------------------------------------------------------------------

def _file_start(dump: DataFrame) -> DataFrame:
    return dump.groupBy("dump_file").agg(F.min("scanned_at").alias("file_start"))


def _late(col_scanned: str = "scanned_at") -> F.Column:
    return F.col(col_scanned) > F.col("file_start") + F.expr(f"INTERVAL {LATE_AFTER}")


def dump_block_quality(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every distinct block (ok, cut_off, no_title, unclosed_text) and lateness.

    Malformed blocks are written, with their raw record, to a quarantine table.
    The per-file first scan time is a tiny aggregate joined back; the planner
    broadcasts it at run time when it is small.
    """
    dump = read_dump(spark, base_dir)
    record = F.col("record")
    status = (
        F.when(~W.is_complete_block(record), "cut_off")
        .when(~W.has_title(record), "no_title")
        .when(W.has_unclosed_body(record), "unclosed_text")
        .otherwise("ok")
    )
    checked = dump.select(
        "record_id", "dump_file", "byte_offset", "scanned_at", status.alias("status"),
        F.when(status != "ok", record).alias("record"),
    ).dropDuplicates(["record_id"])
    flagged = checked.join(_file_start(dump), "dump_file").select(
        "record_id", "dump_file", "byte_offset", "status", _late().alias("late"), "record"
    )
    flagged = cut_lineage(flagged)
    SL.write_quarantine(flagged.where(F.col("status") != "ok"),
                        quarantine_dir or fresh_dir(spark, "dump_block_quarantine"))
    return flagged.select("record_id", "dump_file", "byte_offset", "status", "late")


def dump_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file: blocks, usable blocks, extracted links and late blocks."""
    dump = read_dump(spark, base_dir)
    record = F.col("record")
    usable = W.is_usable_block(record)
    per_block = dump.select(
        "record_id", "dump_file", "scanned_at", usable.alias("usable"),
        F.when(usable, F.size(W.link_targets(W.block_body(record)))).otherwise(0).alias("edges"),
    ).dropDuplicates(["record_id"])
    with_start = per_block.join(_file_start(dump), "dump_file")
    return with_start.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if("usable").cast("long").alias("usable"),
        F.sum("edges").cast("long").alias("edges"),
        F.count_if(_late()).cast("long").alias("late_blocks"),
    )


def title_block_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles found in more than one usable block (they merge into one page)."""
    dump = read_dump(spark, base_dir)
    record = F.col("record")
    blocks = dump.where(W.is_usable_block(record)).select(
        "record_id", "dump_file", "scanned_at", W.block_title(record).alias("title")
    ).dropDuplicates(["record_id"])
    counts = blocks.groupBy("title").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.countDistinct("dump_file").alias("files"),
        F.min("scanned_at").alias("first_scanned"),
        F.max("scanned_at").alias("last_scanned"),
    )
    return counts.where(F.col("blocks") >= 2)


# ---------------------------------------------------------------------------
# Approximate answers with bounded memory
# ---------------------------------------------------------------------------

def approx_distinct_link_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct link targets."""
    return S.approx_distinct(link_edges(spark, base_dir), ["dst"], "targets_estimate", 0.004)


def approx_top_linked_targets(spark: SparkSession, base_dir: str, support: float = 0.005,
                              k: int = 100) -> DataFrame:
    """Most linked-to targets: every target above ``support`` of all links, with counts.

    Fails when more than ``k`` targets qualify, rather than leave some out.
    """
    found = S.heavy_hitters(link_edges(spark, base_dir), "dst", support)
    if found.count() > k:
        raise ValueError(f"more than {k} targets hold over {support:.2%} of all links each; raise support or k")
    return found.select(F.col("item").alias("target"), F.col("count").alias("count_estimate"))


def approx_rank_quantiles(spark: SparkSession, base_dir: str,
                          quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate rank quantiles after ten steps (values are actual ranks)."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        ranked = graph.ranked()
    finally:
        graph.close()
    return S.quantiles(ranked, "rank", quantiles)
