"""Wiki dump blocks → pages → link tokens → edges → link-graph state.

Input frames carry one raw ``<page>…</page>`` block per row in a ``record``
column, plus a ``record_id``; rows with the same ``record_id`` are copies of
one block and count once.

Copies are removed *after* each block has been reduced to the few columns a
job needs (title, link names, flags) and *before* anything is exploded, so the
de-duplicating shuffle moves link names, never page bodies.  Its partial,
map-side phase also collapses a block that was delivered many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import wikitext as W
from linkrank.functions.ranking import INITIAL_RANK


def explode_entries(df: DataFrame, array, alias: str, *keep) -> DataFrame:
    """One row per entry of ``array`` with the ``keep`` columns; empty arrays give no row.

    Uses ``explode_outer`` and drops the null entries afterwards (entries here
    are never null).  A plain ``explode`` makes the optimizer infer a
    ``size(array) > 0`` filter and push it below the projection, which would
    evaluate the whole parsing expression behind ``array`` a second and third
    time for every block.
    """
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def _distinct_blocks(df: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    Rows sharing a ``record_id`` are identical copies, and every column here is
    derived from the row alone, so a plain ``distinct`` (a hash aggregation with
    a partial, map-side phase) keeps exactly one row per block.
    """
    return df.distinct()


def block_links(dump: DataFrame, *extra: str) -> DataFrame:
    """One row per distinct usable block: ``record_id, title, src, targets`` (+ ``extra``).

    ``src`` is the title with whitespace made ``_``; ``targets`` is the array of
    accepted link targets in text order.
    """
    record = F.col("record")
    usable = dump.where(W.is_usable_block(record))
    compact = usable.select(
        "record_id", *extra,
        W.block_title(record).alias("title"),
        W.link_targets(W.block_body(record)).alias("targets"),
    )
    return _distinct_blocks(compact).withColumn("src", W.title_to_name(F.col("title")))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """``record_id, src, targets`` of every usable block, repeats kept (stream-safe: no shuffle)."""
    record = F.col("record")
    return blocks.where(W.is_usable_block(record)).select(
        "record_id", W.title_to_name(W.block_title(record)).alias("src"),
        W.link_targets(W.block_body(record)).alias("targets"),
    )


def block_edges(parsed: DataFrame) -> DataFrame:
    """``(record_id, src, dst)`` edges of parsed, de-duplicated blocks (stream-safe: no shuffle)."""
    return explode_entries(parsed, F.col("targets"), "dst", "record_id", "src")


def extract_pages(dump: DataFrame) -> DataFrame:
    """``(record_id, title, text)`` for every distinct usable block."""
    record = F.col("record")
    pages = dump.where(W.is_usable_block(record)).select(
        "record_id", W.block_title(record).alias("title"), W.block_body(record).alias("text")
    )
    return _distinct_blocks(pages)


def block_tokens(dump: DataFrame) -> DataFrame:
    """Every bracketed token of each distinct usable block: ``(record_id, title, token)``.

    Tokens are found before copies are removed, so the de-duplicating shuffle
    moves token arrays rather than page bodies.
    """
    record = F.col("record")
    compact = dump.where(W.is_usable_block(record)).select(
        "record_id", W.block_title(record).alias("title"), W.link_tokens(W.block_body(record)).alias("tokens"),
    )
    return explode_entries(_distinct_blocks(compact), F.col("tokens"), "token", "record_id", "title")


def extract_link_tokens(pages: DataFrame) -> DataFrame:
    """Every bracketed token of each page body: ``(record_id, title, token)``, repeats kept."""
    return explode_entries(pages, W.link_tokens(F.col("text")), "token", "record_id", "title")


def filter_article_links(tokens: DataFrame) -> DataFrame:
    """Keep the tokens that are links to articles."""
    return tokens.where(W.is_article_link(F.col("token")))


def resolve_link_targets(tokens: DataFrame, normalize_titles: bool = True) -> DataFrame:
    """``(src, dst)`` edges from accepted tokens; empty targets are dropped.

    With ``normalize_titles`` the source title gets the same whitespace → ``_``
    treatment as targets; without it the title is kept as extracted, so a
    title containing a space never matches any target.
    """
    title = F.col("title")
    src = W.title_to_name(title) if normalize_titles else title
    dst = W.link_target(F.col("token"))
    return tokens.select(src.alias("src"), dst.alias("dst")).where(F.col("dst") != "")


def link_edges(dump: DataFrame, normalize_titles: bool = True, keep_record: bool = False) -> DataFrame:
    """Every accepted article link of the dump as a ``(src, dst)`` edge, repeats kept."""
    blocks = block_links(dump)
    src = F.col("src") if normalize_titles else F.col("title")
    cols = (["record_id"] if keep_record else []) + [src.alias("src")]
    return explode_entries(blocks, F.col("targets"), "dst", *cols)


def build_adjacency(edges: DataFrame, initial_rank: float = INITIAL_RANK) -> DataFrame:
    """Group edges by source into ``(page, rank, links)`` state rows.

    Links keep repeats and self-links and are sorted by code point.  A page
    with no accepted link has no edge and therefore no row.

    Edges are first counted per ``(page, target)`` pair, with map-side partial
    counts, so a page whose blocks repeat many times (a page re-emitted on
    every edit) sends each distinct target once, not once per occurrence; the
    list is rebuilt from the counts.
    """
    return adjacency_of_pairs(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), initial_rank)


def adjacency_of_pairs(pairs: DataFrame, initial_rank: float = INITIAL_RANK) -> DataFrame:
    """The same from counted edges, one row ``(src, dst, n)`` per pair."""
    entries = F.array_sort(F.collect_list(F.struct("dst", F.col("n").cast("int").alias("n"))))
    return pairs.groupBy(F.col("src").alias("page")).agg(
        F.lit(float(initial_rank)).alias("rank"),
        F.flatten(F.transform(entries, lambda e: F.array_repeat(e["dst"], e["n"]))).alias("links"),
    )


def graph_ranks(edges: DataFrame, initial_rank: float = INITIAL_RANK) -> DataFrame:
    """``(page, rank, out_degree)`` of the graph an edge list defines (vertices = sources).

    Equivalent to ranking ``build_adjacency(edges)`` but never materialises a
    page's whole link list in one row, so a hub source stays splittable.
    """
    return edges.groupBy(F.col("src").alias("page")).agg(
        F.lit(float(initial_rank)).alias("rank"),
        F.count(F.lit(1)).alias("out_degree"),
    )
