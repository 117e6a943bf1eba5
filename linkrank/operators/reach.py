"""Which nodes of a directed graph reach which: spreading along links, and strongly connected components.

Links are rows ``(src, dst)`` of long node numbers.  Every pass sends only what
changed in the pass before, and ends with a checkpoint, so plans stay short and a
lost executor costs one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.chains import with_positions
from linkrank.session import cut_lineage


@dataclass(frozen=True)
class NumberedGraph:
    """``nodes`` is ``(node, page)``, numbered from 0 in code-point order; ``links`` are distinct and join two different nodes."""

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def build(cls, pages: DataFrame, links: DataFrame) -> NumberedGraph:
        """Number the distinct names in ``pages``; links with an end that is no page are dropped.

        The passes of an iterative job then move numbers instead of names.
        """
        nodes = cut_lineage(with_positions(pages.select("page"), "page").select(F.col("position").alias("node"), "page"))
        src = nodes.select(F.col("node").alias("a"), F.col("page").alias("src"))
        dst = nodes.select(F.col("node").alias("b"), F.col("page").alias("dst"))
        pairs = links.where("src != dst").select("src", "dst").distinct().join(src, "src").join(dst, "dst")
        return cls(nodes, cut_lineage(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))))

    def named(self, values: DataFrame) -> DataFrame:
        """``values`` with its ``node`` replaced by the page's name, for every page; nulls where it has no row."""
        return self.nodes.join(values, "node", "left").drop("node")


def reverse(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reached_from(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` of every start and every node that a chain of links leads to from one."""
    known = newest = cut_lineage(starts.select("node").distinct())
    while not newest.isEmpty():
        offered = newest.join(links, newest["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        newest = cut_lineage(offered.join(known, "node", "left_anti"))
        known = cut_lineage(known.unionByName(newest))
    return known


def spread_least(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)``: for each node, the least label among its own and those of all nodes that reach it."""
    labels = cut_lineage(labels.select("node", "label", F.lit(True).alias("new")))
    while not labels.where("new").isEmpty():
        sent = labels.where("new").join(links, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("offer") < F.col("label"))
        labels = cut_lineage(labels.select("node", "label").join(sent, "node", "left").select(
            "node", F.when(better, F.col("offer")).otherwise(F.col("label")).alias("label"), better.alias("new")))
    return labels.select("node", "label")


def _trimmed(links: DataFrame, passes: int = 3) -> DataFrame:
    """``links`` without nodes that have no link in, or none out: they are on no cycle."""
    for _ in range(passes):
        inner = links.select(F.col("src").alias("node")).intersect(links.select(F.col("dst").alias("node")))
        links = links.join(inner.withColumnRenamed("node", "src"), "src", "left_semi").join(
            inner.withColumnRenamed("node", "dst"), "dst", "left_semi")
    return cut_lineage(links)


def strong_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes on a cycle; nodes of one component reach each other.

    Any other node is a component of its own and has no row.  ``component`` is one
    of the component's nodes.

    In each round every node takes the colour of the best-linked node that reaches
    it.  A node that keeps its own colour leads a component: the nodes of its
    colour that also reach it.  Large components have well-linked nodes, so they
    are found and taken out first.
    """
    found = []
    links = _trimmed(links)
    while not links.isEmpty():
        ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
        best = ends.groupBy("node").agg((-F.count(F.lit(1))).alias("neg_links"))
        colours = spread_least(best.select("node", F.struct("neg_links", "node").alias("label")), links)
        colours = colours.select("node", F.col("label.node").alias("colour"))
        of_src = colours.select(F.col("node").alias("src"), F.col("colour").alias("own"))
        of_dst = colours.select(F.col("node").alias("dst"), "colour")
        inside = cut_lineage(links.join(of_src, "src").join(of_dst, "dst").where("own = colour").select("src", "dst"))
        members = reached_from(colours.where("node = colour"), reverse(inside))
        component = cut_lineage(colours.join(members, "node", "left_semi").select("node", F.col("colour").alias("component")))
        found.append(component)
        gone = component.select("node")
        links = _trimmed(links.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(
            gone.withColumnRenamed("node", "dst"), "dst", "left_anti"))
    if not found:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    result = found[0]
    for component in found[1:]:
        result = result.unionByName(component)
    # A leader whose colour nobody shares is on a cycle only with itself.
    shared = result.groupBy("component").count().where("count > 1").select("component")
    return cut_lineage(result.join(shared, "component", "left_semi").select("node", "component"))


def bow_tie(graph: NumberedGraph) -> DataFrame:
    """``(page, region)``: the largest strongly connected component, what leads to it, what it leads to, and the rest.

    Regions are ``core``, ``in``, ``out`` and ``other``.  Of equally large
    components, the one with the page that sorts first is the core; without any
    cycle it is that page alone.
    """
    sizes = strong_components(graph.links)
    largest = sizes.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first")).orderBy(
        F.col("size").desc(), "first").limit(1)
    core = cut_lineage(sizes.join(largest, "component", "left_semi").select("node"))
    if core.isEmpty():
        core = graph.nodes.where("node = 0").select("node")
    led_to = reached_from(core, graph.links).withColumn("led_to", F.lit(True))
    leading = reached_from(core, reverse(graph.links)).withColumn("leading", F.lit(True))
    region = (F.when(F.col("led_to") & F.col("leading"), "core").when(F.col("leading"), "in")
              .when(F.col("led_to"), "out").otherwise("other"))
    return graph.named(led_to.join(leading, "node", "full")).select("page", region.alias("region"))


def pages_within_clicks(graph: NumberedGraph, clicks: int = 5, log_size: int = 11) -> DataFrame:
    """``(page, clicks, pages_estimate)``: how many pages at most so many links away, the page itself included.

    Every page carries a distinct-count sketch of the pages it reaches, and takes
    over the sketches of the pages it links to once per click.  A sketch takes
    ``2 ** log_size`` bytes at most however many pages it counts.  Its standard
    error is ``1.04 / sqrt(2 ** log_size)``, 2.3 % by default.
    """
    sketches = cut_lineage(graph.nodes.groupBy("node").agg(F.hll_sketch_agg("node", log_size).alias("sketch")).withColumn(
        "estimates", F.array().cast("array<double>")))
    for _ in range(clicks):
        ahead = sketches.select(F.col("node").alias("dst"), F.col("sketch").alias("ahead"))
        merged = graph.links.join(ahead, "dst").groupBy(F.col("src").alias("node")).agg(F.hll_union_agg("ahead").alias("ahead"))
        sketch = F.when(F.col("ahead").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "ahead"))
        grown = sketches.join(merged, "node", "left").select("node", sketch.alias("sketch"), "estimates")
        estimate = F.greatest(F.hll_sketch_estimate("sketch").cast("double"), F.lit(1.0), F.array_max("estimates"))
        sketches = cut_lineage(grown.withColumn("estimates", F.array_append("estimates", estimate)))
    return graph.named(sketches.select("node", F.posexplode("estimates"))).select(
        "page", (F.col("pos") + 1).cast("int").alias("clicks"), F.col("col").alias("pages_estimate"))
