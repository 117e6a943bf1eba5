"""Jobs over saved link-graph state lines (the ``link_state`` table).

Each row of the table is one text line of a saved run (``run_name``) after a
given rank ``step``.  Lines are parsed with built-in expressions; lines that do
not parse are quarantined rather than dropped silently.  Within one run and
step a page must have one line: a second ok line for the same page fails the
job, since ranking would otherwise count the page twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as R
from linkrank.operators import topics as TP
from linkrank.session import cut_lineage, fresh_dir, shuffle_partitions
from linkrank.sources import state_lines as SL
from linkrank.sources.tables import read_table

MAIN_RUN = "graph_main"
PEEL_RUN = "peel_main"
CHECK_STEP = 6
TOTAL_STEPS = 10
ROUNDS = 10


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct line, parsed: ``line_id, run_name, step, page, rank, links, round, ok``."""
    lines = read_table(spark, base_dir, "link_state").distinct()
    parsed = SL.parse_state_lines(lines)
    return parsed.select("line_id", "run_name", "step", "page", "rank", "links", "round", "ok")


def parse_link_state(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of all saved state lines; lines that do not parse go to a quarantine table."""
    parsed = cut_lineage(parsed_lines(spark, base_dir))
    bad = parsed.where(~F.col("ok")).join(
        read_table(spark, base_dir, "link_state").select("line_id", "line").distinct(), "line_id"
    )
    SL.write_quarantine(bad, quarantine_dir or fresh_dir(spark, "link_state_quarantine"))
    return parsed


def _check_unique_pages(state: DataFrame, run_name: str, step) -> None:
    """Fail when a page has more than one ok line (a narrow, page-only aggregation)."""
    dup = state.groupBy("page").count().where(F.col("count") > 1).select("page").limit(1).collect()
    if dup:
        raise ValueError(f"run {run_name} step {step}: page {dup[0][0]!r} has more than one line")


def latest_step(spark: SparkSession, base_dir: str, run_name: str) -> int | None:
    """The last saved step of a run, without parsing any line."""
    lines = read_table(spark, base_dir, "link_state").where(F.col("run_name") == run_name)
    return lines.agg(F.max("step")).first()[0]


def saved_state(spark: SparkSession, base_dir: str, run_name: str = MAIN_RUN,
                step: int | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Ok ``(page, rank, links, round)`` rows of one run at ``step`` (default: its latest step).

    The lines of that step are parsed once and checkpointed, however often the
    state is read afterwards.
    Unparseable lines of that run and step are written to a quarantine table
    when ``quarantine_dir`` is given.
    """
    if step is None:
        step = latest_step(spark, base_dir, run_name)
    lines = parsed_lines(spark, base_dir)
    chosen = cut_lineage(lines.where((F.col("run_name") == run_name) & (F.col("step") == step)))
    if quarantine_dir is not None:
        SL.write_quarantine(chosen.where(~F.col("ok")), quarantine_dir)
    state = chosen.where("ok").select("page", "rank", "links", "round")
    _check_unique_pages(state, run_name, step)
    return state


def _check_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_state(spark, base_dir, MAIN_RUN, CHECK_STEP).select("page", "rank", "links")


# ---------------------------------------------------------------------------
# Single operators on the saved mid-run state
# ---------------------------------------------------------------------------

def rank_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's rank spread evenly over its link entries."""
    return R.rank_shares(_check_state(spark, base_dir))


def drop_red_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares whose target is a page of the state."""
    state = _check_state(spark, base_dir)
    return R.drop_red_links(R.rank_shares(state), state)


def sum_inbound_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total share reaching each link target, red links included."""
    return R.sum_inbound_shares(R.rank_shares(_check_state(spark, base_dir)))


def pagerank_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One damped rank update of the saved state, keeping every page and its links."""
    return R.pagerank_step(_check_state(spark, base_dir))


def in_neighbour_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page paired with every distinct page linking to it, and that page's rank."""
    return TP.in_neighbour_ranks(_check_state(spark, base_dir))


def best_in_neighbour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's highest-ranked in-neighbour under the deterministic tie rule."""
    return TP.best_in_neighbour(TP.in_neighbour_ranks(_check_state(spark, base_dir)))


def select_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that no other in-neighbour outranks, at the saved ranks."""
    return TP.select_top_pages(_check_state(spark, base_dir))


def remove_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that are not top, unchanged, for the next peeling round."""
    state = _check_state(spark, base_dir)
    return TP.remove_top_pages(state, TP.select_top_pages(state))


# ---------------------------------------------------------------------------
# Ranking and peeling from saved runs
# ---------------------------------------------------------------------------

def link_state_to_ranking(spark: SparkSession, base_dir: str, run_name: str = MAIN_RUN,
                          step: int = 0, steps: int = TOTAL_STEPS, out_dir: str | None = None) -> DataFrame:
    """Ten rank steps from a saved run's ranks; writes ranking lines, lowest first."""
    out_dir = out_dir or fresh_dir(spark, "link_state_to_ranking")
    state = saved_state(spark, base_dir, run_name, step, quarantine_dir=f"{out_dir}/quarantine")
    ranked = R.pagerank_state(state, steps)
    SL.write_ranking(ranked, f"{out_dir}/ranking")
    return R.order_by_rank(ranked)


def resume_ranking_from_saved_step(spark: SparkSession, base_dir: str, run_name: str = MAIN_RUN,
                                   total_steps: int = TOTAL_STEPS, out_dir: str | None = None) -> DataFrame:
    """Finish a stopped ten-step run from its latest saved step.

    After every step the state is saved as lines under ``out_dir/step=<n>``,
    so a run stopped again can resume from there.
    """
    out_dir = out_dir or fresh_dir(spark, "resume_ranking")
    saved_step = latest_step(spark, base_dir, run_name)
    state = saved_state(spark, base_dir, run_name, saved_step, quarantine_dir=f"{out_dir}/quarantine")
    ranks = R.state_ranks(state)
    remaining = max(total_steps - saved_step, 0)
    if remaining > 0:
        graph = R.RankGraph.build(ranks, R.state_links(state))
        links = _links_by_page(state)
        ranks = graph.ranks
        try:
            for n in range(saved_step + 1, saved_step + remaining + 1):
                ranks = cut_lineage(graph.step(ranks))
                saved = ranks.select("page", "rank").join(links, "page")
                SL.write_link_state(saved, f"{out_dir}/step={n}")
        finally:
            graph.close()
            links.unpersist()
    ranked = ranks.select("page", "rank")
    SL.write_ranking(ranked, f"{out_dir}/ranking")
    return R.order_by_rank(ranked)


def saved_rank_drift(spark: SparkSession, base_dir: str, run_name: str = MAIN_RUN) -> DataFrame:
    """Recompute a saved mid-run step from the run's initial state and compare page by page."""
    last = latest_step(spark, base_dir, run_name)
    initial = saved_state(spark, base_dir, run_name, 0)
    saved = saved_state(spark, base_dir, run_name, last).select(
        "page", F.col("rank").alias("saved_rank")
    )
    computed = R.pagerank_state(initial, last).select("page", F.col("rank").alias("computed_rank"))
    both = saved.join(computed, "page", "full")
    return both.select(
        "page", "saved_rank", "computed_rank",
        (F.col("saved_rank") - F.col("computed_rank")).alias("diff"),
    )


def _links_by_page(state: DataFrame) -> DataFrame:
    """``(page, links)`` hash-partitioned on the page and cached, for joins repeated every step.

    Saving state after each step or round joins the new ranks to the link
    lists; with the lists partitioned once, those joins move only the ranks.
    """
    return state.select("page", "links").repartition(shuffle_partitions(state.sparkSession), "page").persist()


def _peel_and_save(spark: SparkSession, state: DataFrame, first_round: int, out_dir: str,
                   rounds: int = ROUNDS) -> DataFrame:
    links = _links_by_page(state)

    def save(rnd: int, survivors: DataFrame) -> None:
        rows = survivors.select("page", "rank").join(links, "page").withColumn(
            "round", F.lit(rnd + 1)
        )
        SL.write_link_state(rows, f"{out_dir}/survivors/round={rnd + 1}", with_round=True)

    try:
        leaders = cut_lineage(TP.peel_state(
            state.select("page", "rank", "links"), first_round=first_round,
            last_round=rounds - 1, on_round=save,
        ))
    finally:
        links.unpersist()
    SL.write_topic_leaders(leaders, f"{out_dir}/leaders")
    return leaders


def link_state_to_topic_leaders(spark: SparkSession, base_dir: str, run_name: str = MAIN_RUN,
                                step: int = 0, out_dir: str | None = None) -> DataFrame:
    """Ten peeling rounds on a saved graph; saves survivors per round and leader lines."""
    out_dir = out_dir or fresh_dir(spark, "link_state_to_topic_leaders")
    state = saved_state(spark, base_dir, run_name, step, quarantine_dir=f"{out_dir}/quarantine")
    return _peel_and_save(spark, state, 0, out_dir)


def resume_topic_peeling(spark: SparkSession, base_dir: str, run_name: str = PEEL_RUN,
                         out_dir: str | None = None) -> DataFrame:
    """Finish a stopped peeling run from its saved survivors and their round number."""
    out_dir = out_dir or fresh_dir(spark, "resume_topic_peeling")
    state = saved_state(spark, base_dir, run_name, None, quarantine_dir=f"{out_dir}/quarantine")
    first = state.agg(F.max("round")).first()[0]
    if first is None or first >= ROUNDS:
        return spark.createDataFrame([], "round INT, page STRING, rank DOUBLE")
    return _peel_and_save(spark, state, int(first), out_dir)
