"""Earliest arrivals over timed legs: each leg can only be taken by who is there when it departs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

#: Rows of two numbers that fit into every task's memory; more are shuffled instead of broadcast.
BROADCAST_ROWS = 500_000

LONG_AGO = "0001-01-01"


def earliest_arrivals(legs: DataFrame, start: int) -> DataFrame:
    """``(airport_id, arrived_at, leg_id)`` for every other airport that a traveller from ``start`` can reach.

    ``legs`` is ``(leg_id, origin_id, dest_id, departed_at, arrived_at)``, where no
    leg arrives before it departs.  The traveller is at ``start`` before the
    first leg departs and can wait anywhere.  ``leg_id`` is the leg that arrives
    first, the smallest of several.

    In each pass only airports that are now reached earlier offer their legs.
    The legs stay where they are, as the airports that changed are few.
    """
    first = legs.sparkSession.range(1).select(F.lit(start).cast("long").alias("airport_id"),
                                              F.lit(LONG_AGO).cast("timestamp").alias("since"))
    known = newest = cut_lineage(first)
    while changed := newest.count():
        offers = _catchable(legs, newest, changed).groupBy(F.col("dest_id").alias("airport_id")).agg(F.min("arrived_at").alias("offer"))
        better = F.col("since").isNull() | (F.col("offer") < F.col("since"))
        merged = cut_lineage(known.join(offers, "airport_id", "full").select(
            "airport_id", F.least("since", "offer").alias("since"), (F.col("offer").isNotNull() & better).alias("changed")))
        known, newest = merged.drop("changed"), merged.where("changed").drop("changed")
    bringing = _catchable(legs, known, known.count()).groupBy(F.col("dest_id").alias("airport_id")).agg(
        F.min(F.struct("arrived_at", "leg_id")).alias("leg"))
    return bringing.where(F.col("airport_id") != start).select("airport_id", "leg.arrived_at", "leg.leg_id")


def _catchable(legs: DataFrame, airports: DataFrame, rows: int) -> DataFrame:
    """The legs that depart from one of ``airports`` no earlier than the traveller is there."""
    side = F.broadcast(airports) if rows <= BROADCAST_ROWS else airports
    return legs.join(side, (legs["origin_id"] == side["airport_id"]) & (legs["departed_at"] >= side["since"])).drop("airport_id", "since")
