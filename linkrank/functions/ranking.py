"""Rank formulas and the deterministic "beats" order used by topic peeling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAMPING = 0.85
INITIAL_RANK = 1.0
# Ranks are compared after adding this offset and rounding half up to this many
# decimals, so floating-point summation noise never decides a tie.
TIE_OFFSET = 1e-11
TIE_DECIMALS = 9


def damped(inbound: Column, damping: float = DAMPING) -> Column:
    """``(1 - d) + d * inbound``: the unnormalised damped rank update."""
    return F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(inbound, F.lit(0.0))


def tie_key(rank: Column) -> Column:
    return F.round(rank + F.lit(TIE_OFFSET), TIE_DECIMALS)


def contender(rank: Column, name: Column) -> Column:
    """A struct whose minimum over a group is the page that beats all others.

    ``u`` beats ``v`` when ``key(u) > key(v)``, or the keys are equal and ``u``
    sorts first; so the smallest ``(-key, name)`` struct is the winner.
    """
    return F.struct((-tie_key(rank)).alias("neg_key"), name.alias("name"))


def beats(u_rank: Column, u_name: Column, v_rank: Column, v_name: Column) -> Column:
    ku, kv = tie_key(u_rank), tie_key(v_rank)
    return (ku > kv) | ((ku == kv) & (u_name < v_name))
