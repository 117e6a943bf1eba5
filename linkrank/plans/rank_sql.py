"""SQL text of damped rank steps and peeling rounds, for the answer SQL of the jobs.

The answer SQL states what a ranking or peeling job returns in plain
set-at-a-time SQL (DuckDB dialect), one materialised CTE per step, so tests can
compare a Spark job with an independent engine.  The helpers here only build
that text; they take the names of CTEs holding

* ``vertices``: ``(page, out_degree)``, one row per page, out-degree counting
  every list entry (repeats, self-links, red links);
* ``edges``: ``(src, dst)``, one row per list entry;
* a start CTE: ``(page, rank)`` of the live pages.
"""

from __future__ import annotations

DAMPING_SQL = "0.85::DOUBLE"
BASE_SQL = "(1.0::DOUBLE - 0.85::DOUBLE)"


def tie_key_sql(rank: str) -> str:
    """rank + 1e-11 rounded half up to 9 decimals, done in decimal arithmetic."""
    return f"round(CAST({rank} + 1e-11::DOUBLE AS DECIMAL(38, 18)), 9)"


def rank_step_cte(name: str, prev: str, vertices: str, edges: str, active: str | None = None) -> str:
    """One damped update of the live pages of ``prev``; rank sent to other names is lost.

    With ``active`` (an SQL condition) the update applies only when it holds;
    otherwise ``prev`` passes through unchanged.
    """
    when = f"WHERE {active}" if active else ""
    skip = f"\n  UNION ALL SELECT page, rank FROM {prev} WHERE NOT ({active})" if active else ""
    return f"""{name} AS MATERIALIZED (
  SELECT v.page, {BASE_SQL} + {DAMPING_SQL} * coalesce(s.inbound, 0.0::DOUBLE) AS rank
  FROM {prev} v LEFT JOIN (
    SELECT e.dst AS page, sum(r.rank / o.out_degree) AS inbound
    FROM {edges} e JOIN {prev} r ON e.src = r.page JOIN {vertices} o ON o.page = e.src
    GROUP BY e.dst
  ) s ON s.page = v.page {when}{skip}
)"""


def rank_steps_ctes(prefix: str, start: str, vertices: str, edges: str, steps: int,
                    count: str | None = None) -> tuple[list[str], str]:
    """CTEs for ``steps`` updates from ``start``; returns (ctes, name of the last one).

    With ``count`` (an SQL scalar) only the first ``count`` of the ``steps``
    updates apply.
    """
    ctes, prev = [], start
    for k in range(1, steps + 1):
        name = f"{prefix}{k}"
        active = f"{k} <= {count}" if count else None
        ctes.append(rank_step_cte(name, prev, vertices, edges, active))
        prev = name
    return ctes, prev


def peel_ctes(prefix: str, start: str, vertices: str, edges: str, rounds: int = 10,
              steps: int = 2, first_round: str = "0") -> tuple[list[str], str]:
    """CTEs for peeling rounds 0 … rounds-1; rounds before ``first_round`` (an SQL scalar) are skipped.

    Returns (ctes, name of the CTE holding all ``(round, page, rank)`` leader rows).
    """
    ctes = [f"{prefix}first AS MATERIALIZED (SELECT CAST({first_round} AS INTEGER) AS r)"]
    live = start
    tops = []
    for rnd in range(rounds):
        step_ctes, ranked = rank_steps_ctes(f"{prefix}r{rnd}s", live, vertices, edges, steps)
        ctes.extend(step_ctes)
        top = f"{prefix}top{rnd}"
        ctes.append(f"""{top} AS MATERIALIZED (
  SELECT c.page, c.rank FROM {ranked} c
  WHERE {rnd} >= (SELECT r FROM {prefix}first) AND NOT EXISTS (
    SELECT 1 FROM {edges} e JOIN {ranked} u ON u.page = e.src
    WHERE e.dst = c.page AND e.src <> c.page
      AND ({tie_key_sql('u.rank')} > {tie_key_sql('c.rank')}
           OR ({tie_key_sql('u.rank')} = {tie_key_sql('c.rank')} AND u.page < c.page))
  )
)""")
        nxt = f"{prefix}live{rnd + 1}"
        ctes.append(f"""{nxt} AS MATERIALIZED (
  SELECT page, rank FROM {live} WHERE {rnd} < (SELECT r FROM {prefix}first)
  UNION ALL
  SELECT page, rank FROM {ranked}
  WHERE {rnd} >= (SELECT r FROM {prefix}first) AND page NOT IN (SELECT page FROM {top})
)""")
        tops.append(f"SELECT {rnd} AS round, page, rank FROM {top}")
        live = nxt
    leaders = f"{prefix}leaders"
    ctes.append(f"{leaders} AS (\n  " + "\n  UNION ALL ".join(tops) + "\n)")
    return ctes, leaders


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body
