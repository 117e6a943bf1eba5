"""Answer SQL (DuckDB dialect) of the saved-state jobs in :mod:`linkrank.plans.saved_state`.

Each constant states what the job of the same name returns, over a view
``link_state`` of the table.  Tests run them in DuckDB and compare the Spark
jobs' results with them.
"""

from __future__ import annotations

from linkrank.plans.rank_sql import peel_ctes, rank_steps_ctes, tie_key_sql, with_ctes

PARSED_CTE = r"""parsed AS MATERIALIZED (
  SELECT line_id, run_name, step,
         CASE WHEN ok THEN page END AS page, CASE WHEN ok THEN rank END AS rank,
         CASE WHEN ok THEN links END AS links, CASE WHEN ok THEN round END AS round, ok
  FROM (
    SELECT *, coalesce(contains(body, chr(9)) AND page <> '' AND rank IS NOT NULL, false) AS ok
    FROM (
      SELECT line_id, run_name, step, body,
             fields[1] AS page,
             CASE WHEN regexp_matches(fields[2], '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                  THEN TRY_CAST(fields[2] AS DOUBLE) END AS rank,
             list_filter(list_transform(string_split(coalesce(fields[3], ''), ', '), lambda x: trim(x)),
                         lambda x: x <> '') AS links,
             CASE WHEN prefix = '' THEN 0 ELSE TRY_CAST(prefix AS INTEGER) END AS round
      FROM (
        SELECT *, string_split(body, chr(9)) AS fields FROM (
          SELECT line_id, run_name, step,
                 regexp_extract(clean, '^!(\d+)!', 1) AS prefix,
                 regexp_replace(clean, '^!(\d+)!', '') AS body
          FROM (SELECT DISTINCT line_id, run_name, step,
                       regexp_replace(line, '[ \t\r]+$', '') AS clean FROM link_state)
        )
      )
    )
  )
)"""


def state_cte(name: str, run_name: str, step: str) -> str:
    """Ok rows of one run at one step (``step`` is an SQL scalar)."""
    return f"""{name} AS MATERIALIZED (
  SELECT page, rank, links, round FROM parsed WHERE ok AND run_name = '{run_name}' AND step = {step}
)"""


CHECK_STATE_CTES = [PARSED_CTE, state_cte("s", "graph_main", "6")]

SHARES_CTE = """shares AS MATERIALIZED (
  SELECT page AS src, unnest(links) AS dst, CAST(len(links) AS INTEGER) AS out_degree,
         rank / len(links) AS share
  FROM s WHERE len(links) > 0
)"""

PARSE_LINK_STATE_SQL = with_ctes(
    [PARSED_CTE], "SELECT line_id, run_name, step, page, rank, links, round, ok FROM parsed"
)

RANK_SHARES_SQL = with_ctes(CHECK_STATE_CTES + [SHARES_CTE], "SELECT src, dst, out_degree, share FROM shares")

DROP_RED_LINKS_SQL = with_ctes(
    CHECK_STATE_CTES + [SHARES_CTE],
    "SELECT src, dst, out_degree, share FROM shares WHERE dst IN (SELECT page FROM s)",
)

SUM_INBOUND_SHARES_SQL = with_ctes(
    CHECK_STATE_CTES + [SHARES_CTE], "SELECT dst AS page, sum(share) AS inbound FROM shares GROUP BY dst"
)

PAGERANK_STEP_SQL = with_ctes(
    CHECK_STATE_CTES + [SHARES_CTE],
    """SELECT s.page, (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inbound, 0.0::DOUBLE) AS rank, s.links
FROM s LEFT JOIN (SELECT dst, sum(share) AS inbound FROM shares GROUP BY dst) i ON i.dst = s.page""",
)

NEIGHBOURS_CTE = """neighbours AS MATERIALIZED (
  SELECT DISTINCT e.dst AS page, e.src AS neighbour, u.rank AS neighbour_rank
  FROM (SELECT page AS src, unnest(links) AS dst FROM s) e
  JOIN s u ON u.page = e.src
  WHERE e.dst IN (SELECT page FROM s)
)"""

IN_NEIGHBOUR_RANKS_SQL = with_ctes(
    CHECK_STATE_CTES + [NEIGHBOURS_CTE], "SELECT page, neighbour, neighbour_rank FROM neighbours"
)

BEST_IN_NEIGHBOUR_SQL = with_ctes(
    CHECK_STATE_CTES + [NEIGHBOURS_CTE],
    f"""SELECT page, neighbour, neighbour_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY {tie_key_sql('neighbour_rank')} DESC, neighbour) AS n
  FROM neighbours
) WHERE n = 1""",
)

TOP_CTE = f"""top AS MATERIALIZED (
  SELECT v.page, v.rank FROM s v
  WHERE NOT EXISTS (
    SELECT 1 FROM neighbours n
    WHERE n.page = v.page AND n.neighbour <> v.page
      AND ({tie_key_sql('n.neighbour_rank')} > {tie_key_sql('v.rank')}
           OR ({tie_key_sql('n.neighbour_rank')} = {tie_key_sql('v.rank')} AND n.neighbour < v.page))
  )
)"""

SELECT_TOP_PAGES_SQL = with_ctes(CHECK_STATE_CTES + [NEIGHBOURS_CTE, TOP_CTE], "SELECT page, rank FROM top")

REMOVE_TOP_PAGES_SQL = with_ctes(
    CHECK_STATE_CTES + [NEIGHBOURS_CTE, TOP_CTE],
    "SELECT page, rank, links FROM s WHERE page NOT IN (SELECT page FROM top)",
)


def _graph_ctes(state: str) -> list[str]:
    return [
        f"g_{state} AS MATERIALIZED (SELECT page, CAST(len(links) AS INTEGER) AS out_degree FROM {state})",
        f"e_{state} AS MATERIALIZED (SELECT page AS src, unnest(links) AS dst FROM {state})",
        f"r_{state} AS MATERIALIZED (SELECT page, rank FROM {state})",
    ]


_S0 = [PARSED_CTE, state_cte("s0", "graph_main", "0")] + _graph_ctes("s0")
_RANK10, _LAST10 = rank_steps_ctes("a", "r_s0", "g_s0", "e_s0", 10)

LINK_STATE_TO_RANKING_SQL = with_ctes(_S0 + _RANK10, f"SELECT page, rank FROM {_LAST10} ORDER BY rank, page")

_LATEST = "(SELECT max(step) FROM parsed WHERE run_name = 'graph_main')"
_S_LAST = [PARSED_CTE, state_cte("sl", "graph_main", _LATEST)] + _graph_ctes("sl")
# The steps that finish a ten-step run: 10 - (latest saved step), none when past ten.
_RESUME, _LAST_RESUME = rank_steps_ctes("b", "r_sl", "g_sl", "e_sl", 10, count=f"(10 - {_LATEST})")

RESUME_RANKING_FROM_SAVED_STEP_SQL = with_ctes(
    _S_LAST + _RESUME, f"SELECT page, rank FROM {_LAST_RESUME} ORDER BY rank, page"
)

# Recompute as many steps as the latest save is past step 0 (at most ten here).
_RANK6, _LAST6 = rank_steps_ctes("c", "r_s0", "g_s0", "e_s0", 10, count=_LATEST)

SAVED_RANK_DRIFT_SQL = with_ctes(
    _S0 + [state_cte("s6", "graph_main", _LATEST)] + _RANK6,
    f"""SELECT coalesce(a.page, b.page) AS page, a.rank AS saved_rank, b.rank AS computed_rank,
       a.rank - b.rank AS diff
FROM s6 a FULL OUTER JOIN {_LAST6} b ON a.page = b.page""",
)

_PEEL0, _LEADERS0 = peel_ctes("p_", "r_s0", "g_s0", "e_s0", rounds=10, steps=2)

LINK_STATE_TO_TOPIC_LEADERS_SQL = with_ctes(
    _S0 + _PEEL0, f"SELECT CAST(round AS INTEGER) AS round, page, rank FROM {_LEADERS0}"
)

_PEEL_LATEST = "(SELECT max(step) FROM parsed WHERE run_name = 'peel_main')"
_SP = [PARSED_CTE, state_cte("sp", "peel_main", _PEEL_LATEST)] + _graph_ctes("sp")
_PEELR, _LEADERSR = peel_ctes("q_", "r_sp", "g_sp", "e_sp", rounds=10, steps=2,
                              first_round="(SELECT max(round) FROM sp)")

RESUME_TOPIC_PEELING_SQL = with_ctes(
    _SP + _PEELR, f"SELECT CAST(round AS INTEGER) AS round, page, rank FROM {_LEADERSR}"
)
