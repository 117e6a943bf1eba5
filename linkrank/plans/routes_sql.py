"""Answer SQL (DuckDB dialect) of the route jobs in :mod:`linkrank.plans.routes`.

Each constant states what the job of the same name returns, over views
``route_legs`` and ``airports``.  Tests run them in DuckDB and compare the
Spark jobs' results with them.
"""

from __future__ import annotations

from linkrank.plans.rank_sql import peel_ctes, rank_steps_ctes, with_ctes

LEGS_CTE = "legs AS MATERIALIZED (SELECT DISTINCT * FROM route_legs)"

ROUTE_GRAPH_CTES = [
    LEGS_CTE,
    "redges AS MATERIALIZED (SELECT origin_id AS src, dest_id AS dst FROM legs WHERE dest_id IS NOT NULL)",
    "rgraph AS MATERIALIZED (SELECT src AS page, count(*)::INTEGER AS out_degree FROM redges GROUP BY src)",
    "rstart AS MATERIALIZED (SELECT page, 1.0::DOUBLE AS rank FROM rgraph)",
]

_STEPS, _RANKED = rank_steps_ctes("rs", "rstart", "rgraph", "redges", 10)

ROUTE_RANK_SQL = with_ctes(ROUTE_GRAPH_CTES + _STEPS, f"SELECT page AS airport_id, rank FROM {_RANKED}")

ROUTE_RANK_TOP_NAMED_SQL = with_ctes(
    ROUTE_GRAPH_CTES + _STEPS,
    f"""SELECT CAST(row_number() OVER (ORDER BY r.rank DESC, r.page) AS INTEGER) AS position,
       r.page AS airport_id, a.code, a.name, r.rank
FROM {_RANKED} r LEFT JOIN airports a ON a.airport_id = r.page
ORDER BY r.rank DESC, r.page LIMIT 20""",
)

ROUTE_RANK_BY_COUNTRY_SQL = with_ctes(
    ROUTE_GRAPH_CTES + _STEPS,
    f"""SELECT a.country, CAST(count(*) AS BIGINT) AS airports, sum(r.rank) AS rank_sum
FROM {_RANKED} r LEFT JOIN airports a ON a.airport_id = r.page GROUP BY a.country""",
)

_PEEL, _LEADERS = peel_ctes("h_", "rstart", "rgraph", "redges", rounds=10, steps=2)

ROUTE_TOPIC_HUBS_SQL = with_ctes(
    ROUTE_GRAPH_CTES + _PEEL,
    f"SELECT CAST(round AS INTEGER) AS round, page AS airport_id, rank FROM {_LEADERS}",
)

ROUTE_DEGREE_SQL = with_ctes(
    [LEGS_CTE],
    """SELECT id AS airport_id,
  CAST((SELECT count(*) FROM legs WHERE origin_id = id) AS BIGINT) AS departures,
  CAST((SELECT count(*) FROM legs WHERE dest_id = id) AS BIGINT) AS arrivals,
  CAST((SELECT count(DISTINCT dest_id) FROM legs WHERE origin_id = id) AS BIGINT) AS destinations
FROM (SELECT airport_id AS id FROM airports
      UNION SELECT origin_id FROM legs
      UNION SELECT dest_id FROM legs WHERE dest_id IS NOT NULL)""",
)

ROUTE_UNKNOWN_AIRPORTS_SQL = with_ctes(
    [LEGS_CTE],
    """SELECT dest_id, CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT origin_id) AS BIGINT) AS origins
FROM legs WHERE dest_id IS NULL OR dest_id NOT IN (SELECT airport_id FROM airports)
GROUP BY dest_id""",
)

ROUTE_HUB_SHARE_SQL = with_ctes(
    [LEGS_CTE],
    """SELECT CAST(hits AS BIGINT) AS hits, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE hits::DOUBLE / total END AS estimate
FROM (SELECT count(*) FILTER (WHERE origin_id = 100003) AS hits, count(*) AS total FROM legs)""",
)
