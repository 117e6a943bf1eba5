"""Answer SQL (DuckDB dialect) of the point jobs in :mod:`linkrank.plans.points`.

Each constant states what the job of the same name returns, over a view
``sample_points``.  Tests run them in DuckDB and compare the Spark jobs'
results with them.
"""

from __future__ import annotations

POINT_HIT_RATIO_SQL = """SELECT CAST(hits AS BIGINT) AS hits, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE 4.0::DOUBLE * hits / total END AS estimate
FROM (SELECT count(*) FILTER (WHERE coalesce(x * x + y * y <= 1.0, false)) AS hits, count(*) AS total
      FROM (SELECT DISTINCT point_id, x, y FROM sample_points))"""

HIT_RATIO_BY_BATCH_SQL = """SELECT batch_id, CAST(hits AS BIGINT) AS hits, CAST(total AS BIGINT) AS total,
       4.0::DOUBLE * hits / total AS estimate
FROM (SELECT batch_id, count(*) FILTER (WHERE coalesce(x * x + y * y <= 1.0, false)) AS hits, count(*) AS total
      FROM (SELECT DISTINCT point_id, batch_id, x, y FROM sample_points) GROUP BY batch_id)"""
