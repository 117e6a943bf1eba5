"""Answer SQL (DuckDB dialect) of the jobs in :mod:`linkrank.plans.wiki_pages` and :mod:`linkrank.plans.wiki_topics`.

Each constant states what the job of the same name returns, over a view
``wiki_dump`` of the table.  Only tests run them.
"""

from __future__ import annotations

from linkrank.plans.rank_sql import peel_ctes, rank_steps_ctes, tie_key_sql, with_ctes
from linkrank.plans.wiki_sql import ACCEPTED_CTE, GRAPH_CTES, LINK_CTES, PAGES_CTE, START_CTE, TOKENS_CTE

LINK_LABEL_TARGETS_SQL = with_ctes([PAGES_CTE, TOKENS_CTE, ACCEPTED_CTE, r"""labelled AS MATERIALIZED (
  SELECT trim(replace(regexp_replace(regexp_extract(inner_part, '^([^\]]*)', 1), '^[^|]*\|', ''), '_', ' '), ' ') AS label,
         regexp_replace(regexp_extract(inner_part, '^([^\]|#]*)', 1), '\s', '_', 'g') AS target
  FROM accepted
)"""], """SELECT label, target, count(*) AS links, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM labelled WHERE label <> '' AND target <> '' GROUP BY label, target""")

VERSIONS_CTE = r"""versions AS MATERIALIZED (
  SELECT DISTINCT record_id, regexp_replace(p.title, '\s', '_', 'g') AS page, p.text,
         CASE WHEN regexp_matches(w.record, '(?s)<timestamp>.*?</timestamp>')
              THEN regexp_extract(w.record, '(?s)<timestamp>(.*?)</timestamp>', 1) END AS stamp
  FROM pages p JOIN wiki_dump w USING (record_id)
)"""

PAGE_LINK_CHANGES_SQL = with_ctes(LINK_CTES + [VERSIONS_CTE, """numbered AS MATERIALIZED (
  SELECT record_id, page, row_number() OVER (PARTITION BY page ORDER BY stamp NULLS FIRST, record_id) AS n FROM versions
)""", """held AS MATERIALIZED (
  SELECT DISTINCT v.record_id, v.page, v.n, e.dst AS target FROM numbered v JOIN edges e ON e.record_id = v.record_id
)"""], """SELECT h.page, h.record_id, h.target, 'added' AS change FROM held h
WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.page = h.page AND b.n = h.n - 1 AND b.target = h.target)
UNION ALL
SELECT v.page, v.record_id, b.target, 'removed' FROM held b JOIN numbered v ON v.page = b.page AND v.n = b.n + 1
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.record_id = v.record_id AND h.target = b.target)""")

_HISTORY_CTES, _HISTORY = rank_steps_ctes("dated", "dated_start", "dated_pages", "dated_edges", 10)

PAGE_RANK_HISTORY_SQL = with_ctes(LINK_CTES + [VERSIONS_CTE, """in_force AS MATERIALIZED (
  SELECT as_of, page, record_id FROM versions
  JOIN (VALUES ('2024-03-08'), ('2024-03-15'), ('2024-03-22'), ('2024-03-29'), ('2024-04-05')) d(as_of)
    ON stamp IS NULL OR stamp < as_of || 'T00:00:00Z'
  QUALIFY row_number() OVER (PARTITION BY as_of, page ORDER BY stamp DESC NULLS LAST, record_id DESC) = 1
)""", """dated_edges AS MATERIALIZED (
  SELECT as_of || ' ' || f.page AS src, as_of || ' ' || e.dst AS dst FROM in_force f JOIN edges e USING (record_id)
)""", "dated_pages AS MATERIALIZED (SELECT src AS page, count(*) AS out_degree FROM dated_edges GROUP BY src)",
    "dated_start AS MATERIALIZED (SELECT page, 1.0::DOUBLE AS rank FROM dated_pages)"] + _HISTORY_CTES,
    f"SELECT CAST(left(page, 10) AS DATE) AS as_of, substr(page, 12) AS page, rank FROM {_HISTORY}")

RESOLVE_REDIRECTS_SQL = with_ctes([PAGES_CTE, VERSIONS_CTE, r"""newest AS MATERIALIZED (
  SELECT page, regexp_replace(regexp_extract(text, '^\s*#(?i:redirect)\s*\[\[([^\]|#]+)[\]|#]', 1), '\s', '_', 'g') AS target
  FROM versions
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY stamp DESC NULLS LAST, record_id DESC) = 1
)""", "redirects AS MATERIALIZED (SELECT page, target FROM newest WHERE target <> '')"], """SELECT r.page, r.target, c.reached AS final,
       CAST(c.hops AS INTEGER) AS hops,
       CASE WHEN c.reached IS NULL THEN 'loop' WHEN c.reached IN (SELECT page FROM newest) THEN 'ok' ELSE 'missing' END AS status
FROM redirects r LEFT JOIN (
  WITH RECURSIVE chase AS (
    SELECT page, target AS reached, 1 AS hops FROM redirects
    UNION ALL
    SELECT c.page, r.target, c.hops + 1 FROM chase c JOIN redirects r ON r.page = c.reached
    WHERE c.hops <= (SELECT count(*) FROM redirects)
  )
  SELECT * FROM chase WHERE reached NOT IN (SELECT page FROM redirects)
) c ON c.page = r.page""")

_RANK_CTES, _RANKED = rank_steps_ctes("step", "start", "graph", "edges", 10)

RANKED_SEARCH_INDEX_SQL = with_ctes(GRAPH_CTES + [START_CTE] + _RANK_CTES + [r"""words AS MATERIALIZED (
  SELECT DISTINCT page, lower(word) AS word FROM (
    SELECT regexp_replace(title, '\s', '_', 'g') AS page,
           unnest(regexp_extract_all(title || ' ' || text, '[\p{L}\p{Nd}]+')) AS word
    FROM pages
  )
)"""], f"""SELECT word, CAST(row_number() OVER best AS INTEGER) AS position, page, rank,
       count(*) OVER (PARTITION BY word) AS matches
FROM words JOIN {_RANKED} USING (page)
WINDOW best AS (PARTITION BY word ORDER BY {tie_key_sql('rank')} DESC, page)
QUALIFY row_number() OVER best <= 10""")

RANK_BY_NAMESPACE_SHARE_SQL = with_ctes(GRAPH_CTES + [START_CTE] + _RANK_CTES, f"""SELECT k.namespaced,
       count(r.page) AS pages, coalesce(sum(r.rank), 0.0::DOUBLE) AS rank_sum,
       coalesce(sum(r.rank), 0.0::DOUBLE) / (SELECT sum(rank) FROM {_RANKED}) AS share
FROM (VALUES (true), (false)) k(namespaced) LEFT JOIN {_RANKED} r ON contains(r.page, ':') = k.namespaced
GROUP BY k.namespaced""")

_PEEL_CTES, _LEADERS = peel_ctes("peel_", "start", "graph", "edges", rounds=10, steps=2)
_TOPIC_CTES = GRAPH_CTES + [START_CTE] + _PEEL_CTES + [
    f"leaders AS MATERIALIZED (SELECT round, page, {tie_key_sql('rank')} AS key FROM {_LEADERS})",
    "links AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges WHERE dst IN (SELECT page FROM graph))",
]

# Walks of up to 20 links from every leader; small test graphs need no more.
TOPIC_MEMBERS_SQL = with_ctes(_TOPIC_CTES, """SELECT page, leader, CAST(distance AS INTEGER) AS distance FROM (
  WITH RECURSIVE walk AS (
    SELECT page AS leader, key, page, 0 AS distance FROM leaders
    UNION
    SELECT w.leader, w.key, l.dst, w.distance + 1 FROM walk w JOIN links l ON l.src = w.page WHERE w.distance < 20
  )
  SELECT * FROM walk
) WHERE page NOT IN (SELECT page FROM leaders)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY distance, key DESC, leader) = 1""")

DUMP_TO_TOPIC_TREE_SQL = with_ctes(_TOPIC_CTES + ["""parents AS MATERIALIZED (
  SELECT v.page, v.round, u.page AS parent
  FROM leaders v LEFT JOIN (links l JOIN leaders u ON u.page = l.src) ON l.dst = v.page AND u.round < v.round
  QUALIFY row_number() OVER (PARTITION BY v.page ORDER BY u.round DESC NULLS LAST, u.key DESC, u.page) = 1
)"""], """SELECT p.page, CAST(p.round AS INTEGER) AS round, p.parent, t.root, CAST(t.depth AS INTEGER) AS depth
FROM parents p JOIN (
  WITH RECURSIVE tree AS (
    SELECT page, page AS root, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.page, t.root, t.depth + 1 FROM tree t JOIN parents p ON p.parent = t.page
  )
  SELECT * FROM tree
) t ON t.page = p.page""")
